"""Places that are listed under several business ids."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.plans.friends import connected_components
from venuelens.plans.geo import haversine_km, with_cubes
from venuelens.session import checkpoint_frame

RUN = 3                       # characters in a run


def character_runs(name: Column) -> Column:
    """The distinct runs of three characters in a lower-cased name of three or more."""
    low = F.lower(name)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(low) - RUN + 1),
                                        lambda at: F.substring(low, at, F.lit(RUN))))


def _rare_runs(names: DataFrame, similarity: float) -> DataFrame:
    """(name, runs, key): the runs of each name of which similar names share one.

    Of two sets with that Jaccard similarity, both hold a common member among their few
    rarest; how few follows from the set's size.
    """
    listed = names.select("name", F.explode("runs").alias("run"))
    counts = listed.groupBy("run").agg(F.count("*").alias("n"))
    ordered = listed.join(counts, "run").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("n", "run"))).getField("run").alias("ordered"))
    size = F.size("ordered")
    few = size - F.ceil(size * similarity - 1e-9) + 1
    return ordered.select("name", F.col("ordered").alias("runs"),
                          F.explode(F.slice("ordered", F.lit(1), few.cast("int"))).alias("key"))


def duplicate_businesses(places: DataFrame, within_km: float = 0.2, similarity: float = 0.6) -> DataFrame:
    """(business_id, group_id, group_size) of businesses that share a place with another id.

    ``places`` has one row per business_id, with name, latitude and longitude.  Two are one
    place if they lie within ``within_km`` and the sets of three-character runs in their
    names have at least that Jaccard similarity; groups join all that such pairs link, and
    bear their smallest id.  Rows without coordinates, or with a name under three
    characters, are left out.

    Businesses with the same name at the same point count as one until the end.  The others
    are only compared if they lie in touching cubes and share one of their names' rare runs,
    so neither a crowded point nor a name found everywhere makes all pairs.
    """
    named = places.where((F.char_length("name") >= RUN) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    point = ["name", "latitude", "longitude"]
    members = checkpoint_frame(named.select("business_id", F.lower("name").alias("name"), "latitude", "longitude"))
    spots = checkpoint_frame(with_cubes(members.groupBy(*point).agg(F.min("business_id").alias("id")), within_km))
    keys = _rare_runs(spots.select("name").distinct().withColumn("runs", character_runs(F.col("name"))), similarity)
    keyed = checkpoint_frame(spots.join(keys, "name").select("id", "latitude", "longitude", "c0", "c1", "c2", "runs", "key"))

    around = F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(shift)])
                       for shift in product((-1, 0, 1), repeat=3)])
    probes = keyed.select("*", F.inline(around)).select(
        F.col("id").alias("src"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("runs").alias("other"), "key", *[(F.col(f"c{i}") + F.col(f"d{i}")).alias(f"c{i}") for i in range(3)])
    near = keyed.join(probes, ["c0", "c1", "c2", "key"]).where(
        (F.col("src") < F.col("id"))
        & (haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= within_km))
    shared = F.size(F.array_intersect("runs", "other"))
    alike = shared / (F.size("runs") + F.size("other") - shared) >= similarity
    links = near.where(alike).select("src", F.col("id").alias("dst")).distinct()

    groups = connected_components(spots.select("id"), links).select(F.col("user_id").alias("id"), "component")
    spot_of = spots.select(*[F.col(c).alias(f"_{c}") for c in point], "id").join(groups, "id")
    grouped = members.join(spot_of, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in point]).select(
        "business_id", F.col("component").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size")).where(F.col("group_size") > 1)
    return grouped.join(sizes, "group_id").select("business_id", "group_id", "group_size")
