"""Intermediate tables in shared storage, and exact ranks over any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.plans.friends import connected_components
from venuelens.session import scratch_path


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps start from the written copy, whichever executors are lost by then.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) of every end of ``links`` (a, b): the smallest id that links lead to."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    ends = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))).distinct()
    return connected_components(ends, edges).select(
        F.col("user_id").alias("id"), F.col("component").alias("group"))


def running_rank(df: DataFrame, groups: list[str], bucket: str, order: list[Column],
                 rank: str = "rank", total: str = "total") -> DataFrame:
    """Add the 0-based rank of each row in its group, and the group's row count.

    ``bucket`` cuts a group into consecutive ranges of the order: rows of a smaller
    bucket rank before those of a larger one, and ``order`` ranks rows inside a
    bucket.  Only bucket sizes are summed per group, so a group that holds most rows
    is still ranked in as many tasks as it has buckets.  Group and bucket columns must
    not be null.  ``df`` is read twice and must give the same rows both times.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    starts = df.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias(total))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_local", local).join(starts, keys).withColumn(
        rank, F.col("_before") + F.col("_local") - 1).drop("_before", "_local")
