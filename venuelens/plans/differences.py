"""What a new delivery changes in each table, before it replaces the old one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.plans.ingest import TABLES
from venuelens.session import checkpoint_frame
from venuelens.sources.tables import read_table, write_tables


def _with_digest(table: DataFrame) -> DataFrame:
    """Add a SHA-256 that only equal rows share.  JSON names every field that is not null.

    Digests move with every row, so they are kept as 32 bytes, not as text.
    """
    return table.select("*", F.unhex(F.sha2(F.to_json(F.struct(*table.columns)), 256)).alias("_row"))


def row_differences(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(added, removed, counts) between two tables of the same columns, compared as bags.

    A row found m times in ``old`` and n times in ``new`` is added n - m times or removed
    m - n times; nulls are equal.  ``counts`` is one row: rows_old, rows_new, rows_added,
    rows_removed.

    Digests are counted before anything else moves, so a row that repeats very often is
    one count per partition.  Whole rows are looked up only for digests that differ.
    """
    sides = _with_digest(old).select("_row", F.lit(1).alias("m"), F.lit(0).alias("n")).unionByName(
        _with_digest(new).select("_row", F.lit(0).alias("m"), F.lit(1).alias("n")))
    found = sides.groupBy("_row").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
    changed = checkpoint_frame(found.groupBy(
        F.when(F.col("m") != F.col("n"), F.col("_row")).alias("_row")).agg(
        F.sum("m").alias("m"), F.sum("n").alias("n")))
    more, less = (F.greatest(F.lit(0), F.col("n") - F.col("m")), F.greatest(F.lit(0), F.col("m") - F.col("n")))
    counts = changed.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in
                           [("rows_old", F.col("m")), ("rows_new", F.col("n")), ("rows_added", more),
                            ("rows_removed", less)]])

    def rows(table: DataFrame, times: Column) -> DataFrame:
        wanted = changed.where(F.col("_row").isNotNull() & (times > 0)).select("_row", times.cast("int").alias("_times"))
        once = _with_digest(table).join(wanted, "_row").dropDuplicates(["_row"])
        return once.select(*table.columns, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")).drop("_copy")
    return rows(new, more), rows(old, less), counts


def delivery_differences(spark: SparkSession, old_folder: str, new_folder: str, out_folder: str) -> DataFrame:
    """Compare the ten cleaned tables of two deliveries.

    Writes ``<table>_added`` and ``<table>_removed`` under ``out_folder``; the old table
    without the removed rows and with the added ones is the new table.  Returns one row for
    each table: table_name, rows_old, rows_new, rows_added, rows_removed.
    """
    changes, counts = {}, []
    for name in TABLES:
        added, removed, counted = row_differences(read_table(spark, old_folder, name), read_table(spark, new_folder, name))
        changes |= {f"{name}_added": added, f"{name}_removed": removed}
        counts.append(counted.select(F.lit(name).alias("table_name"), "*"))
    write_tables(changes, out_folder)
    return reduce(DataFrame.unionByName, counts)
