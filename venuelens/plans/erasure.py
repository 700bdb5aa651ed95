"""Removal of members who asked for deletion from the cleaned tables.

The tables are replaced in place, and a run may stop at any time.  So all four new
tables are first written in full beside the old ones; a marker then says that replacing
has begun.  A run that finds the marker finishes the earlier one's copying first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.sources.tables import read_table, row_counts, write_table, write_tables

# Columns that name a member, by table.
MEMBER_COLUMNS = {"user": ["user_id"], "user_friends": ["user_id", "friends"],
                  "review": ["user_id"], "tip": ["user_id"]}
STAGED, MARKER = "erasure", "erasure/replacing"


def without_members(table: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``table`` that name no member of ``requests`` (user_id) in ``columns``.

    Rows with null ids stay.
    """
    for column in columns:
        table = table.join(requests.select(F.col("user_id").alias(column)), column, "left_anti"
                           ).select(*table.columns)
    return table


def _replacing(spark: SparkSession, folder: str) -> bool:
    try:
        return not read_table(spark, folder, MARKER).where("replacing").isEmpty()
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _mark(spark: SparkSession, folder: str, replacing: bool) -> None:
    write_table(spark.range(1).select(F.lit(replacing).alias("replacing")), folder, MARKER)


def _replace(spark: SparkSession, folder: str) -> None:
    staged = f"{folder.rstrip('/')}/{STAGED}"
    write_tables({name: read_table(spark, staged, name) for name in MEMBER_COLUMNS}, folder)
    _mark(spark, folder, False)


def erase_members(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Replace the cleaned tables under ``folder`` by tables without the members of
    ``requests`` (user_id) and return (table_name, rows_before, rows_removed) of the four.

    The copies stay in ``folder``/erasure until the next run replaces them; they hold no
    erased member either.  Only one run may work on a folder at a time.
    """
    if _replacing(spark, folder):
        _replace(spark, folder)
    names = list(MEMBER_COLUMNS)
    before = row_counts(spark, folder, names).collect()
    write_tables({name: without_members(read_table(spark, folder, name), requests, columns)
                  for name, columns in MEMBER_COLUMNS.items()}, f"{folder.rstrip('/')}/{STAGED}")
    _mark(spark, folder, True)
    _replace(spark, folder)
    after = dict(row_counts(spark, folder, names).collect())
    return spark.createDataFrame([(name, n, n - after[name]) for name, n in before],
                                 "table_name string, rows_before long, rows_removed long")
