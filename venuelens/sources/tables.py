"""Writing and reading the cleaned tables and reports as Parquet folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_table(df: DataFrame, folder: str, name: str,
                partition_by: list[str] | None = None) -> str:
    """Replace the whole Parquet table ``folder/name`` with ``df``.

    Overwrite goes through Spark's output committer: a failed attempt leaves no
    half-written files in the final folder, and a rerun replaces the table again, so
    no table keeps rows of an earlier run.  A sorted frame is written in its range
    partitions, so part files follow the sort order.
    """
    path = table_path(folder, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def write_tables(tables: dict[str, DataFrame], folder: str, parallelism: int = 16) -> None:
    """Write independent tables as concurrent Spark jobs.

    Each table is its own job; submitting them from several driver threads lets the
    scheduler overlap them instead of leaving executors idle between small jobs.
    Any failed write raises after all submitted writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = [pool.submit(write_table, df, folder, name) for name, df in tables.items()]
        for future in futures:
            future.result()


def row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of written tables, counted in a single job."""
    tagged = [read_table(spark, folder, n).select(F.lit(n).alias("table_name")) for n in names]
    counted = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
        F.count("*").alias("row_count"))
    order = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "table_name string, i int")
    return order.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")).orderBy("i")


def column_fill(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(table_name, column_name, row_count, filled) of every column of written tables."""
    def fill(name: str) -> DataFrame:
        table = read_table(spark, folder, name)
        counts = table.agg(F.count("*").alias("row_count"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("filled"))
            for c in table.columns]).alias("columns"))
        return counts.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns"))
    return reduce(DataFrame.unionByName, map(fill, names)).select(
        "table_name", "column_name", "row_count", "filled")
