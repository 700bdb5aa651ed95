"""Keyed review table maintained by merging deliveries.

The table is partitioned by a hash bucket of review_id.  A merge reads only the
buckets a delivery touches and keeps the copy with the largest (useful, funny,
cool) per id.  Reviews with new ids are added as files of their own; only buckets where
a known review came with other values are replaced, with dynamic partition overwrite.
Because "keep the largest" is idempotent and order-independent, re-sending a
delivery, or rerunning a merge that stopped part-way, leaves the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.plans.curation import REVIEW_COLUMNS, dedup_reviews, merge_reviews
from venuelens.session import checkpoint_frame

# The partition column's name ends in the table's number of buckets.
BUCKET = "review_bucket_of_"


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _digest() -> Column:
    """A short value that tells whether two rows of one review are equal."""
    short = [F.col(c) for c in REVIEW_COLUMNS if c != "text"]
    return F.unhex(F.sha2(F.to_json(F.struct(*short, F.sha2("text", 256).alias("text"))), 256))


def _bucket_count(spark: SparkSession, path: str) -> int | None:
    """Buckets of the table at ``path``, or None if there is none (reads only metadata)."""
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return next(int(c.removeprefix(BUCKET)) for c in columns if c.startswith(BUCKET))


def merge_delivery(spark: SparkSession, delivery: DataFrame, table_path: str,
                   buckets: int = 64) -> None:
    """Upsert one delivery of cleaned reviews into the keyed table at ``table_path``.

    Size ``buckets`` so one bucket holds about a gigabyte of reviews; a delivery that changes
    known reviews then rewrites only their buckets.  A table keeps the number it was made with;
    another one is an error, as ids would fall in other buckets.  Rows without review id
    are rejected.  Known reviews are told by a digest, so stored texts are moved only in
    buckets that change.  These are checkpointed before they replace the table's
    buckets, so the write never reads its own target.
    """
    stored = _bucket_count(spark, table_path)
    if stored not in (None, buckets):
        raise ValueError(f"{table_path} has {stored} buckets, not {buckets}")
    column = f"{BUCKET}{buckets}"
    touched = [r[0] for r in delivery.where(F.col("review_id").isNotNull()).select(
        _bucket("review_id", buckets)).distinct().collect()]
    if not touched:
        return
    incoming, changed = dedup_reviews(delivery).withColumn(column, _bucket("review_id", buckets)), []
    if stored is not None:
        current = spark.read.parquet(table_path).where(F.col(column).isin(touched))
        incoming = checkpoint_frame(incoming.join(
            current.select("review_id", _digest().alias("known")), "review_id", "left"))
        changed = [r[0] for r in incoming.where(F.col("known") != _digest()).select(column).distinct().collect()]
        replaced = F.col(column).isin(changed)
        if changed:
            merged = checkpoint_frame(merge_reviews(current.where(replaced), incoming.where(replaced)))
            _write(merged.withColumn(column, _bucket("review_id", buckets)), table_path, column, "overwrite")
        incoming = incoming.where(F.col("known").isNull() & ~replaced).drop("known")
        if incoming.isEmpty():
            return
    _write(incoming, table_path, column, "append")


def _write(rows: DataFrame, table_path: str, column: str, mode: str) -> None:
    (rows.repartition(column).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))


def read_review_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*REVIEW_COLUMNS)
