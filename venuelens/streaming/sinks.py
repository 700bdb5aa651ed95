"""Streaming sources and exactly-once sinks.

Appends go to Spark's file sink, whose metadata log makes every micro-batch
visible exactly once even when a query is restarted from its checkpoint.

Running aggregates use a changelog table: in update mode each micro-batch emits
only the keys it changed, ``foreachBatch`` writes them to the folder of that
batch id (overwriting it, so a replayed batch replaces its own output), and
readers keep the row of the highest batch id per key.  Each batch therefore
writes only what changed, and replays never duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venuelens.operators.dedup import keep_max_per_key
from venuelens.schemas import FEED_SCHEMAS


def feed_source_glob(folder: str, feed: str) -> str:
    """Stream source path of a feed: a glob matching ``<feed>.parquet`` whether it is
    one file or a folder that keeps receiving part files."""
    return f"{folder.rstrip('/')}/{feed}.parque[t]"


def read_feed_stream(spark: SparkSession, path: str, feed: str,
                     max_files_per_trigger: int | None = 500) -> DataFrame:
    """A stream of the feed's rows, read with its declared schema.

    A backlog is consumed in micro-batches of at most ``max_files_per_trigger``
    files, so restarting on a large backlog never plans one unbounded batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(table_path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own batch folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def update_changelog(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregation, logging each batch's changed rows."""
    return (stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id))
            .trigger(availableNow=True).start())


def read_changelog(spark: SparkSession, path: str, keys: list[str],
                   columns: list[str]) -> DataFrame:
    """Current value per key: the row of the latest batch that changed it."""
    log = spark.read.parquet(path)
    latest = keep_max_per_key(log.select(*columns, "batch_id"), keys, ["batch_id"])
    return latest.select(*columns)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All rows written by per-batch ``foreachBatch`` outputs."""
    return spark.read.parquet(path).select(*columns)
