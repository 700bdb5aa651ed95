"""Streaming tip ingest that sets unparseable lines aside.

Each micro-batch is split once into parsed tips and quarantined lines; both are
written to the folder of the batch id, so a replayed batch replaces its own
output and every line ends up in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import trim_spaces
from venuelens.sources.feeds import parse_tip_lines
from venuelens.streaming.sinks import read_batches, read_feed_stream, run_until_caught_up, write_batch

TIP_COLUMNS = ["line_no", "business_id", "compliment_count", "date", "text", "user_id"]


def split_tip_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed tips with line_no, quarantined (line_no, line)) of non-empty lines.

    A line is kept when it is one complete JSON object.
    """
    parsed = parse_tip_lines(lines.where(F.col("line") != ""))
    good = parsed.where(F.col("tip").isNotNull()).select(
        "line_no", trim_spaces("tip.business_id").alias("business_id"),
        F.col("tip.compliment_count").alias("compliment_count"),
        trim_spaces("tip.date").alias("date"), F.col("tip.text").alias("text"),
        trim_spaces("tip.user_id").alias("user_id"))
    bad = parsed.where(F.col("tip").isNull()).select("line_no", "line")
    return good, bad


def ingest_tips_with_quarantine(spark: SparkSession, source: str, tips_table: str,
                                quarantine_table: str, checkpoint: str,
                                max_files_per_trigger: int | None = 500
                                ) -> tuple[DataFrame, DataFrame]:
    """Stream tip lines into a clean tip table and a quarantine table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_tip_lines(batch)
        write_batch(good, tips_table, batch_id)
        write_batch(bad, quarantine_table, batch_id)
        batch.unpersist()

    stream = read_feed_stream(spark, source, "tip_lines", max_files_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return (read_batches(spark, tips_table, TIP_COLUMNS),
            read_batches(spark, quarantine_table, ["line_no", "line"]))
