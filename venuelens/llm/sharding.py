"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The rank as a
fraction of the source's size puts every source evenly over the same 0-to-1 line, so
any stretch of that line holds all sources in proportion; cutting the line into equal
row counts gives the shards.  Only ids, sizes and checksums are shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import running_rank

BUCKET_BITS = 12


def interleave_shards(docs: DataFrame, shards: int = 24, seed: int = 7) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text, source) in one of ``shards`` shards.

    Shard row counts differ by at most one, and each shard's share of a source differs
    from the corpus's by about one row.  ``size`` is the text's UTF-8 bytes plus 8, and
    ``slot`` numbers a shard's rows from 0 in reading order.  A null text counts as
    empty, rows with a null source form a source of their own, and repeated rows are
    all placed.  An empty table gives no rows.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id"), F.col("source"),
        (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_src"))
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    rows = rows.withColumn("_hb", F.shiftrightunsigned("_h", 64 - BUCKET_BITS))
    tie = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = running_rank(rows, ["_src"], "_hb", [F.col("_h"), *tie], "_rank", "_in_source")

    # A per-source shift in [0, 1) keeps one-row sources from meeting at one point.
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), "_src"), F.lit(1 << 20)) / float(1 << 20)
    placed = ranked.withColumn("position", (F.col("_rank") + shift) / F.col("_in_source"))
    placed = placed.withColumn("_pb", F.floor(F.col("position") * (1 << BUCKET_BITS)))
    order = running_rank(placed, [], "_pb", [F.col("position"), F.col("_src"), F.col("_h"), *tie],
                         "_place", "_rows")
    exact = F.expr(f"(_place * {shards}) div _rows")
    first = F.expr(f"(((_place * {shards}) div _rows) * _rows + {shards - 1}) div {shards}")
    return order.select("doc_id", "source", "size", "text_crc32", "position",
                        exact.cast("int").alias("shard"),
                        (F.col("_place") - first).cast("long").alias("slot"))
