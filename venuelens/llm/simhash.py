"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are embedded by the number of set bits in each 2-bit segment.  The
Manhattan distance of two embeddings never exceeds the Hamming distance of the
fingerprints, so documents within the radius are found by a grid join over the
embedding and then compared exactly.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuelens.llm.tables import linked_groups, stored

SEED = 42
PAIRS_OF_BITS = 0x5555555555555555
HOT_CELL = 1000


def simhash(text: str | None, words_per_shingle: int) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it is set
    in over half of the shingles' hashes.  A text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < words_per_shingle else map(
        b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each of the 32 2-bit segments, packed two bits a segment."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(PAIRS_OF_BITS))
    one = fingerprint.bitwiseXOR(upper).bitwiseAND(F.lit(PAIRS_OF_BITS))
    return F.shiftleft(both, 1).bitwiseOR(one)


def segment_distance(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed segment counts (values 0 to 2).

    Counts 0, 1, 2 in unary (00, 01, 11) differ in as many bits as their distance.
    """
    def unary(x: Column) -> Column:
        return x.bitwiseOR(F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(PAIRS_OF_BITS)))
    return F.bit_count(unary(a).bitwiseXOR(unary(b)))


def _grids(bands: int, equal: int) -> list[int]:
    """Masks that each keep ``equal`` of ``bands`` runs of segments."""
    edges = [2 * round(32 * i / bands) for i in range(bands + 1)]
    runs = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(bands)]
    masks = (sum(c) for c in combinations(runs, equal))
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _cell_rows(points: DataFrame, masks: list[int]) -> DataFrame:
    keyed = F.array(*[F.struct(F.lit(i).alias("grid"),
                               F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(masks)])
    return points.withColumn("_c", F.explode(keyed)).select("*", "_c.grid", "_c.cell").drop("_c")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``max_bits`` apart.

    With ``max_bits`` + 3 bands of segments, two fingerprints in range agree in the
    counts of at least three bands, so they share a grid cell for some choice of three.
    A cell with over `HOT_CELL` fingerprints is cut finer in the same way over all
    segments, with twice the bands, of which all but ``max_bits`` agree.
    """
    points = fingerprints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    bands = max_bits + 3
    coarse = _cell_rows(points, _grids(bands, 3))
    sizes = coarse.groupBy("grid", "cell").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    shared = stored(coarse.join(sizes, ["grid", "cell"]), "simhash-cells")
    small = shared.where(F.col("n") <= HOT_CELL).select("fingerprint", "counts", "grid", "cell")
    crowded = shared.where(F.col("n") > HOT_CELL).select("fingerprint", "counts").distinct()
    fine = _cell_rows(crowded, _grids(2 * bands, 2 * bands - max_bits)).withColumn(
        "grid", -1 - F.col("grid"))
    cells = small.unionByName(fine)
    left = cells.select("grid", "cell", F.col("fingerprint").alias("a"), F.col("counts").alias("ca"))
    right = cells.select("grid", "cell", F.col("fingerprint").alias("b"), F.col("counts").alias("cb"))
    return left.join(right, ["grid", "cell"]).where(
        (F.col("a") < F.col("b"))
        & (segment_distance(F.col("ca"), F.col("cb")) <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b").distinct()


def _linked_rows(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """Every row's doc_id, text hash ``content``, fingerprint, group ``linked`` and component_id."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("content"),
                                hashed("text").alias("fingerprint")), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(classes, max_bits), "simhash-links")
    groups = linked_groups(links).select(
        F.col("id").alias("fingerprint"), F.col("group").alias("linked"))
    grouped = classes.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("linked", "fingerprint").alias("linked"))
    lowest = grouped.groupBy("linked").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(lowest, "linked").select("fingerprint", "linked", "component_id"),
                       "fingerprint")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to.  Links are sought between
    distinct fingerprints, so copies cost nothing.  Null and empty texts have fingerprint
    0 and are linked like any other; a null doc_id is kept but names no component; an
    empty table gives no rows.
    """
    return _linked_rows(docs, words_per_shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group.

    The row with the smallest doc_id stays, or one without an id if the group has no other.
    Of several such rows, one with the smallest text hash stays; rows that repeat both id
    and text count as one.
    """
    rows = _linked_rows(docs, words_per_shingle, max_bits)
    stay = stored(rows.groupBy("linked", "doc_id", "content").agg(F.count("*").alias("times")).groupBy(
        "linked").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", "times"))
                      .alias("stays")).select("stays.*"), "simhash-stays")
    text_hash = F.xxhash64(docs["text"])

    def chosen(stays: DataFrame) -> DataFrame:
        return docs.join(stays, docs["doc_id"].eqNullSafe(stays["doc_id"])
                         & (text_hash == stays["content"]), "left_semi")

    repeated = chosen(stay.where("times > 1")).withColumn("_content", F.xxhash64("text"))
    return chosen(stay.where("times = 1")).unionByName(
        repeated.dropDuplicates(["doc_id", "_content"]).drop("_content"))
