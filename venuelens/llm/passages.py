"""Passages that nearly repeat an earlier one, within and across documents.

Line breaks do not tell where a copied passage starts, so texts are cut without gaps where
their content says: at the words whose hash is the lowest among all within `REACH` words.  A
copied passage is therefore cut at the same places as its source, whatever stands around it.

Paragraphs that agree in one of `BANDS` bands of MinHash values are compared by the exact
Jaccard similarity of their shingles.  Similar paragraphs, directly or over others, form a
group, of which one paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuelens.llm.tables import linked_groups, stored
from venuelens.llm.windows import RollingHash, lowest_places, mixed, within

REACH = 8                            # paragraphs have 17 words on average, and 8 at least
ANCHOR = 3
SHINGLE = 5
BANDS, ROWS = 5, 2                   # find 99.4% of the pairs with a similarity of 0.8
CROWDED = 200
BATCH = 500
NONE = np.uint64((1 << 64) - 1)
SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def paragraph_starts(rolling: RollingHash, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First words of all paragraphs of texts that stand in a row from ``starts`` to ``ends``."""
    n, width = int(ends[-1]), 2 * REACH + 1
    found = starts[ends > starts]
    if n >= width + ANCHOR - 1:
        low = lowest_places(rolling.all(ANCHOR), width)
        middle = np.arange(len(low)) + REACH
        found = np.concatenate([found, middle[(low == middle) & within(starts, ends, width + ANCHOR - 1, n)]])
    return np.unique(found)


def shingle_hashes(rolling: RollingHash, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For every word, the hash of the shingle that starts there and ends in its paragraph.

    Words without one have `NONE`.  A paragraph shorter than a shingle is one.
    """
    n = int(last[-1])
    hashes = np.full(n, NONE)
    if n >= SHINGLE:
        whole = np.repeat(last, last - first)[:n - SHINGLE + 1] >= np.arange(SHINGLE, n + 1)
        hashes[:n - SHINGLE + 1][whole] = rolling.all(SHINGLE)[whole]
    short = last - first < SHINGLE
    hashes[first[short]] = rolling.of(first[short], last[short])
    return hashes


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """`BANDS` keys for each paragraph, from `ROWS` MinHash values each."""
    none = hashes == NONE
    keys = np.zeros((len(first), BANDS), np.uint64)
    for i, seed in enumerate(SEEDS):
        values = mixed(hashes * seed)
        values[none] = NONE
        keys[:, i // ROWS] = mixed(keys[:, i // ROWS] * SEEDS[0] + np.minimum.reduceat(values, first) + seed)
    return keys


def paragraphs(texts: DataFrame) -> DataFrame:
    """All paragraphs of ``texts`` (doc_id, key, text): their first word, length and content hash.

    Of equal paragraphs that are read together, only one has the ``times`` it occurs, its
    ``bands`` and its ``shingles``.
    """
    def read(ids: pa.Array, keys: pa.Array, texts: list[str | None]) -> pa.RecordBatch | None:
        words = [(t or "").encode().lower().split() for t in texts]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        if not ends[-1]:
            return None
        starts = ends - [len(w) for w in words]
        rolling = RollingHash(np.fromiter(
            (h for w in words for h in map(xxh64_intdigest, w, repeat(0))), np.uint64, int(ends[-1])))
        first = paragraph_starts(rolling, starts, ends)
        last = np.append(first[1:], ends[-1])
        own = np.searchsorted(ends, first, side="right")
        content = rolling.of(first, last)
        _, one, times = np.unique(content, return_index=True, return_counts=True)
        count = np.zeros(len(first), np.int64)
        count[one] = times
        described = count > 0
        hashes = shingle_hashes(rolling, first, last)
        kept = (hashes != NONE) & np.repeat(described, last - first)
        sizes = np.add.reduceat(kept, first, dtype=np.int64)

        def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(own)), keys.take(pa.array(own)), pa.array((first - starts[own]).astype(np.int32)),
            pa.array((last - first).astype(np.int32)), pa.array(content.view(np.int64)), pa.array(count),
            lists(band_keys(hashes, first)[described].ravel().view(np.int64), described * BANDS),
            lists((hashes[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes),
        ], names=["doc_id", "key", "first", "n_words", "content", "times", "bands", "shingles"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                ids, keys, part = batch.slice(at, BATCH).columns
                found = read(ids, keys, part.to_pylist())
                if found is not None:
                    yield found

    return texts.select("doc_id", "key", "text").mapInArrow(
        cut, "doc_id long, key long, first int, n_words int, content long, times long, "
             "bands array<long>, shingles array<int>")


def _similar(a: Column, b: Column, similarity: float) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both >= similarity * (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - both)


def _links(cells: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of similar contents that share a ``cell``."""
    left = cells.select("cell", F.col("content").alias("a"), F.col("shingles").alias("sa"))
    right = cells.select("cell", F.col("content").alias("b"), F.col("shingles").alias("sb"))
    return left.join(right, "cell").where((F.col("a") < F.col("b")) & _similar(
        F.col("sa"), F.col("sb"), similarity)).select("a", "b")


def rare_shingle_cells(contents: DataFrame, similarity: float) -> DataFrame:
    """A cell for each of the rarest shingles of ``contents`` (content, shingles).

    Of n shingles, the rarest n - ceil(similarity * n) + 1 are taken: two similar contents
    always share one of them.  A phrase common to many contents makes no cell.
    """
    each = contents.select("content", F.explode(F.array_distinct("shingles")).alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = each.join(counts, "shingle").withColumn("rank", F.row_number().over(
        Window.partitionBy("content").orderBy("n", "shingle")))
    n = F.size(F.array_distinct("shingles"))
    return ranked.join(contents, "content").where(
        F.col("rank") <= n - F.ceil(similarity * n - 1e-9) + 1).select(
        F.col("shingle").cast("long").alias("cell"), "content", "shingles")


def similar_contents(cells: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of similar contents among those that share a band.

    ``cells`` has (band, content, n) with the number n of contents in the band.  Those in
    bands with over `CROWDED` contents are compared where they share a rare shingle.
    """
    described = stored(cells.join(shingles, "content"), "similar-paragraphs")
    few = described.where(F.col("n") <= CROWDED).select(F.col("band").alias("cell"), "content", "shingles")
    many = described.where(F.col("n") > CROWDED).dropDuplicates(["content"]).select("content", "shingles")
    return _links(few, similarity).unionByName(
        _links(rare_shingle_cells(many, similarity), similarity)).distinct()


def repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the paragraphs that nearly repeat another.

    Of each group of similar paragraphs the one with the smallest (doc_id, place) stays, and
    the others are removals.  Returns doc_id, ``n_removed``, the words in removals, and
    ``passages``, an array of first_word, n_words and component_id, the doc_id whose
    paragraph stays.

    A text under 19 words is one paragraph; null and blank texts have none.  Rows that repeat
    both id and text have the same result, as one row.  Rows without an id come last.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    found = stored(paragraphs(rows), "paragraphs")
    described = found.where("times > 0")
    band = Window.partitionBy("band")
    banded = described.select("content", "times", F.explode("bands").alias("band")).select(
        "band", "content", F.sum("times").over(band).alias("n"),
        (F.min("content").over(band) < F.max("content").over(band)).alias("differ"))
    shared = stored(banded.where("n > 1").select("band", "content", "differ").distinct(), "shared-bands")
    mixed_bands = shared.where("differ").select("band", "content")
    cells = mixed_bands.join(mixed_bands.groupBy("band").agg(F.count("*").alias("n")), "band")
    shingles = described.join(mixed_bands.select("content").distinct(), "content").groupBy("content").agg(
        F.first("shingles").alias("shingles"))
    links = stored(similar_contents(cells, shingles, similarity), "similar-contents")
    groups = linked_groups(links).select(F.col("id").alias("content"), "group")

    again = shared.select("content").distinct().join(groups, "content", "left").select(
        "content", F.coalesce("group", "content").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "first")
    members = stored(found.select("doc_id", "key", "first", "n_words", "content").join(again, "content").select(
        "group", "n_words", place.alias("place")), "repeated-paragraphs")
    stays = members.groupBy("group").agg(F.min("place").alias("stays"), F.max("place").alias("last")).where(
        "stays < last").select("group", "stays")
    removed = members.join(stays, "group").where("place > stays").groupBy("place.key").agg(
        F.sort_array(F.collect_set(F.struct(F.col("place.first").alias("first_word"), "n_words", F.col(
            "stays.doc_id").alias("component_id")))).alias("passages"))
    n_removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    return rows.select("doc_id", "key").join(removed, "key", "left").select(
        "doc_id", F.coalesce(n_removed, F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("passages", F.array()).alias("passages"))
