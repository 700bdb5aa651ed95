"""Packing of tokenised documents into as few fixed-length sequences as possible.

A packing depends only on how many pieces of each length there are.  So the lengths
are counted, the packing is planned once over those counts (at most one count per
possible length, whatever the corpus), and pieces then take the planned places by
their rank among pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.byte_pairs import WordEncoder
from venuelens.llm.tables import running_rank, stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"
CACHE_WORDS = 400_000
RANK_BUCKETS = 256


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    For tokenizers that drop white space and never join characters across it, a text's
    ids are its words' ids in a row.  Words are cut at spaces and line feeds only; other
    white space stays inside a word and is handled by the encoder.
    """

    def __init__(self, definition: str):
        self.encoder = WordEncoder(definition)
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        distinct, known = set().union(*words), self.known
        found = self.encoder.ids([w for w in distinct if w not in known])
        # Frequent words come early, so a full memory keeps what it has.
        if len(known) < CACHE_WORDS:
            known.update(found)
            found = known
        else:
            found.update((w, known[w]) for w in distinct if w in known)
        return [b"".join([found[w] for w in ws]) for ws in words]


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it knows."""
    return WordTokenizer(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut to ``capacity`` ids.

    ``tokenizer_path`` names a word-level ``tokenizers`` file (see `WordTokenizer`); it
    is read here and sent to the tasks.  Only documents over ``capacity`` are cut; their
    last piece may be shorter.  ``start`` counts the document's ids before the piece.  A
    null or empty text gives one piece that holds only ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    step, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _tokenizer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                rows = []
                for doc, ids in zip(part["doc_id"], words.ids(part["text"].tolist())):
                    ids += end
                    rows += [(doc, i // step, i // 4, len(p) // 4, p)
                             for i in range(0, len(ids), step) if (p := ids[i:i + step])]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Returns runs (length, first_rank, n, first_sequence, offset): the n pieces of that
    length from first_rank on go to n consecutive sequences, each at ``offset``.  Pieces
    over a third of the capacity fit at most twice into a sequence: each, longest first,
    is matched with the longest other that fits.  The rest go, longest first, to the
    fullest sequence with room.
    """
    left = {s: n for s, n in counts.items() if n}
    rank: dict[int, int] = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []                              # distinct gaps, ascending
    rooms: dict[int, list[tuple[int, int]]] = {}      # gap -> (first sequence, n)
    sequences = 0

    def put(size: int, n: int, sequence: int, offset: int) -> None:
        runs.append((size, rank[size], n, sequence, offset))
        rank[size] += n
        left[size] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in rooms:
                insort(gaps, gap)
                rooms[gap] = []
            rooms[gap].append((sequence, n))

    large = sorted(s for s in left if 3 * s > capacity)
    for size in reversed(large):
        while left[size]:
            mates = [s for s in large if s <= min(size, capacity - size)
                     and left[s] > (s == size)]
            mate = mates[-1] if mates else None
            n = (left[size] if mate is None else left[size] // 2 if mate == size
                 else min(left[size], left[mate]))
            put(size, n, sequences, 0)
            if mate is not None:
                put(mate, n, sequences, size)
            leave(capacity - size - (mate or 0), sequences, n)
            sequences += n

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                n = -(-left[size] // (capacity // size))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            first, n = rooms[gap].pop()
            if not rooms[gap]:
                del rooms[gap]
                gaps.pop(at)
            each = min(gap // size, left[size])       # pieces that fill one such gap
            full = min(n, left[size] // each)
            for i in range(each):
                put(size, full, first, capacity - gap + i * size)
            leave(gap - each * size, first, full)
            leave(gap, first + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (doc_id, piece, length).

    Lengths are 1 to ``capacity``; other columns are carried along.  A sequence's pieces
    follow each other without gaps.  Repeated rows are packed like others, and an empty
    table gives no rows.  The plan that is broadcast has a few runs for each possible
    length, however many pieces there are.
    """
    spark = pieces.sparkSession
    kept = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces", compression="zstd")
    counts = {r[0]: r[1] for r in kept.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_packing(counts, capacity),
        "_length long, _first long, _n long, sequence_id long, offset long")
    # Only lengths are ranked; what else a piece holds, its ids for one, moves once.
    lengths = kept.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(RANK_BUCKETS)).alias("_b"))
    ranked = running_rank(lengths, ["length"], "_b", [F.col("_row")], "_rank", "_total")
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length"))
                         & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_first") + F.col("_n"))).select(
        "_row", (F.col("sequence_id") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")
    return kept.join(placed, "_row").select(*pieces.columns, "sequence_id", "offset")
