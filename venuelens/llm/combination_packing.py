"""Packing of token sequences by combinations of lengths that fill a window exactly.

Which lengths go together depends only on how many pieces of each length there are.  All
combinations of a few lengths that fill the window are listed, and non-negative least
squares finds how often to use each so that the lengths are used up as they occur.  The
pieces that rounding leaves over are packed greedily, cutting one where a gap remains.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.byte_pairs import text_encoder
from venuelens.llm.tables import running_rank, stored

TOLERANCE = 0.02            # share of the pieces that the least squares may leave unexplained
RANK_BUCKETS = 256
# length of the piece, its first rank, number of ranks, start and length of the part placed,
# first of as many sequences, offset there
Run = tuple[int, int, int, int, int, int, int]


def window_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of ``lengths``, with repeats, that add up to ``window``.

    Rows are in descending order; a pair's third length is 0.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    one, two = np.meshgrid(lengths, np.append(lengths, 0), indexing="ij")
    rest = window - one - two
    fits = (one >= two) & (two >= rest) & (rest >= 0) & (two > 0)
    fits[fits] = present[rest[fits]] | (rest[fits] == 0)
    return np.stack([one[fits], two[fits], rest[fits]], axis=1)


def repeat_counts(combinations: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """How often to use combinations so that length l is used ``counts[l]`` times.

    Non-negative least squares by the active-set method: the combination that explains most
    of what is left joins the set, the set is solved, and members that would turn negative
    leave it.  The inverse of the set's normal equations is updated, not computed anew.
    Yields the combinations in use, most used first.
    """
    wide, most = len(counts), min(len(counts), len(combinations))
    inverse, columns = np.zeros((most, most)), np.zeros((most, wide))
    members, used, n = np.zeros(most, np.int64), np.zeros(most), 0
    closed, left = np.zeros(len(combinations), bool), counts.astype(float)
    one, two, three = np.ascontiguousarray(combinations.T)
    while np.abs(left).sum() > TOLERANCE * counts.sum():
        gain = left[one] + left[two] + left[three]
        gain[closed] = 0
        best = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[best] <= 1e-9 * counts.sum():
            break
        closed[best] = True
        column = np.bincount(combinations[best], minlength=wide).astype(float)
        column[0] = 0
        overlap = columns[:n, combinations[best]].sum(axis=1)       # column 0 holds zeros
        shared = np.einsum("ij,j->i", inverse[:n, :n], overlap)
        apart = column @ column - overlap @ shared
        if apart < 1e-9:                                    # follows from the set's members
            continue
        inverse[:n, :n] += np.outer(shared / apart, shared)
        inverse[n, :n] = inverse[:n, n] = -shared / apart
        inverse[n, n] = 1 / apart
        step = column @ left / apart
        columns[n], members[n], used[n] = column, best, 0
        target = np.append(used[:n] - shared * step, step)
        n += 1
        while (target <= 0).any():
            low = np.flatnonzero(target <= 0)
            share = used[low] / np.maximum(used[low] - target[low], 1e-300)
            out, last = int(low[share.argmin()]), n - 1
            used[:n] += share.min() * (target - used[:n])
            closed[members[out]] = False
            link = inverse[:n, out] / inverse[out, out]
            target -= link * target[out]
            inverse[:n, :n] -= np.outer(link, inverse[out, :n])
            order = np.arange(n)
            order[out] = last
            inverse[out, :n], inverse[:n, out] = inverse[last, :n], inverse[:n, last]
            inverse[out, out] = inverse[last, last]
            for kept in (columns, members, used):
                kept[out] = kept[last]
            target[out], n = target[last], last
            target = target[:n]
        used[:n] = target
        left = counts - np.einsum("i,ij->j", target, columns[:n])
        left[0] = 0
    for at in np.argsort(-used[:n], kind="stable"):
        yield combinations[members[at]], float(used[at])


class Plan:
    """Places for pieces that are known only by length and rank."""

    def __init__(self, counts: dict[int, int]):
        self.runs: list[Run] = []
        self.sequences = 0
        self.left = defaultdict(int, counts)
        # Pieces by length as (length, first rank, number, start) of the pieces they are parts of.
        self.stock = defaultdict(list, {s: [(s, 0, n, 0)] for s, n in counts.items()})

    def _take(self, length: int, n: int) -> list[tuple[int, int, int, int]]:
        self.left[length] -= n
        taken = []
        while n:
            whole, rank, held, start = self.stock[length].pop()
            if held > n:
                self.stock[length].append((whole, rank + n, held - n, start))
            taken.append((whole, rank, min(n, held), start))
            n -= taken[-1][2]
        return taken

    def _put(self, pieces: list[tuple[int, int, int, int]], length: int, offset: int) -> None:
        sequence = self.sequences
        for whole, rank, n, start in pieces:
            self.runs.append((whole, rank, n, start, length, sequence, offset))
            sequence += n

    def fill(self, lengths: list[int], n: int, gap: int = 0, cut: int = 0) -> None:
        """Make ``n`` sequences of pieces of these lengths, closed by a part, ``gap`` long, of a
        piece of length ``cut``."""
        offset = 0
        for length in lengths:
            self._put(self._take(length, n), length, offset)
            offset += length
        if gap:
            pieces = self._take(cut, n)
            self._put(pieces, gap, offset)
            self.stock[cut - gap] += [(whole, rank, held, start + gap) for whole, rank, held, start in pieces]
            self.left[cut - gap] += n
        self.sequences += n


def plan_combinations(counts: dict[int, int], window: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length (1 to ``window``), without padding.

    All sequences are ``window`` long, but for what is left at the end: it goes to shorter
    ones whose lengths are different powers of two.
    """
    plan = Plan({s: n for s, n in counts.items() if n and s < window})
    amounts = np.zeros(window + 1, np.int64)
    for length, n in plan.left.items():
        amounts[length] = n
    for combination, repeats in repeat_counts(window_combinations(np.flatnonzero(amounts), window), amounts):
        lengths = [int(s) for s in combination if s]
        n = min([round(repeats), *(plan.left[s] // lengths.count(s) for s in lengths)])
        if n:
            plan.fill(lengths, n)
    total = sum(s * n for s, n in plan.left.items())
    while total:
        gap = size = window if total >= window else 1 << (total.bit_length() - 1)
        free = {s: n for s, n in plan.left.items() if n}
        lengths: list[int] = []
        while gap and (fitting := [s for s, n in free.items() if s <= gap and n > lengths.count(s)]):
            lengths.append(max(fitting))
            gap -= lengths[-1]
        cut = max(s for s, n in free.items() if n > lengths.count(s)) if gap else 0
        uses = [*lengths, cut] if gap else lengths
        n = min(free[s] // uses.count(s) for s in set(uses))
        plan.fill(lengths, n, gap, cut)
        total -= n * size
    if counts.get(window):
        plan.runs.append((window, 0, counts[window], 0, window, plan.sequences, 0))
    return plan.runs


def tokenized_texts(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """(row, doc_id, doc_tokens, ids): token ids of every text, closed by ``end_id``.

    ``tokenizer_path`` names a byte-level ``tokenizers`` file; it is read here and sent to
    the tasks.  ``ids`` holds little-endian unsigned 32-bit numbers; ``row`` tells repeated
    ids apart.  A null text counts as empty.  The table is stored, so texts are encoded once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.ids(text.as_py()).tobytes() + end for text in part["text"]]
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"], "doc_id": part["doc_id"],
                    "doc_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"),
                           F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(numbered.mapInArrow(encode, "row long, doc_id long, doc_tokens long, ids binary"),
                  "token-ids", compression="zstd")


def pack_combinations(texts: DataFrame, window: int = 1024) -> DataFrame:
    """Place all ids of `tokenized_texts` in sequences of at most ``window``.

    Returns a row for each piece: doc_id, doc_tokens, start (the document's ids before it),
    length, ids, sequence_id and offset.  Texts longer than the window are cut at its
    multiples, others only to close a gap.  Nothing is padded (see `plan_combinations`).

    The plan that is broadcast depends on the lengths that occur, at most ``window`` many,
    not on the number of texts.  Ranks are given to lengths alone; ids move once.
    """
    pieces = texts.select("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1,
                                                      F.lit(window).cast("long"))).alias("from"), "doc_tokens").select(
        "row", "from", F.least(F.lit(window), F.col("doc_tokens") - F.col("from")).alias("whole"),
        F.pmod(F.xxhash64("row", "from"), F.lit(RANK_BUCKETS)).alias("bucket"))
    counts = {r[0]: r[1] for r in pieces.groupBy("whole").count().collect()}
    runs = texts.sparkSession.createDataFrame(
        plan_combinations(counts, window),
        "planned long, first long, n long, skip long, length long, sequence long, offset long")
    ranked = running_rank(pieces, ["whole"], "bucket", [F.col("row"), F.col("from")])
    placed = ranked.join(F.broadcast(runs), (F.col("whole") == F.col("planned")) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("first") + F.col("n"))).select(
        "row", (F.col("from") + F.col("skip")).alias("start"), "length",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    return placed.join(texts, "row").select(
        "doc_id", "doc_tokens", "start", "length",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
        "sequence_id", "offset")
