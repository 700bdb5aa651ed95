"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor, its lowest-hashed part, so equal strings
have equal anchors.  Neighbouring strings with one anchor are handled as one stretch:

1. Stretches whose anchor occurs once hold no repeat and go no further.
2. Stretches that occur whole more than once are repeats from end to end.
3. The others share an anchor but differ around it.  Their blocks are suffix-sorted in
   one array per bucket of anchors; neighbours in the array that agree over as many
   blocks as any repeated string covers are candidates, which are compared by byte.

Only stretches of step 3 are moved as text, a few hundred bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.suffix_array import suffix_array
from venuelens.llm.tables import stored
from venuelens.llm.windows import RollingHash, lowest_places, mixed, within

BLOCK = 16
ANCHOR = 40
BUFFER_BYTES = 1 << 20
STRETCHES_PER_BUCKET = 4000
CROWDED = 2000
SPANS = "key long, first long, last long"
STRETCH = "name long, whole long, key long, first long, last long, anchor int"


def _buffers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their texts joined in one buffer, and each text's start and end there."""
    for batch in batches:
        sizes = batch["text"].map(len).to_numpy(dtype=np.int64)
        for _, part in batch.groupby(np.cumsum(sizes) // BUFFER_BYTES, sort=False):
            ends = np.cumsum(part["text"].map(len).to_numpy(dtype=np.int64))
            yield (part, np.frombuffer(b"".join(part["text"]), np.uint8),
                   np.concatenate([[0], ends[:-1]]), ends)


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of ``texts`` (key, text as binary): see `STRETCH`.

    ``first`` to ``last`` are byte places in the text, ``anchor`` the anchor's place in
    the stretch, ``name`` its hash and ``whole`` that of the stretch.
    """
    anchor = min(ANCHOR, length)
    width = length - anchor + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, buffer, starts, ends in _buffers(batches):
            if len(buffer) < length:
                continue
            rolling = RollingHash(buffer)
            names = rolling.all(anchor)
            place = lowest_places(names, width)
            inside = within(starts, ends, length, len(buffer))
            text = np.searchsorted(ends, np.arange(len(place)), side="right")
            new = np.ones(len(place), bool)
            new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
            first = np.flatnonzero(new & inside)
            # A stretch ends before the next change, or where its text has no room left.
            change = np.append(np.flatnonzero(new | ~inside), len(place))
            after = change[np.searchsorted(change, first, side="right")]
            last = after - 1 + length
            at = place[first] - first
            whole = mixed(rolling.of(first, last) ^ (last - first).astype(np.uint64)
                          ^ (at.astype(np.uint64) << np.uint64(32)))
            own = text[first]
            yield pd.DataFrame({
                "name": names[place[first]].view(np.int64), "whole": whole.view(np.int64),
                "key": part["key"].to_numpy()[own], "first": first - starts[own],
                "last": last - starts[own], "anchor": at.astype(np.int32)})

    return texts.mapInPandas(cut, STRETCH)


def repeats_near_anchors(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of single stretches (n = 1) that another stretch of ``group`` repeats.

    Rows have name, key, first, anchor, n and the stretch's ``text``.  Equal strings lie
    equally far from their anchors, so texts are cut in blocks counted from there, and a
    string of ``length`` bytes covers at least ``run`` whole blocks.
    """
    run = (length - BLOCK + 1) // BLOCK
    sizes = group["text"].map(len).to_numpy(dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    rolling = RollingHash(np.frombuffer(b"".join(group["text"]), np.uint8))
    anchor, name = group["anchor"].to_numpy(np.int64), group["name"].to_numpy(np.int64).view(np.uint64)

    blocks = (sizes - anchor % BLOCK) // BLOCK
    row = np.repeat(np.arange(len(group)), blocks)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = starts[row] + anchor[row] % BLOCK + BLOCK * nth
    offset = (at - starts[row] - anchor[row]).astype(np.uint64)
    symbols = mixed(rolling.of(at, at + BLOCK) ^ mixed(name[row] + offset))
    _, symbol, times = np.unique(symbols, return_inverse=True, return_counts=True)

    # Blocks seen once end any repeat; one of a row of them is enough to say so.
    single = times[symbol] == 1
    keep = ~single | np.append(True, ~single[:-1])
    sequence, source = np.where(single, -1, symbol)[keep], np.flatnonzero(keep)
    order = suffix_array(sequence)
    if len(order) <= run:
        return pd.DataFrame({"key": [], "first": [], "last": []}).astype("int64")
    prefix = np.zeros(len(sequence), np.uint64)
    prefix[:len(sequence) - run + 1] = RollingHash(sequence + 1).all(run)
    prefix[len(sequence) - run + 1:] = np.arange(run - 1)
    same = prefix[order[1:]] == prefix[order[:-1]]
    shared = source[order[np.append(same, False) | np.append(False, same)]]

    # Every string that has its first whole block at a shared place, compared in full.
    begin = (at[shared][:, None] - np.arange(BLOCK)).ravel()
    of = np.repeat(row[shared], BLOCK)
    fits = (begin >= starts[of]) & (begin + length <= ends[of])
    begin, of = begin[fits], of[fits]
    strings = mixed(rolling.of(begin, begin + length) ^ mixed(
        name[of] + (begin - starts[of] - anchor[of]).astype(np.uint64)))
    _, which, seen = np.unique(strings, return_inverse=True, return_counts=True)
    found = (seen[which] > 1) & (group["n"].to_numpy()[of] == 1)
    begin, of = begin[found], of[found]
    first = group["first"].to_numpy(np.int64)[of] + begin - starts[of]
    return _merged(group["key"].to_numpy(np.int64)[of], first, first + length)


def _merged(key: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    """Overlapping and touching spans of a key as one; all spans have one length."""
    order = np.lexsort((first, key))
    key, first, last = key[order], first[order], last[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (first[1:] > last[:-1])
    begins = np.flatnonzero(new)
    return pd.DataFrame({"key": key[begins], "first": first[begins],
                         "last": last[np.append(begins[1:], len(key)) - 1] if len(key) else last})


def _crowded_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Like `repeats_near_anchors` for anchors with very many different stretches.

    Each string counts by its own hash, so no task has to hold an anchor's stretches.
    """
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, buffer, starts, ends in _buffers([batch]):
                sizes = ends - starts - length + 1
                row = np.repeat(np.arange(len(part)), sizes)
                begin = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = starts[row] + begin
                column = {c: part[c].to_numpy()[row] for c in ("name", "anchor", "key", "first", "n")}
                place = (begin - column["anchor"]).astype(np.uint64)
                text = mixed(RollingHash(buffer).of(at, at + length) ^ mixed(
                    column["name"].view(np.uint64) + place))
                yield pd.DataFrame({"string": text.view(np.int64), "key": column["key"],
                                    "first": column["first"] + begin, "n": column["n"]})

    rows = stored(contexts.mapInPandas(strings, "string long, key long, first long, n long"),
                  "crowded-strings")
    again = rows.groupBy("string").agg(F.count("*").alias("c")).where("c > 1").select("string")
    return rows.where("n = 1").join(again, "string").select(
        "key", "first", (F.col("first") + length).alias("last"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(key, first, last) of bytes covered by repeated strings of ``length``; may overlap.

    ``texts`` has key and text (binary).  Rows with equal keys must have equal texts.
    """
    cut = stored(stretches(texts, length), "stretches")
    names = stored(cut.groupBy("name").agg(F.count("*").alias("c")).where("c > 1").select("name"),
                   "shared-anchors")
    shared = stored(cut.join(names, "name"), "shared-stretches")
    wholes = shared.groupBy("name", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "anchor")).alias("one"))
    wholes = stored(wholes, "different-stretches")
    again = wholes.where("n > 1").select("name", "whole")
    complete = shared.join(again, ["name", "whole"]).select("key", "first", "last")

    # Anchors with a stretch that occurs once, and all the stretches it may share with.
    open_names = wholes.groupBy("name").agg(
        F.count("*").alias("different"), F.min("n").alias("least")).where(
        "different > 1 and least = 1").select("name", "different")
    pieces = wholes.join(open_names, "name").select("name", "n", "different", "one.*").groupBy(
        "key").agg(F.collect_list(F.struct(
            "name", "n", "different", "first", "last", "anchor")).alias("pieces"))
    contexts = stored(texts.join(pieces, "key").select("key", "text", F.explode("pieces").alias(
        "p")).select("key", "p.*", F.expr("substring(text, int(p.first) + 1, int(p.last - p.first))")
                     .alias("text")), "contexts")
    buckets = contexts.count() // STRETCHES_PER_BUCKET + 1
    sorted_ = contexts.where(F.col("different") <= CROWDED).groupBy(
        F.pmod("name", F.lit(buckets)).alias("bucket")).applyInPandas(
        lambda group: repeats_near_anchors(group, length), SPANS)
    crowded = _crowded_spans(contexts.where(F.col("different") > CROWDED), length)
    return complete.unionByName(sorted_).unionByName(crowded)


def _removals(docs: DataFrame, length: int, found: str, cut) -> DataFrame:
    """``docs`` with ``_d``, what ``cut`` makes of each row's text and its spans.

    ``found`` is the type of ``_d``.  Text columns are UTF-8 bytes, null texts empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select(F.col("_key").alias("key"), text.alias("text")), length)
    spans = spans.groupBy(F.col("key").alias("_key")).agg(
        F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))

    @F.pandas_udf(found)
    def drop(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        return pd.DataFrame([cut(*_cut_out(t, none if f is None else f, none if l is None else l))
                             for t, f, l in zip(text, firsts, lasts)],
                            columns=[c.split()[0] for c in found.split(", ")])

    return rows.join(spans, "_key", "left").withColumn("_d", drop(text, "_first", "_last"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of ``docs`` (doc_id, text) without strings that occur more than once.

    Texts are taken as UTF-8 bytes.  Each byte goes that lies in a string of ``length``
    bytes which also starts anywhere else, in the same document too; strings may overlap,
    never span documents, and are judged on the texts as given.  Returns every row's
    doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and ``kept`` (binary).
    Null texts are empty; repeated rows repeat each other; an empty table gives no rows.
    """
    done = _removals(docs.select("doc_id", "text"), length,
                     "kept binary, n_removed long, n_spans long", lambda *parts: parts)
    size = F.octet_length(F.coalesce("text", F.lit("")))
    return done.select("doc_id", size.cast("long").alias("n_bytes"), "_d.*")


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with such strings cut out of its texts, see `without_repeats`.

    A character that loses some of its bytes goes whole.  ``n_chars``, if there, is
    counted anew.
    """
    done = _removals(docs, length, "text string",
                     lambda kept, removed, runs: (kept.decode("utf-8", "ignore"),))
    text = F.col("_d.text")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return done.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def _cut_out(text: bytes, firsts: np.ndarray, lasts: np.ndarray) -> tuple[bytes, int, int]:
    """The text outside all spans, the bytes removed and the number of unbroken runs."""
    kept, at, runs = [], -1, 0
    for first, last in sorted(zip(firsts.tolist(), lasts.tolist())):
        if first > at:
            kept.append(text[max(at, 0):first])
            runs += 1
        at = max(at, last)
    kept.append(text[max(at, 0):])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), runs
