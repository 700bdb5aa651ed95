"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two of its word ends, and its suffix moves before its middle.  Word ends
are found through ranks over the text's bytes, for all texts of a batch at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of bytes: whether one starts a character, and whether it ends a unit.
STARTS, ENDS = 1, 2
SLICE_BYTES = 1 << 24
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def byte_classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each byte of UTF-8 texts that end before ``ends``.

    A unit is white space with the word after it, or white space at a text's end.
    """
    space = _SPACE[data]
    ends_unit = ~space
    ends_unit[:-1] &= space[1:]
    ends_unit[ends - 1] = True
    return STARTS * ((data & 0xC0) != 0x80).astype(np.uint8) + ENDS * ends_unit.astype(np.uint8)


def unit_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Rows (units, characters to the first cut, characters between the cuts) of each text.

    Text i is ``data[offsets[i]:offsets[i + 1]]``.  ``draws`` has a column for each text,
    whose two numbers, modulo its units and one, say after how many units it is cut.
    """
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    matrix = WaveletMatrix(byte_classes(data[offsets[0]:offsets[-1]], ends[ends > starts]), bits=2)

    def units(places: np.ndarray) -> np.ndarray:
        return matrix.rank(ENDS, places) + matrix.rank(ENDS | STARTS, places)

    def characters(places: np.ndarray) -> np.ndarray:
        return matrix.rank(STARTS, places) + matrix.rank(ENDS | STARTS, places)

    before = units(starts)
    n = units(ends) - before
    wanted = np.sort(draws % (n + 1), axis=0) + before
    low, high = np.stack([starts, starts]), np.stack([ends, ends])
    while (low < high).any():           # the first place with that many units before it
        half = (low + high) // 2
        enough = units(half) >= wanted
        low, high = np.where(enough, low, half + 1), np.where(enough, half, high)
    first, second = characters(low)
    return np.stack([n, first - characters(starts), second - first])


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")]))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    draws = np.stack([one.to_numpy(), other.to_numpy()])
    found, at = [np.zeros((3, 0), np.int64)], 0
    while at < len(text):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        found.append(unit_cuts(data, offsets[at:upto + 1], draws[:, at:upto]))
        at = upto
    return pa.StructArray.from_arrays(list(map(pa.array, np.hstack(found))), ["n", "prefix", "middle"])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of ``docs`` (doc_id, text).

    ``rate`` percent of the texts are cut into prefix, middle and suffix after whole units
    (see `byte_classes`), of which a text has ``n``; the others, empty texts and texts that
    hold a marker stay ``plain``, with null lengths.  ``suffix_first`` percent of the cut
    texts take the form ``spm``, suffix before prefix, the others ``psm``.  All choices
    follow from the SHA-256 of ``seed``, a colon and the id, so rows that repeat an id are
    cut alike.  A null text counts as empty, a null id as an empty string.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    text, prefix, middle = F.col("text"), F.col("cuts.prefix"), F.col("cuts.middle")
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    marked = reduce(Column.__or__, [F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = F.when((text == "") | marked | (F.col("h3") % 100 >= rate), "plain").when(
        F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cut = drawn.select("doc_id", "text", form.alias("form"), _cuts("text", "h1", "h2").alias("cuts"))
    parts = [F.lit(PREFIX), F.substring(text, F.lit(1), prefix.cast("int")),
             F.lit(SUFFIX), F.substring(text, (prefix + middle + 1).cast("int"), F.length(text)),
             F.lit(MIDDLE), F.substring(text, (prefix + 1).cast("int"), middle.cast("int"))]
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("cuts.n").alias("n"), "form", F.when(is_cut, prefix).alias("prefix_chars"),
        F.when(is_cut, middle).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(*parts)).when(
            F.col("form") == "spm", F.concat(*parts[2:4], *parts[:2], *parts[4:])).otherwise(text).alias("output"))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that `fill_in_middle` made an output from."""
    def between(start: str, end: str) -> Column:
        after = F.split_part(F.col(output), F.lit(start), F.lit(2))
        return F.split_part(after, F.lit(end), F.lit(1))

    middle = F.split_part(F.col(output), F.lit(MIDDLE), F.lit(2))
    return F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))).when(
        F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(
        F.col(output))
