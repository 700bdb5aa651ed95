"""Finding benchmark items inside training documents.

A document is compared with an item through a window of the item's size.  Windows are
placed wherever the document has a word shingle of some item, so no window that could
be similar is missed.  Windows and items get SimHash fingerprints, a multi-index join
on 16-bit blocks brings together all fingerprints within a Hamming radius, and the
pairs found are compared exactly by weighted shingle similarity.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored

BLOCK_BITS = 16
BLOCK_RADIUS = 4                     # 4 blocks: every pair up to 4 * 4 + 3 = 19 bits apart
RADIUS = 4 * BLOCK_RADIUS + 3        # under 0.1% of pairs with similarity 0.8 are further apart
NEAR_ZERO = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1)
             for bits in combinations(range(BLOCK_BITS), n)]


def shingle_hashes(text: Column, words_per_shingle: int) -> Column:
    """Hashes of a text's word shingles in order, repeats included.

    Case is ignored and words end at white space.  A shorter text is one shingle; a text
    without words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def rolled(h: Column) -> Column:
        last = F.size(h) - words_per_shingle + 1
        return F.when(F.size(h) == 0, F.array().cast("array<long>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
            lambda i: F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(words_per_shingle)])))
    # One-element transform: the word hashes are computed once and used by name.
    return F.element_at(F.transform(F.array(hashed), rolled), 1)


def simhash_of(hashes: Column) -> Column:
    """64-bit fingerprint: a bit is set if it is set in over half of ``hashes``."""
    def bit(i: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, i) == 1))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), i)
                      ).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda a, b: a.bitwiseOR(b))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two shingle lists, each shingle weighted by its occurrences."""
    def times(xs: Column, x: Column) -> Column:
        return F.size(F.filter(xs, lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0),
                       lambda n, x: n + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def _blocks(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, BLOCK_BITS * k).bitwiseAND(
        F.lit((1 << BLOCK_BITS) - 1)).cast("int") for k in range(4)]


def fingerprint_matches(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Join rows of equal ``length`` whose fingerprints (``window_print``, ``item_print``) are
    within `RADIUS` bits.

    Two such fingerprints have a 16-bit block with at most `BLOCK_RADIUS` bits between
    them.  Items, the small side, take every block value that near.
    """
    at = F.array(*[F.struct(F.lit(k).alias("block"), b.alias("value"))
                   for k, b in enumerate(_blocks(F.col("window_print")))])
    near = F.array(*[F.struct(F.lit(k).alias("block"), b.alias("value"))
                     for k, b in enumerate(_blocks(F.col("item_print")))])
    masks = F.lit(NEAR_ZERO)
    keyed = items.withColumn("_b", F.explode(near)).withColumn("_m", F.explode(masks)).select(
        *items.columns, F.col("_b.block").alias("block"),
        F.col("_b.value").bitwiseXOR(F.col("_m").cast("int")).alias("value"))
    probes = windows.withColumn("_b", F.explode(at)).select("*", "_b.block", "_b.value").drop("_b")
    apart = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print")))
    # Each pair is kept at its first near block only.
    first = F.coalesce(*[F.when(F.bit_count(x.bitwiseXOR(y)) <= BLOCK_RADIUS, F.lit(k))
                         for k, (x, y) in enumerate(zip(_blocks(F.col("window_print")),
                                                        _blocks(F.col("item_print"))))])
    # Thousands of rows an item, which the planner can't foresee: never broadcast.
    return probes.join(keyed.hint("merge"), ["length", "block", "value"]).where(
        (apart <= RADIUS) & (F.col("block") == first)).drop("block", "value")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, words_per_shingle: int = 5,
                           least_similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, first_word.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  There is one row per
    document and item, for the most similar window (ties: the first), which starts at the
    0-based ``first_word``.  Texts of fewer words than a shingle match only texts of
    exactly those words.  Null and empty texts match nothing, null ids are carried, and
    repeated rows count as one.
    """
    return _found_items(docs, benchmark, words_per_shingle, least_similarity).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, known by doc_id and text."""
    leaks = _found_items(docs, benchmark, 5, 0.8).select(F.col("key").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak"], "left_anti")


def _found_items(docs: DataFrame, benchmark: DataFrame, words_per_shingle: int,
                 least_similarity: float) -> DataFrame:
    """(key, doc_id, item_id, best) of `contaminated_documents`; ``key`` hashes doc_id and text."""
    items = benchmark.select("item_id", shingle_hashes(F.col("text"), words_per_shingle).alias(
        "item")).where(F.size("item") > 0)
    places = items.select(F.size("item").alias("length"), F.posexplode("item").alias("at", "h")
                          ).distinct().groupBy("h").agg(
        F.collect_set(F.struct("at", "length")).alias("places"))

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    hashes = keyed.select("key", shingle_hashes(F.col("text"), words_per_shingle).alias("doc"))
    hits = hashes.select("key", F.size("doc").alias("n"), F.posexplode("doc").alias("pos", "h")
                         ).join(places, "h").select(
        "key", "n", "pos", F.explode("places").alias("p"))
    last = F.greatest(F.col("n") - F.col("p.length"), F.lit(0))
    starts = hits.select("key", F.struct(
        F.greatest(F.least(F.col("pos") - F.col("p.at"), last), F.lit(0)).alias("start"),
        F.col("p.length").alias("length")).alias("w")).distinct()
    starts = stored(starts, "benchmark-windows")

    # The texts of documents with windows are read again; no other text is hashed twice.
    chosen = keyed.join(starts.select("key").distinct(), "key", "left_semi").select(
        "key", "doc_id", shingle_hashes(F.col("text"), words_per_shingle).alias("doc")
    ).dropDuplicates(["key"])
    windows = chosen.join(starts, "key").select(
        "key", "doc_id", F.col("w.start").alias("first_word"), F.col("w.length").alias("length"),
        F.slice("doc", F.col("w.start") + 1, F.col("w.length")).alias("window"))
    windows = stored(windows.withColumn("window_print", simhash_of(F.col("window"))),
                     "benchmark-prints")
    items = stored(items.withColumns({"item_print": simhash_of(F.col("item")), "length": F.size("item")}),
                   "benchmark-items")
    near = fingerprint_matches(windows, items.select("item_print", "length").distinct()).join(
        items, ["item_print", "length"])
    scored = near.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best")
    return scored.where(F.col("similarity") >= least_similarity).groupBy(
        "key", "doc_id", "item_id").agg(best)
