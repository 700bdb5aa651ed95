import random
from collections import Counter

from pyspark.sql import functions as F

from venuelens.llm.decontamination import (RADIUS, contaminated_documents, fingerprint_matches,
                                           simhash_of)

ITEMS = "item_id long, text string, key string, value string, block string"


def shingles(text):
    w = (text or "").lower().split()
    return [tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))] if w else []


def brute_force(docs, items):
    """Most similar window of the item's size, over all windows of each document."""
    found = {}
    for d, text in docs:
        s = shingles(text)
        for i, item in items:
            t = shingles(item)
            best = 0
            for at in range(max(1, len(s) - len(t) + 1)) if s and t else ():
                a, b = Counter(s[at:at + len(t)]), Counter(t)
                best = max(best, sum((a & b).values()) / sum((a | b).values()))
            if best >= 0.8:
                found[d, i] = round(best, 9)
    return found


def test_matches_comparing_all_windows(spark, make_docs):
    rng = random.Random(8)

    def words(n):
        return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randint(0, 900)}"
                for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(15, 60)))) for i in range(12)] + [(20, "three word item"), (21, None)]
    docs = []
    for d in range(80):
        inner = rng.choice(items[:12])[1].split() if d % 2 else words(20)
        if d % 4 == 1:
            inner[rng.choice([0, 1, -1, -2])] = "changed"
        docs.append((d, " ".join(words(rng.randint(0, 80)) + inner + words(rng.randint(0, 80))).upper()))
    docs += [(100, "Three  word item"), (101, "a three word item"), (102, None), (103, "")]
    benchmark = spark.createDataFrame([(*r, None, None, None) for r in items], ITEMS)
    got = contaminated_documents(make_docs(docs), benchmark).collect()
    expected = brute_force(docs, items)
    assert len(expected) > 30 and (100, 20) in expected
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == expected
    assert len(got) == len(expected)


def test_every_fingerprint_within_the_radius_is_joined(spark):
    rng = random.Random(9)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [x ^ sum(1 << b for b in rng.sample(range(64), n)) for x in items for n in range(0, 22, 3)]

    def frame(values, name):
        return spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, 9) for v in values], f"{name} long, length int")
    got = fingerprint_matches(frame(windows, "window_print"), frame(items, "item_print")).collect()
    expected = sorted((w, i) for w in windows for i in items if (w ^ i).bit_count() <= RADIUS)
    assert sorted((r.window_print % (1 << 64), r.item_print % (1 << 64)) for r in got) == expected
    longer = frame(items, "item_print").withColumn("length", F.lit(10))
    assert fingerprint_matches(frame(windows, "window_print"), longer).isEmpty()


def test_an_item_is_found_whatever_other_items_there_are(spark, make_docs):
    rng = random.Random(12)
    item = [f"w{rng.randrange(10**6)}" for _ in range(46)]
    docs = make_docs([(1, " ".join(item[:38] + ["changed"] * 8 + ["end"] * 20)), (2, " ".join(["start", *item[:39]]))])
    whole, part = (1, " ".join(item)), (2, " ".join(item[:39]))

    def found(*items):
        rows = spark.createDataFrame([(*i, None, None, None) for i in items], ITEMS)
        return {(r.doc_id, r.item_id, round(r.similarity, 6)) for r in contaminated_documents(docs, rows).collect()}
    assert found(whole, part) == found(whole) | found(part)


def test_similar_windows_are_within_the_radius(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(3000):                        # 40 of 45 shingles in common: similarity 0.8
        a = [rng.getrandbits(64) - (1 << 63) for _ in range(50)]
        rows.append((a[:45], a[5:]))
    apart = F.bit_count(simhash_of(F.col("a")).bitwiseXOR(simhash_of(F.col("b"))))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>")
    assert pairs.where(apart > RADIUS).count() <= 0.003 * len(rows)


def test_odd_rows(spark, make_docs, odd_rows):
    benchmark = spark.createDataFrame([(1, "one two", None, None, None), (2, "a" * 5000, None, None, None),
                                       (3, None, None, None, None)], ITEMS)
    got = contaminated_documents(make_docs(odd_rows), benchmark).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(4, 1), (5, 1), (9, 2)]
    assert contaminated_documents(make_docs([]), benchmark).collect() == []
    assert contaminated_documents(make_docs(odd_rows), benchmark.where(F.lit(False))).collect() == []
