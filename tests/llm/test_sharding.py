import zlib
from collections import Counter

from venuelens.llm.sharding import interleave_shards


def test_shards_are_even_and_match_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 250 + ["small"] * 47 + [f"single{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, f"text {i}", s) for i, s in enumerate(sources)],
                                 "doc_id long, text string, source string").repartition(5)
    got = interleave_shards(docs, shards=8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(sources)))
    rows = Counter(r.shard for r in got)
    assert set(rows) == set(range(8)) and max(rows.values()) - min(rows.values()) <= 1
    for s, n in rows.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    for source, total in (("big", 700), ("mid", 250), ("small", 47)):
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[s] - total / 8) <= 4 for s in range(8))
    # Another seed gives another order.
    other = {r.doc_id: (r.shard, r.slot) for r in interleave_shards(docs, 8, seed=8).collect()}
    assert other != {r.doc_id: (r.shard, r.slot) for r in got}


def test_odd_rows(make_docs, odd_rows):
    got = interleave_shards(make_docs(odd_rows), shards=3).collect()
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in odd_rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    rows = Counter(r.shard for r in got)
    assert max(rows.values()) - min(rows.values()) <= 1
    assert interleave_shards(make_docs([]), shards=3).collect() == []
