import random

import numpy as np

from venuelens.llm import passages
from venuelens.llm.passages import REACH, SHINGLE, paragraphs, repeated_passages


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 5000)}" for _ in range(n)]


def edited(rng, passage, every):
    near = list(passage)
    for at in reversed(range(rng.randint(5, every), len(near), every)):
        near[at:at + 1] = rng.choice([["changed"], [], [near[at], "added"]])
    return near


def cut_texts(spark, rows):
    """Every paragraph as (doc_id, first word) with its words, as the operator cuts them."""
    texts = dict(rows)
    table = spark.createDataFrame([(i, i, t) for i, t in rows], "doc_id long, key long, text string")
    return {(r.doc_id, r.first): texts[r.doc_id].lower().split()[r["first"]:r["first"] + r.n_words]
            for r in paragraphs(table).select("doc_id", "first", "n_words").collect()}


def shingles(text):
    return {tuple(text[i:i + SHINGLE]) for i in range(max(1, len(text) - SHINGLE + 1))}


def removals_by_all_pairs(cut, similarity=0.8):
    """(doc_id, first word) of all but the first paragraph of each group, from every pair."""
    places = sorted(cut)
    sets = [shingles(cut[p]) for p in places]
    group = list(range(len(places)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and both >= similarity * (len(a) + len(sets[j]) - both):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {places[i]: places[root(i)][0] for i in range(len(places)) if root(i) != i}


def edited_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(0, n, 2):
        passage = words(rng, rng.randint(40, 240))
        rows += [(i, " ".join(words(rng, rng.randint(0, 40)) + passage)),
                 (i + 1, " ".join(edited(rng, passage, rng.choice([15, 25, 50])) + words(rng, 40)))]
    return rows


def found_removals(make_docs, rows):
    return {(r.doc_id, p.first_word): p.component_id
            for r in repeated_passages(make_docs(rows)).collect() for p in r.passages}


def test_paragraphs_cover_every_word_once(spark):
    rows = edited_rows(1, 40) + [(100, "short text"), (101, "la " * 200), (102, "")]
    cut = cut_texts(spark, rows)
    for i, text in rows:
        parts = [cut[p] for p in sorted(cut) if p[0] == i]
        assert [w for part in parts for w in part] == text.lower().split()
        assert len(parts) < 2 or min(map(len, parts)) >= REACH


def test_removals_equal_those_of_all_pairs(spark, make_docs):
    rows = edited_rows(2, 300)
    expected = removals_by_all_pairs(cut_texts(spark, rows))
    got = found_removals(make_docs, rows)
    assert len(expected) > 300 and got.items() <= expected.items()
    assert len(got) >= 0.98 * len(expected)


def test_crowded_bands_lose_no_link(spark, make_docs, monkeypatch):
    rng = random.Random(3)
    phrase = words(rng, 14)
    rows = edited_rows(4, 100) + [(1000 + i, " ".join(phrase + words(rng, i % 4))) for i in range(60)]
    expected = removals_by_all_pairs(cut_texts(spark, rows))
    monkeypatch.setattr(passages, "CROWDED", 1)
    got = found_removals(make_docs, rows)
    assert got.items() <= expected.items() and len(got) >= 0.98 * len(expected)


def test_copied_passages_are_found_wherever_they_stand(make_docs):
    rng = random.Random(6)
    rows, shares = [], []
    for i in range(0, 400, 2):
        passage = words(rng, rng.randint(80, 200))
        rows += [(i + k, " ".join(words(rng, rng.randint(0, 90)) + passage + words(rng, rng.randint(0, 90))))
                 for k in (0, 1)]
        shares.append((i + 1, len(passage)))
    got = {r.doc_id: r for r in repeated_passages(make_docs(rows)).collect()}
    assert all(r.n_removed == 0 for i, r in got.items() if i % 2 == 0)
    assert all(p.component_id == i - 1 for i, _ in shares for p in got[i].passages)
    assert np.mean([got[i].n_removed > 0 for i, _ in shares]) >= 0.98
    assert np.mean([got[i].n_removed / n for i, n in shares]) > 0.7


def test_short_texts_are_compared_whole(make_docs):
    got = {r.doc_id: r.n_removed for r in repeated_passages(make_docs(
        [(1, "Call us today"), (2, "call  us today"), (3, "call us"), (4, "call us today or never")])).collect()}
    assert got == {1: 0, 2: 3, 3: 0, 4: 0}


def test_a_text_that_repeats_itself_keeps_one_copy(make_docs):
    line = words(random.Random(10), 40)
    got = repeated_passages(make_docs([(1, " ".join(line * 10)), (2, " ".join(words(random.Random(11), 400)))]))
    removed = {r.doc_id: r.n_removed for r in got.collect()}
    assert removed[2] == 0 and 300 <= removed[1] <= 360


def test_odd_rows(make_docs, odd_rows):
    got = repeated_passages(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    removed = {r.doc_id: r.n_removed for r in got}
    assert removed[6] == 0 and removed[7] == 30_000 and removed[5] == 2
    assert all(n == 0 for i, n in removed.items() if i not in (5, 7))
    assert repeated_passages(make_docs([])).collect() == []
