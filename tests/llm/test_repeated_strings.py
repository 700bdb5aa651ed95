import random
from collections import Counter

import pytest

from venuelens.llm import repeated_strings
from venuelens.llm.repeated_strings import without_repeats


def brute_force(texts, length):
    """(kept, removed, runs) per text, from all strings of the length."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs))
    return out


def some_texts(rng, n):
    """Texts that share passages at random places, with edits, cuts and overlaps."""
    def noise(k):
        return "".join(rng.choice("abcdefghé ") for _ in range(k))
    pool = [noise(rng.randint(80, 400)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(pool)
            a = rng.randint(0, len(p) // 2)
            p = p[a:rng.randint(a, len(p))]
            if p and rng.random() < 0.4:
                at = rng.randrange(len(p))
                p = p[:at] + rng.choice("xyz") + p[at + 1:]
            parts += [noise(rng.randint(0, 60)), p]
        texts.append("".join(parts))
    return texts


def results(make_docs, texts, length):
    got = without_repeats(make_docs(list(enumerate(texts))), length).collect()
    return [(bytes(r.kept), r.n_removed, r.n_spans) for r in sorted(got, key=lambda r: r.doc_id)]


@pytest.mark.parametrize("length", [60, 100])
def test_matches_all_strings(make_docs, length):
    texts = some_texts(random.Random(length), 60) + ["ab" * 150, "z" * 99, "z" * 300, None, "", "short"]
    assert results(make_docs, texts, length) == brute_force(texts, length)


def test_anchors_with_many_different_stretches(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_strings, "CROWDED", 3)
    texts = some_texts(random.Random(5), 50)
    assert results(make_docs, texts, 60) == brute_force(texts, 60)


def test_odd_rows(make_docs, odd_rows):
    got = without_repeats(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    removed = {(r.doc_id, r.n_bytes): r.n_removed for r in got}
    long = len(odd_rows[6][1])
    assert removed[(6, long)] == removed[(7, long)] == long       # copies
    assert removed[(9, 5000)] == 5000                             # repeats itself
    assert all(n == 0 for (i, _), n in removed.items() if i not in (6, 7, 9))


def test_repeated_rows_repeat_each_other(make_docs):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(250))
    got = without_repeats(make_docs([(1, text), (1, text), (2, "x" + text[:199])])).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in got) == [(1, 250, 1), (1, 250, 1), (2, 0, 0)]


def test_empty_table(make_docs):
    assert without_repeats(make_docs([])).collect() == []
