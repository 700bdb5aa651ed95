import random

from xxhash import xxh64_intdigest

from venuelens.llm import simhash
from venuelens.llm.simhash import fingerprint_links, near_duplicate_groups


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable over links of at most 3 bits, by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if found[b] < found[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    found[a], changed = found[b], True
    return found


def test_groups_match_comparing_all_pairs(make_docs):
    rng = random.Random(3)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(150)] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(150)] = "Edit"
        texts.append(" ".join(words))
    texts += [None, "", "  ", "two words", "Two  WORDS", "é"]
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    expected = groups(prints)
    assert len(set(expected.values())) < 150
    got = near_duplicate_groups(make_docs(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected


def test_links_in_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOT_CELL", 5)
    rng = random.Random(1)
    values = {0}
    for _ in range(3):
        values |= {v ^ (1 << rng.randrange(64)) for v in values for _ in range(5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed
                if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {(r.a, r.b) for r in links} == expected and len(links) == len(expected)


def test_odd_rows(make_docs, odd_rows):
    got = near_duplicate_groups(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    found = {r.doc_id: r.component_id for r in got}
    assert found[1] == found[2] == found[3] == 1 and found[4] == found[5] == 4 and found[7] == 6
    assert found[None] is None
    assert near_duplicate_groups(make_docs([])).collect() == []
