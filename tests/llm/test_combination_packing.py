import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from venuelens.llm import combination_packing as packing
from venuelens.llm.byte_pairs import TextEncoder, WordEncoder


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def definition(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        return file.read()


def padded(fills, window):
    """Tokens of padding: to the window, unless a sequence's length is a power of two."""
    return sum(window - f for f in fills if f & (f - 1))


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=40))
def test_plan_places_every_token_once_without_padding(counts):
    covered, fill = defaultdict(list), defaultdict(list)
    for whole, first, n, start, length, sequence, offset in packing.plan_combinations(counts, 64):
        for i in range(n):
            covered[whole, first + i].append((start, length))
            fill[sequence + i].append((offset, length))
    assert Counter(whole for whole, _ in covered) == counts
    for places, total in [(p, whole) for (whole, _), p in covered.items()] + [(p, None) for p in fill.values()]:
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
        assert end == total if total else end <= 64
    assert padded([sum(n for _, n in p) for p in fill.values()], 64) == 0


def test_repeat_counts_use_lengths_as_they_occur():
    rng = random.Random(4)
    combinations = packing.window_combinations(np.arange(1, 100), 100)
    assert {tuple(sorted(c[c > 0])) for c in combinations} == {
        tuple(sorted(x for x in (a, b, 100 - a - b) if x)) for a in range(1, 100) for b in range(100 - a + 1)
        if b < 100 and 0 < a}
    wanted = np.zeros(101, np.int64)
    for _ in range(5000):
        for length in combinations[rng.randrange(len(combinations))]:
            wanted[length] += length > 0
    used = np.zeros(101)
    for combination, repeats in packing.repeat_counts(combinations, wanted):
        assert repeats > 0
        np.add.at(used, combination[combination > 0], repeats)
    assert np.abs(used - wanted).sum() <= packing.TOLERANCE * wanted.sum() + 1e-6


def test_few_documents_are_cut():
    rng = random.Random(2)
    counts = Counter(min(1024, int(rng.lognormvariate(5.5, 0.9)) + 1) for _ in range(100_000))
    cut = sum(n for whole, _, n, _, length, _, _ in packing.plan_combinations(counts, 1024) if length < whole)
    assert cut < 0.03 * sum(counts.values())


def test_encoders_equal_the_tokenizers_library():
    rng = random.Random(3)
    texts = ["", " ", "It's  THE\n\tend. ", "Éán 😀　x\x1cy\x85", "a<|endoftext|>b <|startoftext|>"] + [
        "".join(rng.choice("abcdest  '\n\t1<|éÉß÷Σ\x1c ") for _ in range(rng.randrange(60))) for _ in range(3000)]
    encoder = TextEncoder(definition("byte_bpe_50k.json"))
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert [encoder.ids(t).tolist() for t in texts] == [e.ids for e in whole]
    words = WordEncoder(definition("word_bpe_49k.json"))
    whole = words.whole.encode_batch(texts, add_special_tokens=False)
    got = words.ids(texts)
    assert [np.frombuffer(got[t], "<u4").tolist() for t in texts] == [e.ids for e in whole]


def test_sequences_rebuild_every_document(make_docs, odd_rows):
    rows = odd_rows + [(100 + i, "so it goes on " * (i * 7 % 90)) for i in range(200)]
    got = packing.pack_combinations(packing.tokenized_texts(make_docs(rows), tokenizer_path()), 256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter((doc, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)) for doc, text in rows)
    # Rows that repeat an id have equal texts here, but for none without an id.
    parts, fill = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        parts[r.doc_id].append((r.start, ids, r.doc_tokens))
        fill[r.sequence_id].append((r.offset, r.length))
    for (doc, ids), copies in expected.items():
        seen = Counter()
        for start, piece, total in parts[doc]:
            assert tuple(piece) == ids[start:start + len(piece)] and total == len(ids)
            seen.update(range(start, start + len(piece)))
        assert seen == {i: copies for i in range(len(ids))}
    for held in fill.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    assert padded([sum(n for _, n in held) for held in fill.values()], 256) == 0


def test_empty_table(make_docs):
    assert packing.pack_combinations(packing.tokenized_texts(make_docs([]), tokenizer_path())).collect() == []
