import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from venuelens.llm.jobs import tokenizer_file
from venuelens.llm.packing import WordTokenizer, pack_pieces, plan_packing, tokenized_pieces


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=30))
def test_plan_places_every_piece_once_without_overlap(counts):
    ranks, fill = defaultdict(list), defaultdict(list)
    for size, first, n, sequence, offset in plan_packing(counts, 64):
        ranks[size] += range(first, first + n)
        for i in range(n):
            fill[sequence + i].append((offset, size))
    assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in counts.items()}
    for pieces in fill.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 64


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    used = {s + i for _, _, n, s, _ in plan_packing(counts, 2048) for i in range(n)}
    fewest = -(-sum(s * n for s, n in counts.items()) // 2048)
    assert fewest <= len(used) <= 1.01 * fewest


def test_word_tokenizer_equals_whole_texts():
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    texts = ["It's  THE\n\tend.", "", " ", "Éań é x y z \x1c\x85 a", "a<|endoftext|>b <|startoftext|>",
             "1234 don't!!\r\nwe'll 😀😀", "́start ǅ İstanbul ΑΣ σ"]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in WordTokenizer(definition).ids(texts)] == [
        e.ids for e in whole]


def test_packed_sequences_rebuild_every_document(make_docs, odd_rows):
    pieces = tokenized_pieces(make_docs(odd_rows), tokenizer_file(), capacity=256)
    got = pack_pieces(pieces, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc, text in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc, i // 256, i, tuple(ids[i:i + 256])) for i in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist()))
                   for r in got) == expected
    fill = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4
        fill[r.sequence_id].append((r.offset, r.length))
    for held in fill.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_table(make_docs):
    assert pack_pieces(tokenized_pieces(make_docs([]), tokenizer_file())).collect() == []
