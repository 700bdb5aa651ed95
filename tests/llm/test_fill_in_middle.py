import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from venuelens.llm import fill_in_middle as fim
from venuelens.llm.wavelet import WaveletMatrix

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = st.text(st.sampled_from("ab é😀\n\t \x0b\x85 <P>SM"), max_size=40)


def by_hand(doc, text):
    """The transformation, written out for one text."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.lists(st.integers(0, 7), max_size=300))
def test_ranks_equal_counts(symbols):
    matrix = WaveletMatrix(np.array(symbols, np.uint8), bits=3)
    for symbol in range(8):
        got = matrix.rank(symbol, np.arange(len(symbols) + 1)).tolist()
        assert got == [symbols[:i].count(symbol) for i in range(len(symbols) + 1)]


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)), min_size=1, max_size=8))
def test_cuts_lie_at_unit_ends(rows):
    encoded = [t.encode() for t, _, _ in rows]
    offsets = np.cumsum([3, *map(len, encoded)])          # as in a slice of a larger buffer
    got = fim.unit_cuts(np.frombuffer(b"a b" + b"".join(encoded), np.uint8), offsets,
                        np.array([[a for _, a, _ in rows], [b for _, _, b in rows]]))
    for (text, a, b), (n, prefix, middle) in zip(rows, got.T.tolist()):
        units = UNIT.findall(text)
        first, second = sorted((a % (n + 1), b % (n + 1)))
        assert (n, prefix, middle) == (len(units), len("".join(units[:first])), len("".join(units[first:second])))


def test_outputs_equal_those_by_hand_and_give_the_text_back(make_docs, odd_rows):
    rows = odd_rows + [(100 + i, f" word{i}  é\n😀 <P <<S M> end{i} " * (i % 7)) for i in range(300)] + [
        (500 + i, f"holds {m} as text") for i, m in enumerate(["<P>", "<S>", "<M>"] * 5)]
    got = fim.fill_in_middle(make_docs(rows)).withColumn("back", fim.original_text()).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted((by_hand(*r) for r in rows), key=repr)
    assert sorted(((r.doc_id, r.back) for r in got), key=repr) == sorted(((d, t or "") for d, t in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_large_batches_are_cut_in_slices(make_docs):
    rows = [(i, "one two three " * (i * 40_000)) for i in range(12)]
    got = fim.fill_in_middle(make_docs(rows, parts=1)).collect()
    assert sorted(map(tuple, got)) == [by_hand(*r) for r in rows]


def test_empty_table(make_docs):
    assert fim.fill_in_middle(make_docs([])).collect() == []
