import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from venuelens.llm.suffix_array import suffix_array


@given(st.lists(st.integers(0, 3), max_size=60) | st.lists(st.integers(-5, 1 << 40), max_size=30))
def test_orders_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_long_runs_and_periods():
    for symbols in ([7] * 3000, [1, 2, 3] * 700, [3, 2, 1] * 700, list(range(2000)), list(range(2000, 0, -1))):
        expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert suffix_array(np.array(symbols)).tolist() == expected
