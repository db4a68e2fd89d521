"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from counterwatch.llm.suffixes import common_prefixes, suffix_array


@pytest.mark.parametrize("symbols, length, seed", [(1, 40, 0), (2, 300, 1), (2, 2, 2), (3, 1000, 3), (60, 3000, 4), (255, 500, 5), (1, 0, 6)])
def test_equals_plain_sorting(symbols, length, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(1, symbols + 1, length).astype(np.uint8)
    text = np.r_[text, text[length // 3:], text[:length // 2], 0].astype(np.uint8)
    raw = text.tobytes()
    order = sorted(range(len(raw)), key=lambda i: raw[i:])
    assert suffix_array(text).tolist() == order

    shared = common_prefixes(text, np.array(order))
    for before, at in zip(order[:-1], order[1:]):
        n = 0
        while raw[before + n] == raw[at + n]:
            n += 1
        assert shared[at] == n
