"""Coded sequences return what was put in."""

import numpy as np
import pytest

from bazaar.llm.elias_fano import Sequence, encode, pack, unpack


@pytest.mark.parametrize("n, largest", [(0, 1), (1, 5), (7, 7), (1000, 10), (1000, 3000), (5000, 10**6), (70_000, 2**63), (3000, 2**64 - 1)])
def test_values_and_successors(n, largest):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, largest, n, dtype=np.uint64, endpoint=True))
    arrays, facts = unpack(pack(encode(values, "x"), n=n))
    found = Sequence(arrays, "x")
    assert facts == {"n": n}
    assert (found[np.arange(n)] == values).all()
    if n:
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, largest, 300, dtype=np.uint64, endpoint=True)])
        start, end = np.sort(rng.integers(0, n + 1, (2, len(asked))), axis=0)
        expected = [lo + np.searchsorted(values[lo:hi], x) for x, lo, hi in zip(asked, start, end)]
        assert (found.successor(asked, start, end) == expected).all()
