"""Test hash sorting against NumPy's stable sort."""

import numpy as np
import pytest

from pointcount.llm import arrays


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 5000])
@pytest.mark.parametrize("varying_bits", [2**64 - 1, 0xFF, 0xF000_0000_0000_000F, 0])
def test_sort_hashes_is_stable_for_any_varying_bits(size, varying_bits):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size, dtype=np.uint64) & np.uint64(varying_bits)
    order, run_offsets = arrays.sort_hashes(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert (
        np.diff(run_offsets).tolist()
        == np.unique(hashes, return_counts=True)[1].tolist()
    )
