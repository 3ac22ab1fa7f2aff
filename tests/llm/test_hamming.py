"""Test an index that replicates codes into neighbouring buckets against brute-force pairwise comparison."""

import numpy as np
import pytest

from shoptally.llm.hamming import MultiIndex


@pytest.mark.parametrize(
    ("reach", "radius"), [(0, 0), (7, 7), (19, 19), (19, 10), (27, 27)]
)
def test_replicated_index_radius_search_matches_brute_force(reach, radius):
    rng = np.random.default_rng(reach)
    codes = rng.integers(256, size=(40, 8), dtype=np.uint8)
    query_codes = np.tile(codes, (10, 1)) ^ np.packbits(
        rng.random((400, 64)) < np.linspace(0, 0.5, 400)[:, None], axis=1
    )
    index = MultiIndex(codes, reach)
    expected = np.nonzero(
        np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2) <= radius
    )
    np.testing.assert_equal(index.within(query_codes, radius), expected)
    with pytest.raises(ValueError, match="reaches only"):
        index.within(query_codes, reach + 1)
