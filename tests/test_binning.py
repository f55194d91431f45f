"""Small non-negative integers are binned with a lookup table."""

import numpy as np

from shelfcast.models.histograms import Bins


def test_encode_matches_searchsorted_and_searches_only_lookup_misses(monkeypatch):
    edges = np.array([-1.0, 0.0, 0.5, 3.0, 4095.0, 4096.0, 1e6])
    search_sizes = []
    searchsorted = np.searchsorted
    values = np.append(
        np.arange(100_000) % 9,
        [-2, -1, -0.0, 0.5, 0.7, 4095, 4096, 4099, 1e300, np.inf, np.nan],
    )
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda a, v: search_sizes.append(len(v)) or searchsorted(a, v),
    )
    assert (
        np.array_equal(Bins([edges]).encode([values])[0], searchsorted(edges, values))
        and sum(search_sizes) < 5000
    )
