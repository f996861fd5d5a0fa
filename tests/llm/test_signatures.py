"""Sets at the limit of similarity share a signature; few others do."""

from __future__ import annotations

import numpy as np
import pytest

from statusflow.llm.jaccard import signatures


def _pair(rng, shared, left, right):
    values = np.unique(rng.integers(0, 1 << 64, shared + left + right + 8, dtype=np.uint64))
    rng.shuffle(values)
    x, y = values[: shared + left], np.concatenate((values[:shared], values[shared + left : shared + left + right]))
    return np.sort(x), np.sort(y)


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        shared = int(2 ** rng.uniform(1, 11))
        apart = shared * 100 // percent - shared  # the most that the limit allows
        left = int(rng.choice([0, apart, rng.integers(0, apart + 1)]))
        if not apart:
            continue
        x, y = _pair(rng, shared, left, apart - left)
        assert len(np.intersect1d(signatures(x, percent), signatures(y, percent))), (shared, left, apart)


def test_a_shared_passage_rarely_gives_a_signature():
    rng = np.random.default_rng(1)
    pairs = [_pair(rng, 50, 950, 950) for _ in range(200)]
    assert sum(len(np.intersect1d(signatures(x, 80), signatures(y, 80))) > 0 for x, y in pairs) < 60
