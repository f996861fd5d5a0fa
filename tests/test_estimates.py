"""The sketch-based reports stay within their allowed error of the exact
answers (5% for distinct people, 2% for lag quantiles)."""

from __future__ import annotations

import math

import pytest

from statusflow.plans import feed_reports

from .oracle import duck

EXACT_PEOPLE = """
SELECT sponsor_id, count(DISTINCT platform_id) AS people FROM member_feed
WHERE sponsor_id IS NOT NULL GROUP BY sponsor_id"""

EXACT_LAGS = """
SELECT r.sponsor_id, (epoch_us(r.received_at) - epoch_us(f.transaction_date)) / 3600000000.0 AS lag
FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id WHERE f.transaction_date IS NOT NULL"""


def _close(got: float, want: float, rel: float) -> bool:
    return abs(got - want) <= rel * abs(want) + 1e-9


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_people_estimate(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.sponsor_id: r.people for r in feed_reports.approx_members_per_sponsor(spark, d).collect()}
    want = dict(duck(d).execute(EXACT_PEOPLE).fetchall())
    assert set(got) == set(want)
    assert all(_close(got[k], want[k], 0.05) for k in want)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_lag_quantiles(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.sponsor_id: (r.p50, r.p90, r.p99) for r in feed_reports.approx_feed_lag_quantiles(spark, d).collect()}
    lags: dict = {}
    for s, lag in duck(d).execute(EXACT_LAGS).fetchall():
        lags.setdefault(s, []).append(lag)
    assert set(got) == set(lags)
    for s, values in lags.items():
        values.sort()
        n = len(values)
        for q, g in zip((0.5, 0.9, 0.99), got[s]):
            # The smallest lag with at least a share q of lags at or below it.
            exact = values[max(0, math.ceil(q * n - 1e-9) - 1)]
            assert _close(g, exact, 0.02), (s, q, g, exact)
