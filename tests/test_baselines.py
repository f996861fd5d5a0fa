"""The usual value and spread so far equal those computed from all earlier values."""

from __future__ import annotations

import random

from statusflow.operators.baselines import with_baseline

DAY = 86_400_000_000


def _median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_baseline_equals_all_earlier_values(spark):
    rng = random.Random(5)
    # Days repeat, so that ties are decided by the number; one series lies in one month.
    rows = [(s, rng.randrange(days) * DAY, i, rng.choice([0, 1000, rng.randrange(1001)])) for i in range(240) for s, days in [(rng.choice("aab"), 400)]]
    rows += [("c", rng.randrange(3) * DAY, 1000 + i, rng.randrange(5)) for i in range(20)]
    got = with_baseline(spark.createDataFrame(rows, "s string, at long, n long, x long"), "s", "at", "n", "x").collect()
    assert len(got) == len(rows)
    for r in got:
        before = [x for s, at, n, x in rows if s == r.s and (at, n) < (r["at"], r.n)]
        usual = _median(before) if before else None
        spread = _median([abs(x - usual) for x in before]) if before else None
        assert (r.n_before, r.usual, r.spread) == (len(before), usual, spread)


def test_no_values(spark):
    empty = spark.createDataFrame([], "s string, at long, n long, x long")
    assert with_baseline(empty, "s", "at", "n", "x").isEmpty()
