"""The per-key fold against a direct, sequential application of the status
rules, on random event sequences (made up for the test) that include a key
with hundreds of events, every stored status and foreign-sponsor files."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from statusflow.operators.replay import STATUS_OF_CODE, fold_events
from statusflow.schema import STATE_SCHEMA

STATUSES = ["claimed", "unclaimed", "terminated", None, "suspended", "Claimed"]
CODE = {None: "Z", "claimed": "C", "unclaimed": "U", "terminated": "X"}


def apply_rules(present: bool, status, in_scope: bool, t: bool, n: bool, o: bool):
    """One run's effect on one key, straight from the rules."""
    resolved = set()
    if t:
        resolved.add("terminated")
    if n:
        resolved.add(None)
    if o:
        if not in_scope or not present:
            resolved.add("unclaimed")
        elif status in ("claimed", "unclaimed", "terminated"):
            resolved.add(status)
        else:
            resolved.add(None)
    changes = resolved - ({status} if in_scope and present else set())
    if not changes:
        return present, status, changes
    order = ["claimed", "terminated", "unclaimed", None]
    return True, min(changes, key=order.index), changes


def code_of(present: bool, status) -> str:
    if not present:
        return "A"
    return CODE.get(status, "W")


def make_case(seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    events, stored = [], []
    keys = [(f"P{i:03d}", "S1" if i % 3 else "S2") for i in range(120)] + [("HOT", "S1")]
    for p, s in keys:
        if rng.random() < 0.8:
            stored.append((p, s, rng.choice(STATUSES)))
        count = 300 if p == "HOT" else rng.randint(1, 12)
        times = sorted(rng.sample(range(0, 24 * 90), count))
        for j, h in enumerate(times):
            flags = [rng.random() < 0.3, rng.random() < 0.15, rng.random() < 0.7]
            if not any(flags):
                flags[2] = True
            file_sponsor = s if rng.random() < 0.85 else "S9"
            batch = hash((p, j, seed)) % 10_000_000
            events.append((batch, p, s, file_sponsor, f"E{batch}", base + dt.timedelta(hours=h), *flags))
    return events, stored


@pytest.mark.parametrize("chunk", ["day", "hour", None])
def test_fold_matches_rules(spark, chunk):
    events, stored = make_case(7)
    ev_df = spark.createDataFrame(
        [(b, p, s, fs, e, ts, t, n, o, None) for b, p, s, fs, e, ts, t, n, o in events],
        "batch_id bigint, platform_id string, sponsor_id string, file_sponsor_id string, process_event_id string, "
        "received_at timestamp, has_t boolean, has_n boolean, has_o boolean, "
        "who struct<member_id:string,sub_client:string>",
    )
    st_df = spark.createDataFrame(
        [(p, s, "c", "", "", "", "e", "m", "", st, "g", None) for p, s, st in stored], STATE_SCHEMA
    )
    got = {
        (r.batch_id, r.platform_id): (r.st, sorted(r.changes), r.writes)
        for r in fold_events(ev_df, st_df, chunk).select("batch_id", "platform_id", "st", "changes", "writes").collect()
    }
    state = {(p, s): (True, st) for p, s, st in stored}
    want = {}
    for b, p, s, fs, _, ts, t, n, o in sorted(events, key=lambda e: (e[5], e[0])):
        present, status = state.get((p, s), (False, None))
        new_present, new_status, changes = apply_rules(present, status, s == fs, t, n, o)
        codes = sorted(CODE[c] for c in changes)
        want[(b, p)] = (code_of(present, status), codes, bool(changes))
        state[(p, s)] = (new_present, new_status)
    assert got == want
    assert set(STATUS_OF_CODE) == {"C", "U", "X"}
