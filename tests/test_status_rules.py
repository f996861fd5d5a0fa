"""The status rules and the rows a run writes, on a hand-sized case that
covers every rule and every surprising behaviour of the job. All rows here
are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statusflow.functions.status import termination_flag
from statusflow.operators.changes import (
    changed_rows,
    current_rows,
    detect_changes,
    detect_changes_except,
    history_rows,
    merge_current,
)
from statusflow.operators.resolve import match_stored, resolve_matched, resolve_status
from statusflow.schema import STATE_SCHEMA, FeedSchemaError
from statusflow.sources.tables import RunParameters, sponsor_scope, to_micros

RUN = RunParameters(None, "SP1", "evt-0001", to_micros(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)))
FEED_COLS = "platform_id string, sponsor_id string, member_id string, is_terminated string, created_by string, " \
    "cw_user_id string, cw_user_identity_id string, cw_user_uuid string, event_id string, solr_query string, " \
    "sub_client string, transaction_date timestamp"

# (platform_id, sponsor_id, member_id, is_terminated) -> expected resolved status
GOLDEN = [
    ("p01", "SP1", "m01", "false", "unclaimed"),
    ("p02", "SP1", "m02", "false", "claimed"),
    ("p03", "SP1", "m03", "false", "unclaimed"),
    ("p04", "SP1", "m04", "false", "terminated"),
    ("p05", "SP1", "m05", "true", "terminated"),
    ("p06", "SP1", "m06", "TRUE", "terminated"),
    ("p07", "SP1", "m07", "True", "claimed"),
    ("p08", "SP1", "m08", None, None),
    ("p09", "SP1", "m09", "false", None),
    ("p10", "SP1", "m10", "false", None),
    ("p11", "SP1", "m11", None, None),
    ("p12", "SP1", "m12", "TRUE", "terminated"),
    ("p13", "SP2", "m13", "false", "unclaimed"),
    ("p14", "SP1", "m14a", "true", "terminated"),
    ("p14", "SP1", "m14b", "false", "claimed"),
    ("p15", "SP1", "m15a", "true", "terminated"),
    ("p15", "SP1", "m15b", "false", "unclaimed"),
    (None, "SP1", "m16", "false", "unclaimed"),
]
STORED = [
    ("p02", "SP1", "claimed"), ("p03", "SP1", "unclaimed"), ("p04", "SP1", "terminated"),
    ("p05", "SP1", "claimed"), ("p06", "SP1", "terminated"), ("p07", "SP1", "claimed"),
    ("p08", "SP1", "claimed"), ("p09", "SP1", "suspended"), ("p10", "SP1", None),
    ("p13", "SP2", "claimed"), ("p14", "SP1", "claimed"), ("p17", "SP1", "claimed"),
]
# member_id -> statuses written for it (current and history alike)
WRITTEN = {
    "m01": ["unclaimed"], "m05": ["terminated"], "m08": [None], "m09": [None], "m11": [None],
    "m12": ["terminated"], "m13": ["unclaimed"], "m14a": ["terminated"], "m14b": ["terminated"],
    "m15a": ["terminated", "unclaimed"], "m15b": ["terminated", "unclaimed"],
}


@pytest.fixture(scope="module")
def case(spark):
    ts = dt.datetime(2024, 1, 15, 10, 30, 0, 250000)
    feed = spark.createDataFrame(
        [(p, s, m, f, "feed_loader", f"FU-{m}", "feed-identity", "feed-uuid", "evt-feed", "q", "G1", ts)
         for p, s, m, f, _ in GOLDEN],
        FEED_COLS,
    )
    stored = spark.createDataFrame(
        [(p, s, "seed", "SU", "sid", "suuid", "evt-0000", f"old-{p}", "saved search", st, "G1", ts)
         for p, s, st in STORED],
        STATE_SCHEMA,
    )
    return feed, stored


def test_termination_flag_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["true", "TRUE", "True", " true", "1", "Y", "false", "", None]], "f string")
    got = [r[0] for r in df.select(termination_flag(F.col("f"))).collect()]
    assert got == [True, True, False, False, False, False, False, False, None]


def test_resolved_statuses(case):
    feed, stored = case
    resolved = resolve_status(feed, sponsor_scope(stored, "SP1")).collect()
    got = sorted((r.member_id, r.status) for r in resolved)
    assert got == sorted((m, st) for _, _, m, _, st in GOLDEN)


def test_changes_and_written_rows(case):
    feed, stored = case
    scoped = sponsor_scope(stored, "SP1")
    matched = resolve_matched(match_stored(feed, scoped))
    resolved = matched.select(*feed.columns, "status")
    changes = detect_changes(matched)
    assert sorted(map(tuple, changes.collect()), key=repr) == sorted(
        map(tuple, detect_changes_except(resolved, scoped).collect()), key=repr
    )
    assert changes.count() == 11
    assert changes.where(F.col("platform_id").isNull()).count() == 1
    changed = changed_rows(resolved, changes)
    current = current_rows(changed, RUN.event_id, RUN.run_ts()).collect()
    history = history_rows(changed).collect()
    assert len(current) == len(history) == 13
    for rows in (current, history):
        got: dict = {}
        for r in rows:
            got.setdefault(r.member_id, []).append(r.status)
        assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in WRITTEN.items()}
    stamp = {(r.created_by, r.cw_user_id, r.cw_user_identity_id, r.cw_user_uuid, r.solr_query, r.event_id) for r in current}
    assert stamp == {("process_engine", "", "", "", "", "evt-0001")}
    assert {r.transaction_date for r in current} == {dt.datetime(2024, 2, 1)}
    assert {(r.created_by, r.event_id, r.cw_user_id[:3]) for r in history} == {("feed_loader", "evt-feed", "FU-")}
    assert {r.transaction_date for r in history} == {dt.datetime(2024, 1, 15, 10, 30, 0, 250000)}


def test_upsert_merge(case):
    feed, stored = case
    scoped = sponsor_scope(stored, "SP1")
    matched = resolve_matched(match_stored(feed, scoped))
    resolved = matched.select(*feed.columns, "status")
    changed = changed_rows(resolved, detect_changes(matched))
    after = merge_current(stored, current_rows(changed, RUN.event_id, RUN.run_ts())).collect()
    assert len(after) == 16
    by_key = {(r.platform_id, r.sponsor_id): r for r in after}
    assert len(by_key) == 16
    assert by_key[("p15", "SP1")].status == "terminated" and by_key[("p15", "SP1")].member_id == "m15a"
    assert by_key[("p14", "SP1")].status == "terminated" and by_key[("p14", "SP1")].member_id == "m14a"
    assert by_key[("p13", "SP2")].status == "unclaimed"
    assert by_key[("p17", "SP1")].status == "claimed" and by_key[("p17", "SP1")].event_id == "evt-0000"
    assert by_key[("p08", "SP1")].status is None and by_key[("p08", "SP1")].cw_user_id == ""


def test_feed_with_status_is_rejected(case):
    feed, stored = case
    with pytest.raises(FeedSchemaError, match="status"):
        resolve_status(feed.withColumn("status", F.lit("x")), stored)
    with pytest.raises(FeedSchemaError, match="is_terminated"):
        resolve_status(feed.drop("is_terminated"), stored)


def test_boolean_flag_reads_like_text(spark, case):
    _, stored = case
    feed = spark.createDataFrame([("p02", "SP1", True), ("p03", "SP1", False)], "platform_id string, sponsor_id string, is_terminated boolean")
    got = {r.platform_id: r.status for r in resolve_status(feed, stored).collect()}
    assert got == {"p02": "terminated", "p03": "unclaimed"}


def test_month_buckets_follow_utc_not_the_session_zone(spark):
    from statusflow.operators.history import terminations_by_month

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2024-05-01 01:00 UTC is still April in Los Angeles.
        df = spark.createDataFrame([("p", "s", "terminated")], "platform_id string, sponsor_id string, status string")
        df = df.withColumn("transaction_date", F.timestamp_micros(F.lit(1714525200000000)))
        assert [r.month for r in terminations_by_month(df).collect()] == [dt.date(2024, 5, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
