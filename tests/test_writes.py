"""The two stored tables: guarded append, partition-local upsert, retry-safe
history, and a whole run's write order and guards."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statusflow.plans.run import ForeignSponsorError, reconcile
from statusflow.schema import STATE_COLUMNS, STATE_SCHEMA
from statusflow.session import scratch_path
from statusflow.sources.stores import HistoryLog, StatusStore, append_rows, read_back
from statusflow.sources.tables import RunParameterError, RunParameters, Tables, empty_feed, run_parameters, to_micros

from .oracle import spark_rows

TS = dt.datetime(2024, 3, 1, 12, 0, 0)


def _state(spark, rows):
    return spark.createDataFrame(
        [(p, s, "seed", "u", "i", "uu", "e0", m, "q", st, "G", TS) for p, s, m, st in rows], STATE_SCHEMA
    )


def test_append_rows_skips_empty_input(spark):
    target = scratch_path(spark, "append")
    assert append_rows(spark.createDataFrame([], STATE_SCHEMA), target) is False
    assert not os.path.exists(target.replace("file:", ""))
    rows = _state(spark, [("p1", "S", "m", "claimed"), ("p1", "S", "m", "claimed")])
    assert append_rows(rows, target) is True
    assert read_back(spark, target).count() == 2


def test_upsert_keeps_other_keys_and_text_ids(spark):
    # Sponsor ids with leading zeros, quotes and blanks are data.
    stored = _state(spark, [("p1", "007", "m1", "claimed"), ("p2", "007", "m2", "unclaimed"),
                            ("p3", "O'Neil", "m3", "claimed"), ("p4", "007 ", "m4", None)])
    store = StatusStore(spark, scratch_path(spark, "state"), buckets=4).initialize(stored)
    new = _state(spark, [("p1", "007", "z", "terminated"), ("p1", "007", "a", None), ("p9", "O'Neil", "m9", "unclaimed")])
    assert store.upsert(new) is True
    got = {(r.platform_id, r.sponsor_id): (r.member_id, r.status) for r in store.read().collect()}
    assert got == {
        ("p1", "007"): ("z", "terminated"),
        ("p2", "007"): ("m2", "unclaimed"),
        ("p3", "O'Neil"): ("m3", "claimed"),
        ("p4", "007 "): ("m4", None),
        ("p9", "O'Neil"): ("m9", "unclaimed"),
    }
    assert store.read().schema == STATE_SCHEMA
    assert {r.sponsor_id for r in store.scoped("007").collect()} == {"007"}
    assert store.upsert(spark.createDataFrame([], STATE_SCHEMA)) is False
    reopened = StatusStore(spark, store.path)
    assert reopened.buckets == 4 and reopened.read().count() == 5


def test_history_append_is_retry_safe(spark):
    log = HistoryLog(spark, scratch_path(spark, "history")).initialize(
        _state(spark, [("p1", "S", "m", "claimed"), ("p1", "S", "m", "claimed")])
    )
    rows = _state(spark, [("p2", "S", "m", "terminated"), ("p2", "S", "m", "terminated"), ("p3", "S", "m", None)])
    ts = F.timestamp_micros(F.lit(to_micros(TS)))
    assert log.append_run(rows, "E1", 7, ts) is True
    assert log.append_run(rows, "E1", 7, ts) is False
    assert log.read().count() == 5
    # The same rows under another run are that run's own.
    assert log.append_run(rows, "E1", 8, ts) is True
    assert log.read().count() == 8


def test_run_guards(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    log = HistoryLog(spark, scratch_path(spark, "h")).initialize(t.status_history())
    with pytest.raises(RunParameterError):
        reconcile(t.member_feed(), store, log, RunParameters(None, "", "E", 0))
    with pytest.raises(RunParameterError):
        reconcile(t.member_feed(), store, log, RunParameters(None, "000928", None, 0))
    runs = t.feed_runs()
    foreign_batch = (
        t.member_feed().join(runs.select("batch_id", F.col("sponsor_id").alias("fs")), "batch_id")
        .where(F.col("sponsor_id") != F.col("fs")).select("batch_id").limit(1).collect()
    )
    if foreign_batch:
        b = foreign_batch[0][0]
        with pytest.raises(ForeignSponsorError):
            reconcile(t.feed_batch(b), store, log, run_parameters(runs, b), on_foreign_sponsor="fail")
    before = spark_rows(store.read())
    result = reconcile(empty_feed(spark), store, log, RunParameters(None, "000928", "E", 0))
    assert not result.history_written and not result.current_written
    assert result.counts.collect()[0].feed_rows == 0
    assert spark_rows(store.read()) == before


def test_history_needs_feed_audit_columns(spark, data_root):
    from statusflow.schema import FeedSchemaError

    t = Tables(spark, f"{data_root}/sf0.001")
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    log = HistoryLog(spark, scratch_path(spark, "h")).initialize(t.status_history())
    runs = t.feed_runs()
    b = runs.select("batch_id").limit(1).collect()[0][0]
    with pytest.raises(FeedSchemaError, match="cw_user_uuid"):
        reconcile(t.feed_batch(b).drop("cw_user_uuid"), store, log, run_parameters(runs, b))
    assert log.read().count() == t.status_history().count()


def test_two_runs_of_a_clean_file_change_nothing_the_second_time(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    log = HistoryLog(spark, scratch_path(spark, "h")).initialize(t.status_history())
    runs = t.feed_runs()
    b = runs.select("batch_id").limit(1).collect()[0][0]
    params = run_parameters(runs, b)
    # Keep the file's clean records only: keyed, own sponsor, one per key.
    clean = (
        t.feed_batch(b).where(F.col("platform_id").isNotNull() & (F.col("sponsor_id") == params.sponsor_id))
        .dropDuplicates(["platform_id", "sponsor_id"])
    )
    reconcile(clean, store, log, params)
    second = reconcile(clean, store, log, params)
    assert second.counts.collect()[0].changes == 0
    assert set(STATE_COLUMNS) <= set(store.read().columns)


def test_history_retry_in_another_month_and_zone_adds_nothing(spark):
    log = HistoryLog(spark, scratch_path(spark, "history"))
    rows = _state(spark, [("p1", "S", "m", "claimed"), ("p2", "S", "m", None)])
    first = F.timestamp_micros(F.lit(to_micros(dt.datetime(2024, 1, 31, 23, 30))))
    assert log.append_run(rows, "e1", 1, first) is True
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert log.append_run(rows, "e1", 1, first) is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert log.append_run(rows, "e1", 1, F.timestamp_micros(F.lit(to_micros(dt.datetime(2024, 2, 1, 1))))) is False
    assert log.read().count() == 2


def test_missing_state_table_fails_before_history_is_written(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    batch_id = t.feed_runs().first()["batch_id"]
    log = HistoryLog(spark, scratch_path(spark, "history"))
    store = StatusStore(spark, scratch_path(spark, "never-made"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reconcile(t.feed_batch(batch_id), store, log, run_parameters(t.feed_runs(), batch_id))
    assert log.read().count() == 0


def test_upsert_recovers_from_a_stop_inside_the_overwrite(spark, monkeypatch):
    stored = _state(spark, [("p1", "S", "m1", "claimed"), ("p2", "S", "m2", "claimed"), ("p3", "T", "m3", "claimed")])
    store = StatusStore(spark, scratch_path(spark, "state"), buckets=1).initialize(stored)
    change = _state(spark, [("p1", "S", "m1", "terminated")])
    write = StatusStore._write

    def stops_half_way(self, rows):
        write(self, rows.where("platform_id = 'p1'"))  # p2 is gone for now
        raise RuntimeError("stopped")

    monkeypatch.setattr(StatusStore, "_write", stops_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        store.upsert(change)
    monkeypatch.setattr(StatusStore, "_write", write)
    StatusStore(spark, store.path).upsert(change)
    assert {(r.platform_id, r.status) for r in store.read().collect()} == {("p1", "terminated"), ("p2", "claimed"), ("p3", "claimed")}
