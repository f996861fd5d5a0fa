"""Applying every roster file in arrival order as one job equals applying
them one run at a time, and a stopped replay resumes without redoing or
losing work."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from statusflow.plans import replay as replay_plans
from statusflow.plans.replay import (
    Replay,
    StepInterrupted,
    concurrent_sponsor_runs,
    latest_file_per_sponsor,
    most_terminating_file,
    reconcile_all_batches,
    replay_history_rows,
    withdraw_roster_file,
)
from statusflow.plans.run import reconcile
from statusflow.schema import STATE_COLUMNS
from statusflow.session import scratch_path
from statusflow.sources.stores import RUN_EVENT, HistoryLog, StatusStore, read_back
from statusflow.sources.tables import Tables, run_parameters

from .oracle import spark_rows


def _stores(spark, t):
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    log = HistoryLog(spark, scratch_path(spark, "h")).initialize(t.status_history())
    return store, log


def _one_run_at_a_time(spark, t, runs):
    store, log = _stores(spark, t)
    for r in runs.orderBy("received_at", "batch_id").select("batch_id").collect():
        reconcile(t.feed_batch(r.batch_id), store, log, run_parameters(t.feed_runs(), r.batch_id))
    return store, log


def _appended(spark, log):
    return read_back(spark, log.path, log.schema).where(F.col(RUN_EVENT).isNotNull()).select("*")


# The one-run-at-a-time side costs a few Spark jobs per file, so the
# comparisons use the first files by arrival.
FILES = 14


class Subset:
    """The first FILES roster files by arrival and their records."""

    def __init__(self, t: Tables, files: int = FILES):
        self.t = t
        first = t.feed_runs().orderBy("received_at", "batch_id").limit(files).select("batch_id")
        self.runs = t.feed_runs().join(first, "batch_id", "left_semi")
        self.feed = t.member_feed().join(self.runs.select("batch_id"), "batch_id", "left_semi")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def subset(tables):
    return Subset(tables)


@pytest.fixture(scope="module")
def brute_all(spark, tables, subset):
    return _one_run_at_a_time(spark, tables, subset.runs)


def test_replay_equals_one_run_at_a_time(spark, tables, subset, brute_all):
    store, log = _stores(spark, tables)
    Replay(spark, store, log, scratch_path(spark, "replay"), None).run(subset.feed, subset.runs)
    want_store, want_log = brute_all
    assert spark_rows(store.read()) == spark_rows(want_store.read())
    assert spark_rows(_appended(spark, log)) == spark_rows(_appended(spark, want_log))


def test_replay_resumes_after_stops(spark, tables, subset, brute_all):
    store, log = _stores(spark, tables)
    work = scratch_path(spark, "replay")
    replay = Replay(spark, store, log, work, "week")
    assert replay.run(subset.feed, subset.runs, stop_after_steps=2) == 2
    # A stop between a step's history append and its upsert.
    rows = replay.file_rows(subset.feed, subset.runs)
    step_col = replay._step_of(F.col("received_at"))
    steps = sorted(r[0] for r in subset.runs.select(step_col).distinct().collect())
    assert len(steps) >= 3
    third = rows.withColumn("step", step_col).where(F.col("step") == steps[2]).drop("step")
    with pytest.raises(StepInterrupted):
        replay.apply_step(steps[2], third, fail_after_history=True)
    resumed = Replay(spark, store, log, work, "week")
    assert resumed.run(subset.feed, subset.runs) == len(steps) - 2
    assert resumed.run(subset.feed, subset.runs) == 0
    want_store, want_log = brute_all
    assert spark_rows(store.read()) == spark_rows(want_store.read())
    assert spark_rows(_appended(spark, log)) == spark_rows(_appended(spark, want_log))


def test_latest_file_per_sponsor_replay(spark, tables, subset):
    runs = latest_file_per_sponsor(subset.runs)
    assert runs.count() == subset.runs.select("sponsor_id").distinct().count()
    store, log = _stores(spark, tables)
    Replay(spark, store, log, scratch_path(spark, "replay"), None).run(subset.feed, runs)
    want_store, _ = _one_run_at_a_time(spark, tables, runs)
    assert spark_rows(store.read()) == spark_rows(want_store.read())


def test_replay_on_odd_rows(spark, data_root):
    import os

    odd = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else os.path.join(os.path.dirname(data_root), "odd")
    t = Tables(spark, odd)
    sub = Subset(t)
    runs, feed = sub.runs, sub.feed
    store, log = _stores(spark, t)
    Replay(spark, store, log, scratch_path(spark, "replay"), None).run(feed, runs)
    want_store, want_log = _one_run_at_a_time(spark, t, runs)
    assert spark_rows(store.read()) == spark_rows(want_store.read())
    assert spark_rows(_appended(spark, log)) == spark_rows(_appended(spark, want_log))


def test_concurrent_runs_equal_serial_runs(spark, data_root):
    d = f"{data_root}/sf0.001"
    t = Tables(spark, d)
    got = spark_rows(concurrent_sponsor_runs(spark, d))
    latest = t.feed_runs().orderBy(F.col("received_at").desc(), F.col("batch_id").desc())
    sponsor = latest.first().sponsor_id
    pair = [r.batch_id for r in latest.where(F.col("sponsor_id") == sponsor).limit(2).collect()]
    serial = []
    for order in (pair, pair[::-1]):
        store, log = _stores(spark, t)
        for batch_id in order:
            reconcile(t.feed_batch(batch_id), store, log, run_parameters(t.feed_runs(), batch_id))
        serial.append(spark_rows(store.read()))
    assert got in serial


def test_second_claim_waits_for_the_first(spark, tables):
    store, _ = _stores(spark, tables)
    with store.claim():
        with ThreadPoolExecutor(1) as pool, pytest.raises(TimeoutError):
            pool.submit(lambda: store.claim(0.2).__enter__()).result()
    with store.claim(0.2):
        pass


def test_public_replay_resumes_in_its_work_folder(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    work = scratch_path(spark, "resumed")
    whole = spark_rows(reconcile_all_batches(spark, d))
    partly = spark_rows(reconcile_all_batches(spark, d, "quarter", work, stop_after_steps=1))
    assert partly != whole
    assert spark_rows(reconcile_all_batches(spark, d, "quarter", work)) == whole
    monkeypatch.setattr(Replay, "apply_step", None)  # a finished step must not be applied again
    assert spark_rows(reconcile_all_batches(spark, d, "quarter", work)) == whole


def test_history_rows_are_those_the_replay_appends(spark, data_root):
    d = f"{data_root}/sf0.001"
    work = scratch_path(spark, "logged")
    reconcile_all_batches(spark, d, work=work)
    log = HistoryLog(spark, f"{work}/status_history")
    logged = log.appended().select(F.col("run_batch_id").alias("batch_id"), *STATE_COLUMNS)
    assert spark_rows(replay_history_rows(spark, d)) == spark_rows(logged)


def test_withdrawn_file_leaves_the_state_of_a_replay_without_it(spark, data_root, tables):
    d = f"{data_root}/sf0.001"
    runs, feed = tables.feed_runs(), tables.member_feed()
    batch_id = most_terminating_file(feed, runs)
    event = runs.where(F.col("batch_id") == batch_id).first().process_event_id
    store, log = _stores(spark, tables)
    Replay(spark, store, log, scratch_path(spark, "without"), None).run(feed, runs.where(F.col("process_event_id") != event))
    before, after = (
        {(r.platform_id, r.sponsor_id): r.status for r in df.collect()}
        for df in (reconcile_all_batches(spark, d), store.read())
    )
    want = {(*k, s, after.get(k), k not in after) for k, s in before.items() if k not in after or after[k] != s}
    got = [tuple(r) for r in withdraw_roster_file(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_withdrawal_compares_only_members_of_the_file(spark, data_root, tables, monkeypatch):
    folded = []
    fold = replay_plans.folded_writes
    monkeypatch.setattr(replay_plans, "folded_writes", lambda rows, state: folded.append((rows, state)) or fold(rows, state))
    runs, feed = tables.feed_runs(), tables.member_feed()
    batch_id = most_terminating_file(feed, runs)
    withdraw_roster_file(spark, f"{data_root}/sf0.001", batch_id)
    event = runs.where(F.col("batch_id") == batch_id).first().process_event_id
    files = runs.where(F.col("process_event_id") == event)
    named = {tuple(r) for r in feed.join(files, "batch_id", "left_semi").select("platform_id", "sponsor_id").collect()}
    for df in folded[-1]:
        keys = {tuple(r) for r in df.select("platform_id", "sponsor_id").collect()}
        assert keys and keys <= named
