"""The streaming forms give what the batch forms give, however records and files
reach the stream."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from statusflow.operators.resolve import resolve_each_file
from statusflow.operators.feed_checks import with_file_sponsor
from statusflow.plans.replay import open_replay, reconcile_all_batches
from statusflow.session import scratch_path
from statusflow.sources.tables import Tables
from statusflow.streaming.feed_stream import (
    read_landed,
    start_quarantine,
    start_reconcile_stream,
    start_status_counts,
    status_counts,
)
from statusflow.streaming.landed_files import held_back, landing_states, reconcile_landed, reconcile_landed_files

from .oracle import spark_rows

FILES = 12


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def files(tables):
    """The first files by arrival, as (batch_id, sponsor_id)."""
    rows = tables.feed_runs().orderBy("received_at", "batch_id").limit(FILES).collect()
    return [(r.batch_id, r.sponsor_id) for r in rows]


def _land(tables, landing, ids):
    tables.member_feed().where(F.col("batch_id").isin(ids)).repartition(3).write.mode("append").parquet(landing)


def _replayed(spark, tables, ids):
    """State and log after applying some files in one step."""
    replay = open_replay(spark, tables.root)
    replay.run(tables.member_feed(), tables.feed_runs().where(F.col("batch_id").isin(ids)))
    return spark_rows(replay.store.read()), spark_rows(replay.log.read())


def test_stopped_stream_resumes_without_losing_or_repeating(spark, tables, files):
    ids = [b for b, _ in files]
    replay, landing, checkpoint = open_replay(spark, tables.root), scratch_path(spark, "landing"), scratch_path(spark, "cp")
    for part in (ids[:6], ids[6:]):
        _land(tables, landing, part)
        try:
            start_reconcile_stream(
                read_landed(spark, landing), tables.feed_runs, replay, checkpoint, fail_after_history_in_epoch=1
            ).awaitTermination()
        except StreamingQueryException:
            start_reconcile_stream(read_landed(spark, landing), tables.feed_runs, replay, checkpoint).awaitTermination()
    assert (spark_rows(replay.store.read()), spark_rows(replay.log.read())) == _replayed(spark, tables, ids)
    _land(tables, landing, ids[:1])
    with pytest.raises(StreamingQueryException, match="FileOrderError"):
        start_reconcile_stream(read_landed(spark, landing), tables.feed_runs, replay, checkpoint).awaitTermination()


def test_counts_and_quarantine_know_files_registered_later(spark, tables, files):
    ids, known = [b for b, _ in files], []

    def register():
        return tables.feed_runs().where(F.col("batch_id").isin(known))

    landing, target, bad, good = (scratch_path(spark, n) for n in ("landing", "counts", "bad", "good"))
    checkpoints = scratch_path(spark, "cp1"), scratch_path(spark, "cp2")
    for part in (ids[:6], ids[6:]):
        _land(tables, landing, part)
        with pytest.raises(StreamingQueryException, match="UnregisteredFileError"):
            start_status_counts(
                read_landed(spark, landing), register, tables.member_status, target, checkpoints[0]
            ).awaitTermination()
        known.extend(part)
        start_status_counts(read_landed(spark, landing), register, tables.member_status, target, checkpoints[0]).awaitTermination()
        start_quarantine(read_landed(spark, landing), register, bad, good, checkpoints[1]).awaitTermination()
    feed = with_file_sponsor(tables.member_feed(), register())
    counts = resolve_each_file(feed, tables.member_status()).groupBy("file_sponsor_id", "status").count()
    assert spark_rows(status_counts(spark, target)) == spark_rows(counts)
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == feed.count()


def test_waiting_files_name_the_first_missing_one(spark):
    log = [(1, "A", 1, 1), (2, "A", 2, None), (3, "A", 3, 3), (4, "A", 4, None), (5, "A", 5, 5), (6, "B", 9, 9), (7, "A", 2, 2), (0, "A", 2, 2)]
    rows = spark.createDataFrame(log, "batch_id long, sponsor_id string, received_at int, completed_at int")
    landings = rows.withColumns({c: F.timestamp_seconds(c) for c in ("received_at", "completed_at")})
    assert {(r.batch_id, r.waits_for) for r in held_back(landings).collect()} == {(3, 2), (5, 2), (7, 2)}
    waits = {r.batch_id: r.waits_for for r in landing_states(landings).collect()}
    assert waits[4] == 2 and waits[2] is None and waits[0] is None


def test_held_files_run_once_the_missing_one_has_landed(spark, tables, files):
    arrivals = [(r.batch_id, r.sponsor_id) for r in tables.feed_runs().orderBy("received_at", "batch_id").collect()]
    sponsor = Counter(s for _, s in arrivals[:80]).most_common(1)[0][0]
    own = [f for f in arrivals if f[1] == sponsor][:4]
    files = sorted({*own, *files[:6]}, key=arrivals.index)
    ids, missing = [b for b, _ in files], own[1][0]  # the sponsor's second file lands last
    waiting = {b for b, _ in own[2:]} | {b for b, s in files if s == sponsor and ids.index(b) > ids.index(missing)}
    log = tables.feed_landings().where(F.col("batch_id").isin(ids)).withColumn("completed_at", F.col("received_at"))
    replay, landing, checkpoint = open_replay(spark, tables.root), scratch_path(spark, "landing"), scratch_path(spark, "cp")
    # In pieces and out of order, with some records of the missing file among them.
    _land(tables, landing, [b for b in ids[4:] if b != missing])
    _land(tables, landing, [b for b in ids[:4] if b != missing])
    records = tables.member_feed().where(F.col("batch_id") == missing)
    records.where("record_no <= 3").write.mode("append").parquet(landing)

    def go(landings):
        stream = read_landed(spark, landing, max_files_per_trigger=2)
        return reconcile_landed(stream, lambda: landings, tables.feed_runs, replay, checkpoint)

    gap = log.withColumn("completed_at", F.when(F.col("batch_id") != missing, F.col("completed_at")))
    held = go(gap).collect()
    assert {(r.batch_id, r.waits_for) for r in held} == {(b, missing) for b in waiting}
    applied = [b for b in ids if b != missing and b not in waiting]
    assert (spark_rows(replay.store.read()), spark_rows(replay.log.read())) == _replayed(spark, tables, applied)

    records.where("record_no > 3").write.mode("append").parquet(landing)
    assert go(log).isEmpty()
    state = {(r.platform_id, r.sponsor_id): r.status for r in replay.store.read().where(F.col("sponsor_id") == sponsor).collect()}
    whole = open_replay(spark, tables.root)
    whole.run(tables.member_feed().where(F.col("sponsor_id") == sponsor), tables.feed_runs().where(F.col("batch_id").isin(ids)))
    want = {(r.platform_id, r.sponsor_id): r.status for r in whole.store.read().where(F.col("sponsor_id") == sponsor).collect()}
    assert state == want
    logged = replay.log.appended().select("run_batch_id").distinct()
    before = replay.log.read().count()
    assert go(log).isEmpty() and replay.log.read().count() == before  # nothing is applied twice
    assert logged.count() <= len(ids)


def test_landed_files_equal_a_replay_of_them(spark, tables):
    ready = landing_states(tables.feed_landings()).where("landed and waits_for is null").select("batch_id")
    replay = open_replay(spark, tables.root)
    replay.run(tables.member_feed(), tables.feed_runs().join(ready, "batch_id", "left_semi"))
    assert spark_rows(reconcile_landed_files(spark, tables.root)) == spark_rows(replay.store.read())
    assert spark_rows(reconcile_all_batches(spark, tables.root)) != spark_rows(replay.store.read())
