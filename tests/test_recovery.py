"""A run that stops during its writes is finished, not computed again: the
retry leaves the state and history of an undisturbed run."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from statusflow.plans.run import reconcile
from statusflow.schema import FEED_SCHEMA, STATE_SCHEMA
from statusflow.session import scratch_path
from statusflow.sources import journal
from statusflow.sources.stores import HistoryLog, StatusStore
from statusflow.sources.tables import RunParameters

from .oracle import spark_rows

TS = dt.datetime(2024, 3, 1, 12)
MICROS = 1_709_294_400_000_000


def _state(spark):
    members = [("p1", "claimed"), ("p2", "claimed"), ("p3", "unclaimed"), ("p4", "terminated")]
    return spark.createDataFrame([(p, "S", "seed", "u", "i", "uu", "e0", "m", "q", s, "G", TS) for p, s in members], STATE_SCHEMA)


def _feed(spark, flags):
    """Roster records made up for the test; several flags of one member disagree."""
    rows = [(1, i, p, "S", "m", "G", f, "a", "b", "c", "d", "e", "q", TS, None, None) for i, (p, f) in enumerate(flags)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


FLAGS = [("p1", "true"), ("p1", None), ("p2", "false"), ("p3", "true"), ("p9", "false")]
RUN = RunParameters(1, "S", "E1", MICROS, MICROS)


def _tables(spark, continued):
    where = scratch_path(spark, "state")
    if continued:
        store = StatusStore(spark, where, earlier=_state(spark)).continue_from(_state(spark))
    else:
        store = StatusStore(spark, where, buckets=1).initialize(_state(spark))
    return store, HistoryLog(spark, scratch_path(spark, "history"))


def _forget(monkeypatch):
    """Go on as another process would, which owns none of the earlier files."""
    monkeypatch.setattr(journal, "_OWN", set())


class Stopped(RuntimeError):
    pass


@pytest.fixture(scope="module")
def undisturbed(spark):
    store, log = _tables(spark, False)
    reconcile(_feed(spark, FLAGS), store, log, RUN)
    return spark_rows(store.read()), spark_rows(log.read())


@pytest.mark.parametrize("continued", [False, True])
@pytest.mark.parametrize("point", ["before history", "before upsert", "inside overwrite", "before end"])
def test_retry_equals_an_undisturbed_run(spark, monkeypatch, undisturbed, point, continued):
    store, log = _tables(spark, continued)
    with monkeypatch.context() as patch:

        def stop(*_, **__):
            raise Stopped

        def half(self, rows):
            self.place.replace(rows.where("platform_id = 'p1'"), ["sponsor_part", "key_bucket"])
            raise Stopped

        if point == "before history":
            patch.setattr(HistoryLog, "append_run", stop)
        elif point == "before upsert":
            patch.setattr(StatusStore, "upsert", stop)
        elif point == "inside overwrite":
            patch.setattr(StatusStore, "_write", half)
        else:
            patch.setattr(journal.Journal, "close", stop)
        with pytest.raises(Stopped):
            reconcile(_feed(spark, FLAGS), store, log, RUN)
    _forget(monkeypatch)
    result = reconcile(_feed(spark, FLAGS), store, log, RUN)
    assert (spark_rows(store.read()), spark_rows(log.read())) == undisturbed
    assert result.counts.first().feed_rows == len(FLAGS) and result.changes.count() > 0


def test_next_run_finishes_a_stopped_one_first(spark, monkeypatch):
    later = _feed(spark, [("p2", "true"), ("p9", "true")])
    second = RunParameters(2, "S", "E2", MICROS, MICROS)
    store, log = _tables(spark, False)
    reconcile(_feed(spark, FLAGS), store, log, RUN)
    reconcile(later, store, log, second)
    want = spark_rows(store.read()), spark_rows(log.read())

    store, log = _tables(spark, False)
    with monkeypatch.context() as patch:
        patch.setattr(StatusStore, "upsert", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            reconcile(_feed(spark, FLAGS), store, log, RUN)
    _forget(monkeypatch)
    reconcile(later, store, log, second)
    assert (spark_rows(store.read()), spark_rows(log.read())) == want
    retry = reconcile(_feed(spark, FLAGS), store, log, RUN)  # done already: writes nothing
    assert not retry.history_written and not retry.current_written
    assert (spark_rows(store.read()), spark_rows(log.read())) == want


def test_claim_of_a_killed_job_is_passed_over(spark):
    store, _ = _tables(spark, False)
    assert store.journal._create("claims", "1")  # its holder never renews it
    began = time.monotonic()
    with store.claim(wait_seconds=60, stale_seconds=2):
        assert time.monotonic() - began >= 2
    began = time.monotonic()
    with store.claim(wait_seconds=60, stale_seconds=60):
        assert time.monotonic() - began < 30


def test_held_claim_is_renewed(spark):
    store, _ = _tables(spark, False)
    other = journal.Journal(spark, store.journal.folder)
    with store.claim(stale_seconds=1):
        with pytest.raises(TimeoutError):
            other._win(time.monotonic() + 4, 2)
    assert other._win(time.monotonic() + 4, 2)
