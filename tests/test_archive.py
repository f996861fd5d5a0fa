"""Archiving splits the stored tables without losing or doubling a row, and
later roster files write the same with and without the archived members."""

from __future__ import annotations

import pytest

from statusflow.operators.changes import run_changes
from statusflow.plans.archive import DEFAULT_BEFORE, archive_members
from statusflow.session import scratch_path
from statusflow.sources.journal import Journal
from statusflow.sources.tables import Tables

from .oracle import spark_rows


def test_a_stopped_job_runs_again(spark, data_root, monkeypatch):
    t = Tables(spark, f"{data_root}/sf0.001")
    folder = scratch_path(spark, "archive")
    inputs = t.member_status(), t.status_history(), t.member_feed(), t.feed_runs(), DEFAULT_BEFORE, folder

    def stop(*_):
        raise RuntimeError("stopped before the result was noted")

    with monkeypatch.context() as m:
        m.setattr(Journal, "open", stop)
        with pytest.raises(RuntimeError):
            archive_members(*inputs)
    split = archive_members(*inputs)
    assert archive_members(*inputs) == split  # a finished job isn't run again

    assert not split.archived_members().isEmpty()
    assert spark_rows(split.current().union(split.archived_members())) == spark_rows(t.member_status())
    assert spark_rows(split.history().union(split.archived_history())) == spark_rows(t.status_history())
    key = ["platform_id", "sponsor_id"]
    assert split.history().join(split.archived_members(), key, "left_semi").isEmpty()
    assert split.archived_history().join(split.archived_members(), key, "left_anti").isEmpty()

    later = t.feed_runs().where(f"received_at >= timestamp'{DEFAULT_BEFORE:%Y-%m-%d} 00:00:00Z'").select("batch_id")
    feed = t.member_feed().join(later, "batch_id", "left_semi")
    written = [run_changes(feed, state)[2].drop("attributes") for state in (t.member_status(), split.current())]
    assert spark_rows(written[0]) == spark_rows(written[1])
