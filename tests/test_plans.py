"""Physical plans: filters and column pruning reach the Parquet scans, no
Python evaluation appears, and picking one row per key aggregates partially
on the map side."""

from __future__ import annotations

import re

import pytest

from statusflow.operators.changes import pick_winners, run_changes
from statusflow.operators.history import latest_per_key
from statusflow.operators.replay import event_ids, file_events, fold_events, replay_history, writing_events
from statusflow.plans import feed_reports, history_reports, run_reports, state_reports
from statusflow.plans.replay import with_file_details
from statusflow.session import scratch_path, snapshot
from statusflow.sources.stores import StatusStore
from statusflow.sources.tables import Tables, latest_batch_id, run_parameters


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_reads_only_its_sponsor_and_file(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    b = latest_batch_id(t.feed_runs())
    params = run_parameters(t.feed_runs(), b)
    _, changes, changed = run_changes(t.feed_batch(b), store.scoped(params.sponsor_id))
    text = plan(changed)
    assert "PartitionFilters: [" in text and "sponsor_part" in text
    assert f"EqualTo(batch_id,{b})" in text
    assert f"EqualTo(sponsor_id,{params.sponsor_id})" in text
    # The state is read for key and status only.
    assert "ReadSchema: struct<platform_id:string,sponsor_id:string,status:string>" in text


def test_rows_to_write_look_up_the_state_once(spark, data_root):
    text = plan(run_reports.current_rows(spark, f"{data_root}/sf0.001"))
    assert text.count("member_status.parquet") == 1
    assert text.count("Join") == 2  # the lookup, and the records of changed keys


@pytest.mark.parametrize(
    "fn",
    [
        run_reports.resolve_status,
        run_reports.changed_rows,
        feed_reports.run_change_summary,
        feed_reports.feed_batch_quality,
        state_reports.sponsor_status_counts,
        history_reports.member_status_timeline,
        history_reports.rebuild_current_from_history,
    ],
)
def test_no_python_in_plans(spark, data_root, fn):
    text = plan(fn(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_one_row_per_key_aggregates_partially(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    for df in (latest_per_key(t.status_history()), pick_winners(t.status_history())):
        text = plan(df)
        assert "Window" not in text
        assert text.count("Aggregate") >= 2  # partial and final


def test_report_scans_are_pruned(spark, data_root):
    text = plan(state_reports.sponsor_status_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<sponsor_id:string,status:string>" in text
    text = plan(state_reports.filtered_scan(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(status,terminated)" in text


def shuffles(df) -> int:
    text = plan(df)
    return len([line for line in text[text.find("Initial Plan") + 1 :].splitlines() if "Exchange hashpartitioning" in line])


def test_a_replay_moves_events_and_state_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    rows = with_file_details(t.member_feed(), t.feed_runs())
    assert shuffles(fold_events(file_events(rows), t.member_status().hint("merge"))) == 2


def test_a_replay_moves_the_records_of_a_file_together(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    rows = with_file_details(t.member_feed(), t.feed_runs())
    writing = snapshot(writing_events(fold_events(file_events(rows), t.member_status())), "writing")
    history = replay_history(writing, rows, snapshot(event_ids(rows), "event-ids"))
    text = plan(history)
    # However small the changes are, so that what is moved grows with the records.
    assert re.search(r"hashpartitioning\(batch_id#\d+L, part#\d+, \d+\)", text) and shuffles(history) == 1


def test_an_upsert_moves_the_state_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(t.member_status())
    assert shuffles(store._replaced(store._stored(), store._stored())) == 1


def test_parts_of_the_change_summary_keep_their_size(spark, data_root, monkeypatch):
    monkeypatch.setattr(feed_reports, "TASK_RECORDS", 100)
    d = f"{data_root}/sf0.001"
    parts = -(-Tables(spark, d).member_feed().count() // 100)
    assert re.search(rf"hashpartitioning\(platform_id#\d+, sponsor_id#\d+, {parts}\), REPARTITION_BY_NUM", plan(feed_reports.run_change_summary(spark, d)))
