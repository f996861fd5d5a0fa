"""Every query that has a DuckDB statement returns the same rows, with the
same column names, at the smallest scale and on the odd-rows tables (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from statusflow.plans import archive, feed_reports, history_reports, run_reports, state_reports
from statusflow.streaming import silence

from .oracle import duck, rows

QUERIES = {
    "load_status_table": (state_reports.load_status_table, state_reports.LOAD_STATUS_TABLE_SQL),
    "filtered_scan": (state_reports.filtered_scan, state_reports.FILTERED_SCAN_SQL),
    "sponsor_scope": (state_reports.sponsor_scope, state_reports.SPONSOR_SCOPE_SQL),
    "sponsor_status_counts": (state_reports.sponsor_status_counts, state_reports.SPONSOR_STATUS_COUNTS_SQL),
    "sub_client_status_counts": (state_reports.sub_client_status_counts, state_reports.SUB_CLIENT_STATUS_COUNTS_SQL),
    "unknown_stored_statuses": (state_reports.unknown_stored_statuses, state_reports.UNKNOWN_STORED_STATUSES_SQL),
    "multi_sponsor_members": (state_reports.multi_sponsor_members, state_reports.MULTI_SPONSOR_MEMBERS_SQL),
    "load_feed_batch": (run_reports.load_feed_batch, run_reports.LOAD_FEED_BATCH_SQL),
    "match_stored": (run_reports.match_stored, run_reports.MATCH_STORED_SQL),
    "resolve_status": (run_reports.resolve_status, run_reports.RESOLVE_STATUS_SQL),
    "resolved_preview": (run_reports.resolved_preview, run_reports.RESOLVED_PREVIEW_SQL),
    "detect_changes": (run_reports.detect_changes, run_reports.DETECT_CHANGES_SQL),
    "changed_rows": (run_reports.changed_rows, run_reports.CHANGED_ROWS_SQL),
    "current_rows": (run_reports.current_rows, run_reports.CURRENT_ROWS_SQL),
    "history_rows": (run_reports.history_rows, run_reports.HISTORY_ROWS_SQL),
    "run_counts": (run_reports.run_counts, run_reports.RUN_COUNTS_SQL),
    "null_status_changes": (run_reports.null_status_changes, run_reports.NULL_STATUS_CHANGES_SQL),
    "blanked_audit_values": (run_reports.blanked_audit_values, run_reports.BLANKED_AUDIT_VALUES_SQL),
    "snapshot_diff": (run_reports.snapshot_diff, run_reports.SNAPSHOT_DIFF_SQL),
    "rerun_changes": (run_reports.rerun_changes, run_reports.RERUN_CHANGES_SQL),
    "append_rows": (run_reports.append_rows, run_reports.APPEND_ROWS_SQL),
    "append_history": (run_reports.append_history, run_reports.APPEND_HISTORY_SQL),
    "upsert_current": (run_reports.upsert_current, run_reports.UPSERT_CURRENT_SQL),
    "reconcile_batch": (run_reports.reconcile_batch, run_reports.RECONCILE_BATCH_SQL),
    "reconcile_other_store": (run_reports.reconcile_other_store, run_reports.RECONCILE_OTHER_STORE_SQL),
    "termination_flag": (feed_reports.termination_flag_column, feed_reports.TERMINATION_FLAG_SQL),
    "termination_flag_values": (feed_reports.termination_flag_values, feed_reports.TERMINATION_FLAG_VALUES_SQL),
    "foreign_sponsor_rows": (feed_reports.foreign_sponsor_rows, feed_reports.FOREIGN_SPONSOR_ROWS_SQL),
    "near_miss_enrolments": (feed_reports.near_miss_enrolments, feed_reports.NEAR_MISS_ENROLMENTS_SQL),
    "conflicting_feed_keys": (feed_reports.conflicting_feed_keys, feed_reports.CONFLICTING_FEED_KEYS_SQL),
    "feed_batch_quality": (feed_reports.feed_batch_quality, feed_reports.FEED_BATCH_QUALITY_SQL),
    "repeated_deliveries": (feed_reports.repeated_deliveries, feed_reports.REPEATED_DELIVERIES_SQL),
    "batch_arrival_lag": (feed_reports.batch_arrival_lag, feed_reports.BATCH_ARRIVAL_LAG_SQL),
    "inactive_sponsor_files": (feed_reports.inactive_sponsor_files, feed_reports.INACTIVE_SPONSOR_FILES_SQL),
    "new_enrolments": (feed_reports.new_enrolments, feed_reports.NEW_ENROLMENTS_SQL),
    "stale_feed_rows": (feed_reports.stale_feed_rows, feed_reports.STALE_FEED_ROWS_SQL),
    "reinstatement_blocked": (feed_reports.reinstatement_blocked, feed_reports.REINSTATEMENT_BLOCKED_SQL),
    "ignored_attribute_changes": (feed_reports.ignored_attribute_changes, feed_reports.IGNORED_ATTRIBUTE_CHANGES_SQL),
    "members_absent_from_feed": (feed_reports.members_absent_from_feed, feed_reports.MEMBERS_ABSENT_FROM_FEED_SQL),
    "resolve_all_batches": (feed_reports.resolve_all_batches, feed_reports.RESOLVE_ALL_BATCHES_SQL),
    "run_change_summary": (feed_reports.run_change_summary, feed_reports.RUN_CHANGE_SUMMARY_SQL),
    "suspicious_roster_files": (feed_reports.suspicious_roster_files, feed_reports.SUSPICIOUS_ROSTER_FILES_SQL),
    "archive_terminated_members": (archive.archive_terminated_members, archive.ARCHIVE_TERMINATED_MEMBERS_SQL),
    "dedupe_status_history": (history_reports.dedupe_status_history, history_reports.DEDUPE_STATUS_HISTORY_SQL),
    "member_status_timeline": (history_reports.member_status_timeline, history_reports.MEMBER_STATUS_TIMELINE_SQL),
    "status_transitions": (history_reports.status_transitions, history_reports.STATUS_TRANSITIONS_SQL),
    "terminations_by_month": (history_reports.terminations_by_month, history_reports.TERMINATIONS_BY_MONTH_SQL),
    "rebuild_current_from_history": (
        history_reports.rebuild_current_from_history,
        history_reports.REBUILD_CURRENT_FROM_HISTORY_SQL,
    ),
    "status_as_of": (history_reports.status_as_of, history_reports.STATUS_AS_OF_SQL),
    "status_at_record_time": (history_reports.status_at_record_time, history_reports.STATUS_AT_RECORD_TIME_SQL),
    "conflicting_status_periods": (history_reports.conflicting_status_periods, history_reports.CONFLICTING_STATUS_PERIODS_SQL),
    "time_to_termination": (history_reports.time_to_termination, history_reports.TIME_TO_TERMINATION_SQL),
    "linked_memberships": (state_reports.linked_memberships, state_reports.LINKED_MEMBERSHIPS_SQL),
    "silent_sponsors": (silence.silent_sponsors, silence.SILENT_SPONSORS_SQL),
    "current_vs_history_drift": (history_reports.current_vs_history_drift, history_reports.CURRENT_VS_HISTORY_DRIFT_SQL),
}

# Queries that copy and rewrite whole tables run on the smallest scale only.
WRITERS = {"append_history", "upsert_current", "reconcile_batch", "reconcile_other_store"}


def _dirs(root: str) -> list[str]:
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, name):
    fn, sql = QUERIES[name]
    for tables_dir in _dirs(data_root):
        if name in WRITERS and not tables_dir.endswith("sf0.001"):
            continue
        got = fn(spark, tables_dir).toPandas()
        want = duck(tables_dir).execute(sql).fetchdf()
        assert list(got.columns) == list(want.columns), tables_dir
        assert rows(got) == rows(want), f"{name} differs on {tables_dir}"
