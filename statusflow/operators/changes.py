"""Change detection and the rows a run writes.

A change is a distinct (platform_id, sponsor_id, status) triple of the
resolved rows that the run's scoped state does not hold, NULLs comparing
equal. Every resolved record of a changed key is then paired with every
change of that key; the pairs become current-state rows (stamped by the run)
and history rows (carrying the feed's own audit values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.status import job_audit_stamp, status_sort_key
from ..schema import KEY, STATE_COLUMNS, check_audit_columns
from .resolve import MATCHED, STORED_STATUS, match_stored, resolve_matched

TRIPLE = [*KEY, "status"]

CHANGED_ROW_COLUMNS = [
    "batch_id",
    "record_no",
    "platform_id",
    "sponsor_id",
    "member_id",
    "sub_client",
    "transaction_date",
    "status",
]


def detect_changes_except(resolved: DataFrame, scoped_state: DataFrame) -> DataFrame:
    """The set difference of triples, as written: ``EXCEPT DISTINCT``, which
    removes duplicates and treats NULLs as equal. Catalyst plans it as a
    null-safe anti join under an aggregate."""
    return resolved.select(*TRIPLE).subtract(scoped_state.select(*TRIPLE))


def is_change(matched: Column, status: Column, stored_status: Column) -> Column:
    """Whether a resolved row's triple is missing from a key-unique state:
    its key has no stored row, or its status differs null-safely from the
    stored one."""
    return ~matched | ~status.eqNullSafe(stored_status)


def detect_changes(resolved_matched: DataFrame) -> DataFrame:
    """Change triples from the output of :func:`resolve_matched`.

    The stored table holds one row per key and no NULL key, so the set
    difference reduces to a filter on the lookup join that resolution has
    already done, followed by a distinct; no second pass over the state.
    The distinct aggregates partially on the map side, so a key repeated
    across many records is combined before the shuffle.
    """
    return (
        resolved_matched.where(is_change(F.col(MATCHED), F.col("status"), F.col(STORED_STATUS)))
        .select(*TRIPLE)
        .distinct()
    )


def changed_rows(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Pair every record that has a non-NULL key with each change of its key:
    n records and m changes of a key give n x m rows, status taken from the
    change. NULL-key records fall away here. Records need no status of their
    own, so those of the feed will do.

    ``changes`` holds at most four rows per key, so the join is driven by
    the records side; adaptive execution broadcasts the change set when it
    is small and splits a skewed key of the records side otherwise.
    """
    keyed = records.where(F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull()).drop("status")
    return keyed.join(changes, KEY, "inner")


def current_rows(changed: DataFrame, event_id: str, run_ts: Column) -> DataFrame:
    """The run's current-state rows: identifiers, member, group and new
    status from the changed rows, and the run's audit stamp. The feed's own
    audit values are not used."""
    stamp = job_audit_stamp(event_id, run_ts)
    return changed.select(
        *[stamp[c].alias(c) if c in stamp else F.col(c) for c in STATE_COLUMNS]
    )


def history_rows(changed: DataFrame) -> DataFrame:
    """The run's history rows: the new status with the feed record's own
    audit values, NULLs kept. This is not a before-image of the state."""
    check_audit_columns(changed)
    return changed.select(*STATE_COLUMNS)


def pick_winners(rows: DataFrame) -> DataFrame:
    """One row per key among rows that may repeat a key: the first by status
    ascending with NULL last, then member id and group code ascending with
    NULLs first.

    Written as a ``min`` over a struct whose field order is the sort order,
    so it aggregates partially on every map task: a key with millions of
    candidate rows still moves one row per task through the shuffle.
    """
    rest = [c for c in rows.columns if c not in (*KEY, "status", "member_id", "sub_client")]
    order = F.struct(
        status_sort_key(F.col("status")).alias("s"),
        F.col("member_id").alias("m"),
        F.col("sub_client").alias("g"),
        F.struct(*rest).alias("r") if rest else F.lit(None).alias("r"),
    )
    best = rows.groupBy(*KEY).agg(F.min(order).alias("w"))
    cols = {
        "status": F.col("w.s.status_value"),
        "member_id": F.col("w.m"),
        "sub_client": F.col("w.g"),
        **{c: F.col(f"w.r.{c}") for c in rest},
    }
    return best.select(*[F.col(c) if c in KEY else cols[c].alias(c) for c in rows.columns])


def merge_current(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The state with each key of ``new_rows`` replaced by that key's winner;
    all other stored rows, other sponsors included, unchanged."""
    winners = pick_winners(new_rows.select(*STATE_COLUMNS))
    kept = state.select(*STATE_COLUMNS).join(winners.select(*KEY), KEY, "left_anti")
    return kept.unionByName(winners)


def run_changes(feed: DataFrame, scoped_state: DataFrame):
    """Resolution, change detection and change pairing for one run. Returns
    (resolved, changes, changed), none of which looks up the state more than
    once: the changes are paired with the feed's own records."""
    matched = resolve_matched(match_stored(feed, scoped_state))
    resolved = matched.select(*feed.columns, "status")
    changes = detect_changes(matched)
    return resolved, changes, changed_rows(feed, changes)
