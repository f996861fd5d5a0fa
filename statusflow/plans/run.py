"""One reconciliation run: a sponsor's roster file against the stored state.

The run resolves every record, finds the changed (key, status) pairs, builds
the current-state and history rows from them, appends history and then
upserts the current state. Both outputs are computed once, from the state as
it was before the run, and written to the work folder before the first write to
either table. The table's journal then names them until both writes are done. A
run that stops in between is finished from them, by its own retry or by the next
run on the table, never computed again from a state it has half changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import changed_rows, current_rows, detect_changes, history_rows, run_changes
from ..operators.resolve import MATCHED, STORED_STATUS, match_stored, resolve_matched
from ..schema import check_audit_columns, check_feed
from ..session import scratch_path
from ..sources.stores import HistoryLog, StatusStore
from ..sources.tables import RunParameters, check_parameters, run_parameters


class ForeignSponsorError(ValueError):
    """The feed holds records of another sponsor and the run forbids them."""


@dataclass
class RunResult:
    """What a run returns besides its writes."""

    resolved: DataFrame
    changes: DataFrame
    current: DataFrame
    history: DataFrame
    counts: DataFrame
    history_written: bool
    current_written: bool


def run_counts(
    feed: DataFrame,
    scoped_state: DataFrame,
    resolved: DataFrame,
    changes: DataFrame,
    changed: DataFrame,
    sponsor_id: str,
) -> DataFrame:
    """One row of stage counts for a run, with NULL keys, NULL statuses and
    other-sponsor records made visible.

    Each stage contributes indicator columns; the stages are unioned and
    summed in one aggregate, so every count comes out of a single job with
    map-side partial sums. Current and history rows are one per changed row.
    """
    def ind(cond) -> F.Column:
        return F.when(cond, 1).otherwise(0)

    key_null = F.col("platform_id").isNull() | F.col("sponsor_id").isNull()
    foreign = F.col("sponsor_id").isNotNull() & (F.col("sponsor_id") != F.lit(sponsor_id))
    status = F.col("status")
    stages = [
        feed.select(
            F.lit(1).alias("feed_rows"),
            ind(key_null).alias("null_key_rows"),
            ind(foreign).alias("foreign_rows"),
        ),
        scoped_state.select(F.lit(1).alias("state_rows")),
        resolved.select(
            ind(status == "claimed").alias("resolved_claimed"),
            ind(status == "unclaimed").alias("resolved_unclaimed"),
            ind(status == "terminated").alias("resolved_terminated"),
            ind(status.isNull()).alias("resolved_null"),
        ),
        changes.select(F.lit(1).alias("changes"), ind(status.isNull()).alias("null_status_changes")),
        changed.select(F.lit(1).alias("current_rows"), F.lit(1).alias("history_rows")),
    ]
    union = stages[0]
    for stage in stages[1:]:
        union = union.unionByName(stage, allowMissingColumns=True)
    names = [
        "feed_rows", "state_rows", "resolved_claimed", "resolved_unclaimed", "resolved_terminated",
        "resolved_null", "null_key_rows", "foreign_rows", "changes", "null_status_changes",
        "current_rows", "history_rows",
    ]
    return union.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def plan_run(feed: DataFrame, scoped_state: DataFrame, params: RunParameters):
    """The lazy plan of a run: (resolved, changes, changed, current, history)."""
    check_feed(feed)
    resolved, changes, changed = run_changes(feed, scoped_state)
    return resolved, changes, changed, current_rows(changed, params.event_id, params.run_ts()), history_rows(changed)


def reconcile(
    feed: DataFrame,
    store: StatusStore,
    log: HistoryLog,
    params: RunParameters,
    on_foreign_sponsor: str = "allow",
) -> RunResult:
    """Reconcile one feed for ``params.sponsor_id`` and write both tables.

    Records of another sponsor are resolved against this sponsor's state, as
    the job always has, and replace that sponsor's stored row; pass
    ``on_foreign_sponsor="fail"`` to refuse such a feed before any write.
    Runs on one table that overlap take turns.
    """
    check_parameters(params.sponsor_id, params.event_id)
    check_feed(feed)
    check_audit_columns(feed)
    with store.claim():
        finished = finish_stopped_runs(store, log, params)
        return finished or _reconcile_claimed(feed, store, log, params, on_foreign_sponsor)


RUNS = "runs"  # journal records of runs whose writes have begun


@dataclass(frozen=True)
class StagedRun:
    """What a run is about to write: its parameters, the folders of its resolved
    and changed rows, and its counts."""

    log: str
    sponsor_id: str
    event_id: str
    batch_id: int | None
    run_micros: int
    received_micros: int | None
    matched: str
    changed: str
    counts: dict[str, int]

    def params(self) -> RunParameters:
        return RunParameters(self.batch_id, self.sponsor_id, self.event_id, self.run_micros, self.received_micros)

    def result(self, spark: SparkSession) -> RunResult:
        """The run's frames, read from its folders; nothing is written."""
        matched, changed = spark.read.parquet(self.matched), spark.read.parquet(self.changed)
        names = ", ".join(f"{name} bigint" for name in self.counts)
        return RunResult(
            resolved=matched.drop(MATCHED, STORED_STATUS),
            changes=detect_changes(matched),
            current=current_rows(changed, self.event_id, self.params().run_ts()),
            history=history_rows(changed),
            counts=spark.createDataFrame([tuple(self.counts.values())], names),
            history_written=False,
            current_written=False,
        )

    def write(self, store: StatusStore, log: HistoryLog) -> RunResult:
        """Append history, then upsert the current state. Doing so again, whole
        or after a stop at any point, changes nothing more."""
        result, params = self.result(store.spark), self.params()
        result.history_written = log.append_run(
            result.history, params.event_id, params.batch_id, params.run_ts(), params.filed()
        )
        result.current_written = store.upsert(result.current)
        return result


def finish_stopped_runs(store: StatusStore, log: HistoryLog, params: RunParameters | None = None) -> RunResult | None:
    """Finish the writes of runs that stopped during them, oldest first. The
    caller holds the store's claim.

    Returns the result of the run that ``params`` asks for if it was among them,
    or if a later run has finished it in the meantime: it must not run again. A
    run asked for once more after that is a new one.
    """
    asked = params and (params.event_id, params.batch_id)
    result = None
    for name, record in store.journal.records(RUNS).items():
        staged = StagedRun(**record)
        if staged.log != log.path:
            raise ValueError(f"a run that appends to {staged.log} must be finished first")
        written = staged.write(store, log)
        own = store.journal.close(RUNS, name)
        if asked == (staged.event_id, staged.batch_id):
            result = written
            if not own:
                store.journal.mark(RUNS, name, "returned")
    if asked and result is None:
        for name, record in store.journal.records(RUNS, closed=True).items():
            staged = StagedRun(**record)
            if asked == (staged.event_id, staged.batch_id) and store.journal.mark(RUNS, name, "returned"):
                return staged.result(store.spark)
    return result


def _reconcile_claimed(
    feed: DataFrame, store: StatusStore, log: HistoryLog, params: RunParameters, on_foreign_sponsor: str
) -> RunResult:
    spark = store.spark
    scoped = store.scoped(params.sponsor_id)
    if on_foreign_sponsor == "fail":
        foreign = feed.where(F.col("sponsor_id").isNotNull() & (F.col("sponsor_id") != F.lit(params.sponsor_id)))
        if not foreign.isEmpty():
            raise ForeignSponsorError(f"feed for sponsor {params.sponsor_id!r} holds other sponsors' records")
    if feed.isEmpty():  # nothing to look up, stage or write
        resolved, changes, changed, current, history = plan_run(feed, scoped, params)
        counts = run_counts(feed, scoped, resolved, changes, changed, params.sponsor_id)
        return RunResult(resolved, changes, current, history, counts, False, False)
    # The lookup join runs once; everything the writes need comes from its
    # written result.
    matched_path, changed_path = scratch_path(spark, "matched"), scratch_path(spark, "changed")
    resolve_matched(match_stored(feed, scoped)).write.parquet(matched_path)
    matched = spark.read.parquet(matched_path)
    resolved = matched.select(*feed.columns, "status")
    changes = detect_changes(matched)
    changed_rows(resolved, changes).write.parquet(changed_path)
    counted = run_counts(resolved, scoped, resolved, changes, spark.read.parquet(changed_path), params.sponsor_id)
    staged = StagedRun(log.path, matched=matched_path, changed=changed_path, counts=counted.first().asDict(), **asdict(params))
    record = store.journal.open(RUNS, asdict(staged))
    result = staged.write(store, log)
    store.journal.close(RUNS, record)
    return result


def reconcile_batch(
    spark: SparkSession,
    feed_runs: DataFrame,
    member_feed: DataFrame,
    store: StatusStore,
    log: HistoryLog,
    batch_id: int,
    run_ts: dt.datetime | None = None,
    on_foreign_sponsor: str = "allow",
) -> RunResult:
    """Reconcile one roster file, taking sponsor and event id from its
    ``feed_runs`` row; the run time defaults to the file's arrival time."""
    params = run_parameters(feed_runs, batch_id, run_ts)
    feed = check_feed(member_feed).where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
    return reconcile(feed, store, log, params, on_foreign_sponsor)

