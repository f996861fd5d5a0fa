"""Apply many roster files in arrival order, each run seeing the state the
runs before it left, as a few distributed jobs instead of one job per file.

Files are taken in steps by arrival period (a calendar month by default).
Each step folds its files per key (see :mod:`statusflow.operators.replay`)
against the current-state table as the previous step left it, then

1. stages its history rows and the final row of every written key in the
   work folder, and records that the step is staged;
2. appends the history rows, leaving out rows those runs already logged;
3. upserts the final rows into the current-state table;
4. records that the step is done.

A job stopped anywhere resumes with the first step not recorded as done. A
staged step is finished from its staged rows, never recomputed from a
half-written state; a step not yet staged is recomputed, its inputs being
untouched. Both writes are idempotent, so repeating them adds nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.status import termination_flag
from ..operators.feed_checks import few_files, with_file_sponsor
from ..operators.replay import event_ids, file_events, fold_events, replay_current, replay_history, writing_events
from ..schema import KEY, STATE_COLUMNS, STATE_SCHEMA, check_feed
from ..session import scratch_path, snapshot
from ..sources.places import SMALL_FILES
from ..sources.stores import RUN_BATCH, HistoryLog, StatusStore, read_back
from ..sources.tables import Tables
from .run import finish_stopped_runs, reconcile_batch

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("step", T.StringType()), T.StructField("phase", T.StringType())]
)


def with_file_details(feed: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Feed records with their file's sponsor, event id and arrival."""
    return with_file_sponsor(feed, few_files(feed_runs), ["process_event_id", "received_at"])


class Replay:
    """Resumable application of roster files in arrival order.

    ``work`` is a folder in shared storage that holds the staged rows and
    the progress record; rerunning with the same ``work`` resumes.
    """

    def __init__(self, spark: SparkSession, store: StatusStore, log: HistoryLog, work: str, period: str | None = "month"):
        self.spark = spark
        self.store = store
        self.log = log
        self.work = work.rstrip("/")
        self.period = period

    def _progress(self) -> set[tuple[str, str]]:
        rows = read_back(self.spark, f"{self.work}/progress", PROGRESS_SCHEMA).collect()
        return {(r.step, r.phase) for r in rows}

    def is_done(self, step: str) -> bool:
        return (step, "done") in self._progress()

    def _mark(self, step: str, phase: str) -> None:
        self.spark.createDataFrame([(step, phase)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.work}/progress"
        )

    def _step_of(self, received_at: F.Column) -> F.Column:
        if self.period is None:
            return F.lit("all")
        return F.date_format(F.date_trunc(self.period, received_at), "yyyy-MM-dd'T'HH:mm:ss")

    def file_rows(self, feed: DataFrame, feed_runs: DataFrame) -> DataFrame:
        """Feed records with their file's sponsor, event id and arrival."""
        check_feed(feed)
        return with_file_details(feed, feed_runs)

    def apply_step(self, step: str, step_rows: DataFrame | None, fail_after_history: bool = False) -> None:
        """Apply one step's files (``step_rows`` from :meth:`file_rows`),
        unless the progress record says it is done. ``step_rows`` may be
        None when the step is known to be staged already."""
        with self.store.claim():
            finish_stopped_runs(self.store, self.log)
            self._apply_claimed(step, step_rows, fail_after_history)

    def _apply_claimed(self, step: str, step_rows: DataFrame | None, fail_after_history: bool) -> None:
        progress = self._progress()
        if (step, "done") in progress:
            return
        staged = f"{self.work}/staged/{''.join(ch for ch in step if ch.isalnum() or ch in '-_')}"
        # History is appended only after a step is recorded as staged, so a
        # step staged by an earlier attempt is the only kind that may have
        # appended some of its rows already.
        resumed = (step, "staged") in progress
        if not resumed:
            writing = folded_writes(step_rows, self.store.read())
            runs = few_files(snapshot(event_ids(step_rows), "event-ids"))
            replay_history(writing, step_rows, runs).write.mode("overwrite").options(**SMALL_FILES).parquet(f"{staged}/history")
            replay_current(writing, runs).write.mode("overwrite").options(**SMALL_FILES).parquet(f"{staged}/current")
            self._mark(step, "staged")
        history = self.spark.read.schema(self.log.schema).parquet(f"{staged}/history")
        current = self.spark.read.schema(STATE_SCHEMA).parquet(f"{staged}/current")
        self.log.append_tagged(history, check_logged=resumed)
        if fail_after_history:
            raise StepInterrupted(step)
        self.store.upsert(current.select(*STATE_COLUMNS), one_per_key=True)
        self._mark(step, "done")

    def run(self, feed: DataFrame, feed_runs: DataFrame, stop_after_steps: int | None = None) -> int:
        """Apply every file of ``feed_runs`` that has records in ``feed``.
        Returns the number of steps completed in this call; with
        ``stop_after_steps`` it stops early, as a stopped job would."""
        step_col = self._step_of(F.col("received_at"))
        rows = self.file_rows(feed, feed_runs).withColumn("step", step_col)
        steps = sorted(r.step for r in feed_runs.select(step_col.alias("step")).distinct().collect())
        progress = self._progress()
        done = 0
        for step in steps:
            if (step, "done") in progress:
                continue
            if stop_after_steps is not None and done >= stop_after_steps:
                break
            self.apply_step(step, rows.where(F.col("step") == step).drop("step"))
            done += 1
        return done


def folded_writes(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The writing events of files applied in arrival order to ``state``, kept
    as a table of their own, as several results are made from them."""
    return snapshot(writing_events(fold_events(file_events(rows), state)), "writing-events")


class StepInterrupted(RuntimeError):
    """Raised on purpose after a step's history append, to drill a stop
    between the two writes."""


def open_replay(spark: SparkSession, tables_dir: str, period: str | None = None, work: str | None = None) -> Replay:
    """A replay on tables that continue the stored ones. Both tables and the
    progress record live in ``work`` (a new folder if None); naming the same
    folder again goes on where the last call stopped."""
    t = Tables(spark, tables_dir)
    work = (work or scratch_path(spark, "replay")).rstrip("/")
    store = StatusStore(spark, f"{work}/member_status", earlier=t.member_status())
    log = HistoryLog(spark, f"{work}/status_history", earlier=t.status_history())
    replay = Replay(spark, store, log, work, period)
    if ("tables", "done") not in replay._progress():
        store.continue_from(t.member_status())
        replay._mark("tables", "done")
    return replay


def reconcile_all_batches(
    spark: SparkSession,
    tables_dir: str,
    period: str | None = None,
    work: str | None = None,
    stop_after_steps: int | None = None,
) -> DataFrame:
    """Apply every roster file in arrival order to a continuation of the
    stored tables and return the current-state table it leaves.

    ``period`` splits the files into steps by arrival period ('month',
    'week', ...); ``None`` applies them all in one step. With ``work``, a
    later call with the same folder and period skips the finished steps.
    ``stop_after_steps`` ends the call early.
    """
    t = Tables(spark, tables_dir)
    replay = open_replay(spark, tables_dir, period, work)
    replay.run(t.member_feed(), t.feed_runs(), stop_after_steps)
    return replay.store.read()


def replay_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows that applying every roster file in arrival order
    appends, each with its file's id, to audit a replay run by run. Nothing
    is written to either table."""
    t = Tables(spark, tables_dir)
    rows = with_file_details(t.member_feed(), t.feed_runs())
    history = replay_history(folded_writes(rows, t.member_status()), rows, few_files(t.feed_runs()))
    return history.select(F.col(RUN_BATCH).alias("batch_id"), *STATE_COLUMNS)


def most_terminating_file(feed: DataFrame, feed_runs: DataFrame) -> int:
    """The file that flags the most records as terminated (ties to the
    smallest id): the likeliest one to have been sent by mistake."""
    flagged = feed.where(termination_flag(F.col("is_terminated"))).groupBy("batch_id").count()
    ranked = feed_runs.select("batch_id").join(flagged, "batch_id", "left").fillna(0, "count")
    return ranked.orderBy(F.col("count").desc(), "batch_id").first().batch_id


def withdraw_roster_file(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Members whose status changes when a roster file is undone.

    Terminations are sticky, so no later file can reinstate a member that a
    faulty file terminated. All other files are applied again without it and
    without its re-sends (files of the same event), to new tables that hold
    the corrected state and log. Listed are keys whose status then differs or
    whose row is gone. The default file is :func:`most_terminating_file`.
    """
    t = Tables(spark, tables_dir)
    feed, runs = t.member_feed(), t.feed_runs()
    if batch_id is None:
        batch_id = most_terminating_file(feed, runs)
    event = runs.where(F.col("batch_id") == batch_id).first().process_event_id
    withdrawn = (F.col("batch_id") == batch_id) | F.col("process_event_id").eqNullSafe(F.lit(event)) & F.lit(event is not None)
    corrected = open_replay(spark, tables_dir)
    corrected.run(feed, runs.where(~withdrawn))

    # A file changes only the keys that its records name, so no others are compared.
    keys = snapshot(feed.join(runs.where(withdrawn), "batch_id", "left_semi").select(*KEY).distinct(), "withdrawn-keys")
    state, rows = (df.join(keys, KEY, "left_semi") for df in (t.member_status(), corrected.file_rows(feed, runs)))
    written = replay_current(folded_writes(rows, state), few_files(runs)).select(*KEY, "status")
    written = snapshot(written, "written-statuses")
    kept = state.select(*KEY, "status").join(written.select(*KEY), KEY, "left_anti")
    before = kept.unionByName(written).withColumnRenamed("status", "status_before")
    after = corrected.store.read().join(keys, KEY, "left_semi")
    after = after.select(*KEY, F.col("status").alias("status_after"), F.lit(True).alias("present"))
    return (
        before.join(after, KEY, "left")
        .where(F.col("present").isNull() | ~F.col("status_before").eqNullSafe(F.col("status_after")))
        .select(*KEY, "status_before", "status_after", F.col("present").isNull().alias("removed"))
    )


def latest_file_per_sponsor(feed_runs: DataFrame) -> DataFrame:
    """Each sponsor's most recently received file, ties to the larger id:
    a max over a struct, combined on the map side."""
    latest = feed_runs.groupBy("sponsor_id").agg(F.max(F.struct("received_at", "batch_id")).alias("l"))
    return feed_runs.join(latest.select(F.col("l.batch_id").alias("batch_id")), "batch_id", "left_semi")


def reconcile_latest_per_sponsor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nightly catch-up: each sponsor's latest roster file, applied in
    arrival order to a copy of the stored tables, in one step."""
    t = Tables(spark, tables_dir)
    runs = latest_file_per_sponsor(t.feed_runs())
    replay = open_replay(spark, tables_dir)
    replay.run(t.member_feed(), runs)
    return replay.store.read()


def concurrent_sponsor_runs(spark: SparkSession, tables_dir: str, sponsor_id: str | None = None) -> DataFrame:
    """Run two reconciliations for one sponsor at the same time: those of its
    two most recent files (by default for the sponsor of the latest file).

    Each run claims the table before it reads the state, so the second one to
    come waits, and the table is left as running them one after the other in
    either order would leave it.
    """
    t = Tables(spark, tables_dir)
    runs = t.feed_runs()
    if sponsor_id is None:
        sponsor_id = runs.orderBy(F.col("received_at").desc(), F.col("batch_id").desc()).first().sponsor_id
    pair = (
        runs.where(F.col("sponsor_id") == F.lit(sponsor_id))
        .orderBy(F.col("received_at").desc(), F.col("batch_id").desc())
        .limit(2)
        .select("batch_id")
        .collect()
    )
    tables = open_replay(spark, tables_dir)

    def one_run(batch_id: int) -> None:
        reconcile_batch(spark, runs, t.member_feed(), tables.store, tables.log, batch_id)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(one_run, [r.batch_id for r in pair]))
    return tables.store.read()
