"""Single-run queries over the job's tables.

Each function takes ``(spark, tables_dir)`` plus the run's roster file and
run time. Without a file it takes the most recently received one; without a
run time it uses that file's arrival time. The queries that only look are
lazy plans over the input tables; the ones that write (upsert, append, the
whole run) work on a copy of the two stored tables under the session's
checkpoint folder and return what they read back.

The ``*_SQL`` constants state what each query returns, in DuckDB SQL over
the tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import CHANGED_ROW_COLUMNS, merge_current, run_changes
from ..operators.diff import snapshot_diff as diff_snapshots
from ..operators.resolve import MATCHED, STORED_STATUS, match_stored as lookup_stored
from ..operators.resolve import resolved_preview as preview
from ..schema import BLANKED_AUDIT_COLUMNS, FEED_COLUMNS, KEY, STATE_COLUMNS
from ..session import scratch_path
from ..sources.places import CatalogTable
from ..sources.stores import HistoryLog, StatusStore, append_rows as guarded_append, read_back
from ..sources.tables import RunParameters, Tables, latest_batch_id, run_parameters, sponsor_scope
from .run import plan_run, reconcile, run_counts as stage_counts


class RunInputs:
    """The tables, parameters, feed and scoped state of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        runs = self.tables.feed_runs()
        self.batch_id = latest_batch_id(runs) if batch_id is None else batch_id
        self.params: RunParameters = run_parameters(runs, self.batch_id, run_ts)
        self.feed = self.tables.feed_batch(self.batch_id)
        self.state = self.tables.member_status()
        self.scoped = sponsor_scope(self.state, self.params.sponsor_id)

    def plan(self):
        return plan_run(self.feed, self.scoped, self.params)

    def state_store(self) -> StatusStore:
        """A new current-state table that continues the given one."""
        return StatusStore(self.spark, scratch_path(self.spark, "member_status")).continue_from(self.state)

    def history_log(self) -> HistoryLog:
        """A new history log over the given history, to append to."""
        return HistoryLog(self.spark, scratch_path(self.spark, "status_history"), earlier=self.tables.status_history())

    def stores(self) -> tuple[StatusStore, HistoryLog]:
        return self.state_store(), self.history_log()


# The run every single-run statement below works on: the latest roster file,
# its feed records and its sponsor's stored rows, resolved and diffed.
RUN_CTES_SQL = """
run AS (
  SELECT batch_id, sponsor_id, process_event_id, received_at
  FROM feed_runs ORDER BY received_at DESC, batch_id DESC LIMIT 1
), feed AS (
  SELECT f.* FROM member_feed f WHERE f.batch_id = (SELECT batch_id FROM run)
), scoped AS (
  SELECT m.* FROM member_status m WHERE m.sponsor_id = (SELECT sponsor_id FROM run)
), resolved AS (
  SELECT f.*, s.platform_id IS NOT NULL AS matched, s.status AS stored_status,
         CASE WHEN f.is_terminated IN ('true', 'TRUE') THEN 'terminated'
              WHEN f.is_terminated IS NULL THEN NULL
              WHEN s.platform_id IS NULL THEN 'unclaimed'
              WHEN s.status IN ('claimed', 'terminated', 'unclaimed') THEN s.status END AS status
  FROM feed f LEFT JOIN scoped s ON f.platform_id = s.platform_id AND f.sponsor_id = s.sponsor_id
), changes AS (
  SELECT platform_id, sponsor_id, status FROM resolved
  EXCEPT
  SELECT platform_id, sponsor_id, status FROM scoped
), changed AS (
  SELECT r.batch_id, r.record_no, r.platform_id, r.sponsor_id, r.member_id, r.sub_client,
         r.created_by, r.cw_user_id, r.cw_user_identity_id, r.cw_user_uuid, r.event_id,
         r.solr_query, r.transaction_date, c.status
  FROM resolved r JOIN changes c ON r.platform_id = c.platform_id AND r.sponsor_id = c.sponsor_id
), current_new AS (
  SELECT platform_id, sponsor_id, 'process_engine' AS created_by, '' AS cw_user_id,
         '' AS cw_user_identity_id, '' AS cw_user_uuid,
         (SELECT process_event_id FROM run) AS event_id, member_id, '' AS solr_query, status,
         sub_client, date_trunc('second', (SELECT received_at FROM run)) AS transaction_date
  FROM changed
), winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY platform_id, sponsor_id
                                 ORDER BY status ASC NULLS LAST, member_id ASC NULLS FIRST,
                                          sub_client ASC NULLS FIRST) AS rn
    FROM current_new) WHERE rn = 1
), upserted AS (
  SELECT m.* FROM member_status m
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.platform_id = m.platform_id AND w.sponsor_id = m.sponsor_id)
  UNION ALL
  SELECT * FROM winners
)"""

STATE_COLUMNS_SQL = ", ".join(STATE_COLUMNS)


def load_feed_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One roster file's records, with the declared feed schema, checked."""
    run = RunInputs(spark, tables_dir, batch_id)
    return run.feed.select(*FEED_COLUMNS)


LOAD_FEED_BATCH_SQL = f"WITH {RUN_CTES_SQL} SELECT * FROM feed"


def match_stored(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Each record of the file with whether its key has a stored row in the
    run's sponsor state, and that row's status."""
    run = RunInputs(spark, tables_dir, batch_id)
    return lookup_stored(run.feed, run.scoped).select(
        "batch_id", "record_no", "platform_id", "sponsor_id", MATCHED, STORED_STATUS
    )


MATCH_STORED_SQL = f"""WITH {RUN_CTES_SQL}
SELECT batch_id, record_no, platform_id, sponsor_id, matched, stored_status FROM resolved"""


def resolve_status(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Every record of the file with its resolved status."""
    run = RunInputs(spark, tables_dir, batch_id)
    return run.plan()[0]


RESOLVE_STATUS_SQL = f"""WITH {RUN_CTES_SQL}
SELECT * EXCLUDE (matched, stored_status) FROM resolved"""


def resolved_preview(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The first twenty resolved records by platform id, NULL ids first."""
    run = RunInputs(spark, tables_dir, batch_id)
    return preview(run.plan()[0], 20).select(
        "pos", "batch_id", "record_no", "platform_id", "sponsor_id", "is_terminated", "status"
    )


RESOLVED_PREVIEW_SQL = f"""WITH {RUN_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY platform_id ASC NULLS FIRST, record_no) AS INTEGER) AS pos,
       batch_id, record_no, platform_id, sponsor_id, is_terminated, status
FROM resolved ORDER BY platform_id ASC NULLS FIRST, record_no LIMIT 20"""


def detect_changes(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The file's distinct (key, status) pairs the stored state lacks."""
    run = RunInputs(spark, tables_dir, batch_id)
    return run.plan()[1]


DETECT_CHANGES_SQL = f"WITH {RUN_CTES_SQL} SELECT * FROM changes"


def changed_rows(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Every record of a changed key paired with each change of that key."""
    run = RunInputs(spark, tables_dir, batch_id)
    return run.plan()[2].select(*CHANGED_ROW_COLUMNS)


CHANGED_ROWS_SQL = f"""WITH {RUN_CTES_SQL}
SELECT batch_id, record_no, platform_id, sponsor_id, member_id, sub_client, transaction_date, status
FROM changed"""


def current_rows(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """The rows the run writes to the current-state table."""
    return RunInputs(spark, tables_dir, batch_id, run_ts).plan()[3]


CURRENT_ROWS_SQL = f"WITH {RUN_CTES_SQL} SELECT * FROM current_new"


def history_rows(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The rows the run appends to the history log."""
    return RunInputs(spark, tables_dir, batch_id).plan()[4]


HISTORY_ROWS_SQL = f"WITH {RUN_CTES_SQL} SELECT {STATE_COLUMNS_SQL} FROM changed"


def run_counts(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One row of per-stage counts for the run."""
    run = RunInputs(spark, tables_dir, batch_id)
    resolved, changes, changed, _, _ = run.plan()
    return stage_counts(run.feed, run.scoped, resolved, changes, changed, run.params.sponsor_id)


RUN_COUNTS_SQL = f"""WITH {RUN_CTES_SQL}
SELECT (SELECT count(*) FROM feed) AS feed_rows,
       (SELECT count(*) FROM scoped) AS state_rows,
       (SELECT count(*) FROM resolved WHERE status = 'claimed') AS resolved_claimed,
       (SELECT count(*) FROM resolved WHERE status = 'unclaimed') AS resolved_unclaimed,
       (SELECT count(*) FROM resolved WHERE status = 'terminated') AS resolved_terminated,
       (SELECT count(*) FROM resolved WHERE status IS NULL) AS resolved_null,
       (SELECT count(*) FROM feed WHERE platform_id IS NULL OR sponsor_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM feed WHERE sponsor_id IS NOT NULL
                                    AND sponsor_id <> (SELECT sponsor_id FROM run)) AS foreign_rows,
       (SELECT count(*) FROM changes) AS changes,
       (SELECT count(*) FROM changes WHERE status IS NULL) AS null_status_changes,
       (SELECT count(*) FROM changed) AS current_rows,
       (SELECT count(*) FROM changed) AS history_rows"""


def null_status_changes(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Changes of the run that would write a NULL status over a key, with
    the stored status they would erase (from the whole stored table)."""
    run = RunInputs(spark, tables_dir, batch_id)
    changes = run.plan()[1].where(
        F.col("status").isNull() & F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull()
    )
    stored = run.state.select(*KEY, F.col("status").alias("stored_status"), F.lit(True).alias("stored_exists"))
    return changes.join(stored, KEY, "left").select(
        *KEY, "stored_status", F.coalesce("stored_exists", F.lit(False)).alias("stored_exists")
    )


NULL_STATUS_CHANGES_SQL = f"""WITH {RUN_CTES_SQL}
SELECT c.platform_id, c.sponsor_id, m.status AS stored_status, m.platform_id IS NOT NULL AS stored_exists
FROM changes c LEFT JOIN member_status m ON c.platform_id = m.platform_id AND c.sponsor_id = m.sponsor_id
WHERE c.status IS NULL AND c.platform_id IS NOT NULL AND c.sponsor_id IS NOT NULL"""


def blanked_audit_values(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stored rows whose user audit values the run's upsert would blank."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    keys = run.plan()[3].select(*KEY).distinct()
    has_value = None
    for c in BLANKED_AUDIT_COLUMNS:
        cond = F.col(c).isNotNull() & (F.col(c) != "")
        has_value = cond if has_value is None else has_value | cond
    stored = run.state.where(has_value).select(*KEY, "cw_user_id", "solr_query")
    return keys.join(stored, KEY, "inner")


BLANKED_AUDIT_VALUES_SQL = f"""WITH {RUN_CTES_SQL}
SELECT m.platform_id, m.sponsor_id, m.cw_user_id, m.solr_query
FROM (SELECT DISTINCT platform_id, sponsor_id FROM current_new) k
JOIN member_status m ON k.platform_id = m.platform_id AND k.sponsor_id = m.sponsor_id
WHERE coalesce(m.cw_user_id, '') <> '' OR coalesce(m.cw_user_identity_id, '') <> ''
   OR coalesce(m.cw_user_uuid, '') <> '' OR coalesce(m.solr_query, '') <> ''"""


def snapshot_diff(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Keys added, removed or changed between the stored state and the state
    the run's upsert would leave."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    after = merge_current(run.state, run.plan()[3])
    return diff_snapshots(run.state, after)


SNAPSHOT_DIFF_SQL = f"""WITH {RUN_CTES_SQL}
SELECT coalesce(x.platform_id, y.platform_id) AS platform_id,
       coalesce(x.sponsor_id, y.sponsor_id) AS sponsor_id,
       CASE WHEN x.platform_id IS NULL THEN 'added' WHEN y.platform_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       x.status AS status_before, y.status AS status_after
FROM member_status x FULL OUTER JOIN upserted y
  ON x.platform_id = y.platform_id AND x.sponsor_id = y.sponsor_id
WHERE x.platform_id IS NULL OR y.platform_id IS NULL
   OR ({" OR ".join(f"x.{c} IS DISTINCT FROM y.{c}" for c in STATE_COLUMNS)})"""


def rerun_changes(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Changes the file still produces when applied again to the state its
    own first run left: empty for a clean file."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    after = merge_current(run.state, run.plan()[3])
    return run_changes(run.feed, sponsor_scope(after, run.params.sponsor_id))[1]


RERUN_CHANGES_SQL = f"""WITH {RUN_CTES_SQL}, rescoped AS (
  SELECT * FROM upserted WHERE sponsor_id = (SELECT sponsor_id FROM run)
), reresolved AS (
  SELECT f.platform_id, f.sponsor_id,
         CASE WHEN f.is_terminated IN ('true', 'TRUE') THEN 'terminated'
              WHEN f.is_terminated IS NULL THEN NULL
              WHEN s.platform_id IS NULL THEN 'unclaimed'
              WHEN s.status IN ('claimed', 'terminated', 'unclaimed') THEN s.status END AS status
  FROM feed f LEFT JOIN rescoped s ON f.platform_id = s.platform_id AND f.sponsor_id = s.sponsor_id
)
SELECT platform_id, sponsor_id, status FROM reresolved
EXCEPT
SELECT platform_id, sponsor_id, status FROM rescoped"""


def upsert_current(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the run's current rows into a copy of the current-state table
    and read the table back."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    store = run.state_store()
    store.upsert(run.plan()[3])
    return store.read()


UPSERT_CURRENT_SQL = f"WITH {RUN_CTES_SQL} SELECT * FROM upserted"


def append_history(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Append the run's history rows to a copy of the history log, tagged
    with the run, and read the log back."""
    run = RunInputs(spark, tables_dir, batch_id)
    log = run.history_log()
    log.append_run(run.plan()[4], run.params.event_id, run.batch_id, run.params.run_ts())
    return log.read()


APPEND_HISTORY_SQL = f"""WITH {RUN_CTES_SQL}
SELECT * FROM status_history UNION ALL SELECT {STATE_COLUMNS_SQL} FROM changed"""


def append_rows(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the run's current rows to a new, empty table folder and read
    it back; nothing is written when there are no rows."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    target = scratch_path(spark, "appended")
    guarded_append(run.plan()[3], target)
    return read_back(spark, target)


APPEND_ROWS_SQL = CURRENT_ROWS_SQL


def reconcile_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole run on copies of both stored tables; returns the
    current-state table it leaves."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    store, log = run.stores()
    reconcile(run.feed, store, log, run.params)
    return store.read()


RECONCILE_BATCH_SQL = UPSERT_CURRENT_SQL


def reconcile_other_store(
    spark: SparkSession,
    tables_dir: str,
    batch_id: int | None = None,
    run_ts: dt.datetime | None = None,
    current: CatalogTable | None = None,
    history: CatalogTable | None = None,
) -> DataFrame:
    """The whole run on tables of a catalog, kept in another format than
    Parquet. Both are created here from the stored tables; the defaults are new
    ORC tables in the work folder. Returns the current-state table."""
    run = RunInputs(spark, tables_dir, batch_id, run_ts)
    current = current or _work_table(spark, "member_status")
    history = history or _work_table(spark, "status_history")
    store = StatusStore(spark, current).initialize(run.state)
    log = HistoryLog(spark, history).initialize(run.tables.status_history())
    reconcile(run.feed, store, log, run.params)
    return store.read()


def _work_table(spark: SparkSession, name: str, fmt: str = "orc") -> CatalogTable:
    path = scratch_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    return CatalogTable(spark, fmt, "default", table, {"path": path}, control_folder=f"{path}_control")


RECONCILE_OTHER_STORE_SQL = RECONCILE_BATCH_SQL
