"""Reports over the history log.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole log; the ``*_SQL`` constants state what each returns, in
DuckDB SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import periods
from ..schema import STATE_COLUMNS
from ..sources.tables import Tables, to_micros

# Default instant of an as-of query.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

_TIES_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in H.TIE_COLUMNS)


def dedupe_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history log with rows appended more than once kept once."""
    return H.dedupe(Tables(spark, tables_dir).status_history())


DEDUPE_STATUS_HISTORY_SQL = "SELECT DISTINCT * FROM status_history"


def member_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's logged status changes in time order, with the status
    before each change."""
    return H.timeline(Tables(spark, tables_dir).status_history())


TIMELINE_SQL_CTE = f"""
timeline AS (
  SELECT platform_id, sponsor_id,
         CAST(row_number() OVER w AS INTEGER) AS seq, transaction_date, status, event_id,
         lag(status) OVER w AS prev_status
  FROM (SELECT DISTINCT * FROM status_history WHERE transaction_date IS NOT NULL)
  WINDOW w AS (PARTITION BY platform_id, sponsor_id
               ORDER BY transaction_date, status ASC NULLS LAST, {_TIES_SQL})
)"""

MEMBER_STATUS_TIMELINE_SQL = f"WITH {TIMELINE_SQL_CTE} SELECT * FROM timeline"


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often members moved from one status to another, per sponsor."""
    return H.transitions(Tables(spark, tables_dir).status_history())


STATUS_TRANSITIONS_SQL = f"""WITH {TIMELINE_SQL_CTE}
SELECT sponsor_id, prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM timeline WHERE seq > 1 AND prev_status IS DISTINCT FROM status
GROUP BY sponsor_id, prev_status, status"""


def terminations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose logged status became terminated, per sponsor and month."""
    return H.terminations_by_month(Tables(spark, tables_dir).status_history())


TERMINATIONS_BY_MONTH_SQL = """
SELECT sponsor_id, CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT platform_id) AS members
FROM status_history WHERE status = 'terminated' AND transaction_date IS NOT NULL
GROUP BY 1, 2"""


def rebuild_current_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's latest logged row, for recovery or audit of the
    current-state table."""
    return H.latest_per_key(Tables(spark, tables_dir).status_history())


_LATEST_ORDER_SQL = f"transaction_date DESC NULLS LAST, status ASC NULLS LAST, {_TIES_SQL}"

REBUILD_CURRENT_FROM_HISTORY_SQL = f"""
SELECT {", ".join(STATE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM status_history) WHERE rn = 1"""


def status_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each member's logged status as it stood at ``instant``."""
    at = F.timestamp_micros(F.lit(to_micros(instant)))
    return H.status_as_of(Tables(spark, tables_dir).status_history(), at)


STATUS_AS_OF_SQL = f"""
SELECT platform_id, sponsor_id, status, event_id, transaction_date FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY {_LATEST_ORDER_SQL}) AS rn
  FROM status_history
  WHERE transaction_date IS NOT NULL AND transaction_date <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
) WHERE rn = 1"""


def current_vs_history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: stored current rows whose status differs (NULLs equal) from the
    latest logged status of the same key, and keys logged in history that
    have no current row. Each side is reduced to one row per key before the
    full outer join on the key."""
    t = Tables(spark, tables_dir)
    latest = H.latest_per_key(t.status_history()).select(
        "platform_id", "sponsor_id", F.col("status").alias("logged_status"), F.lit(True).alias("in_history")
    )
    current = t.member_status().select(
        "platform_id", "sponsor_id", F.col("status").alias("current_status"), F.lit(True).alias("in_current")
    )
    joined = current.join(latest, ["platform_id", "sponsor_id"], "full_outer")
    in_current = F.coalesce(F.col("in_current"), F.lit(False))
    in_history = F.coalesce(F.col("in_history"), F.lit(False))
    drift = (
        F.when(~in_current, F.lit("not_current"))
        .when(~in_history, F.lit(None))
        .when(~F.col("current_status").eqNullSafe(F.col("logged_status")), F.lit("status_differs"))
    )
    return joined.select("platform_id", "sponsor_id", "current_status", "logged_status", drift.alias("drift")).where(
        F.col("drift").isNotNull()
    )


CURRENT_VS_HISTORY_DRIFT_SQL = f"""
WITH latest AS (
  SELECT platform_id, sponsor_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY {_LATEST_ORDER_SQL}) AS rn
    FROM status_history) WHERE rn = 1
)
SELECT coalesce(m.platform_id, l.platform_id) AS platform_id, coalesce(m.sponsor_id, l.sponsor_id) AS sponsor_id,
       m.status AS current_status, l.status AS logged_status,
       CASE WHEN m.platform_id IS NULL THEN 'not_current' ELSE 'status_differs' END AS drift
FROM member_status m FULL OUTER JOIN latest l ON m.platform_id = l.platform_id AND m.sponsor_id = l.sponsor_id
WHERE m.platform_id IS NULL OR (l.platform_id IS NOT NULL AND m.status IS DISTINCT FROM l.status)"""


def status_at_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster record with the member's logged status at the record's own
    effective time, to judge late records by what held then."""
    t = Tables(spark, tables_dir)
    records = t.member_feed().select("batch_id", "record_no", "platform_id", "sponsor_id", "transaction_date")
    return periods.status_at(records, t.status_history())


# One status per key and instant: the first ascending, NULL last.
_POINTS_SQL = """
points AS (
  SELECT platform_id, sponsor_id, transaction_date AS ts, status FROM (
    SELECT *, row_number() OVER (PARTITION BY platform_id, sponsor_id, transaction_date ORDER BY status ASC NULLS LAST) AS rn
    FROM status_history WHERE transaction_date IS NOT NULL)
  WHERE rn = 1
)"""

STATUS_AT_RECORD_TIME_SQL = f"""
WITH {_POINTS_SQL}
SELECT f.batch_id, f.record_no, f.platform_id, f.sponsor_id, f.transaction_date,
       p.status AS logged_status, p.ts AS logged_at
FROM member_feed f ASOF LEFT JOIN points p
  ON f.platform_id = p.platform_id AND f.sponsor_id = p.sponsor_id AND f.transaction_date >= p.ts"""


def conflicting_status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a person was terminated at one sponsor while active at
    another, according to the history log."""
    return periods.conflicting_periods(Tables(spark, tables_dir).status_history())


CONFLICTING_STATUS_PERIODS_SQL = f"""
WITH {_POINTS_SQL}, standings AS (
  SELECT platform_id, sponsor_id, ts, CASE WHEN status = 'terminated' THEN 't'
         WHEN status IN ('claimed', 'unclaimed') THEN 'a' ELSE 'o' END AS standing FROM points
), starts AS (
  SELECT * FROM standings
  QUALIFY standing IS DISTINCT FROM lag(standing) OVER (PARTITION BY platform_id, sponsor_id ORDER BY ts)
), periods AS (
  SELECT *, lead(ts) OVER (PARTITION BY platform_id, sponsor_id ORDER BY ts) AS until FROM starts
)
SELECT t.platform_id, t.sponsor_id AS terminated_sponsor_id, a.sponsor_id AS active_sponsor_id,
       greatest(t.ts, a.ts) AS overlap_from, least(t.until, a.until) AS overlap_to
FROM periods t JOIN periods a ON t.platform_id = a.platform_id AND t.sponsor_id <> a.sponsor_id
WHERE t.standing = 't' AND a.standing = 'a'
  AND (t.until IS NULL OR a.ts < t.until) AND (a.until IS NULL OR t.ts < a.until)"""


def time_to_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long members stay enrolled before termination, per sponsor, with
    those still enrolled counted as not yet terminated."""
    return periods.enrolment_survival(Tables(spark, tables_dir).status_history())


TIME_TO_TERMINATION_SQL = """
WITH dated AS (SELECT * FROM status_history WHERE transaction_date IS NOT NULL),
starts AS (
  SELECT platform_id, sponsor_id, min(transaction_date) AS start FROM dated WHERE status = 'unclaimed' GROUP BY ALL
), members AS (
  SELECT s.sponsor_id, s.start,
         (SELECT min(transaction_date) FROM dated d WHERE d.platform_id = s.platform_id AND d.sponsor_id = s.sponsor_id
            AND d.status = 'terminated' AND d.transaction_date >= s.start) AS until
  FROM starts s
), days AS (
  SELECT sponsor_id, until IS NOT NULL AS ended,
         (epoch_us(coalesce(until, (SELECT max(transaction_date) FROM dated))) - epoch_us(start)) // 86400000000 AS day
  FROM members
), risks AS (
  SELECT sponsor_id, day, sum(count(*)) OVER (PARTITION BY sponsor_id ORDER BY day DESC)::BIGINT AS at_risk,
         count(*) FILTER (ended) AS terminated
  FROM days GROUP BY sponsor_id, day
)
SELECT r.sponsor_id, r.day, r.at_risk, r.terminated,
       (SELECT product(1 - o.terminated / o.at_risk) FROM risks o
        WHERE o.sponsor_id = r.sponsor_id AND o.day <= r.day AND o.terminated > 0) AS still_enrolled
FROM risks r WHERE r.terminated > 0"""
