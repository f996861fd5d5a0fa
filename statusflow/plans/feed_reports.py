"""Reports over the roster feed: data quality per record and per file,
arrival lag, what-if resolution of every file, and cheap sketches.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole tables. The ``*_SQL`` constants state what each returns, in
DuckDB SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import termination_flag
from ..operators.baselines import SCALE, with_baseline
from ..operators.changes import is_change
from ..operators.feed_checks import (
    conflicting_keys,
    disagreeing_keys,
    empty_key,
    few_files,
    is_foreign,
    null_key,
    odd_flag,
    with_file_sponsor,
)
from ..operators.resolve import MATCHED, STORED_STATUS, resolve_each_file, resolve_matched
from ..schema import KEY, TERMINATION_VALUES
from ..sources.tables import Tables

DAY_MICROS = 86_400 * 1_000_000
LATE_AFTER_DAYS = 30  # a record more than this many days older than its file is late


def near_miss_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster keys that a run takes for new enrolments although a stored
    member has the same key but for blanks at its ends or the case of A-Z.

    One row per pair of a feed key and a stored row like it, with the number
    of different records that carry the feed key. Keys with an empty part are
    like no other.
    """
    t = Tables(spark, tables_dir)

    def plain(name: str) -> Column:
        return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)

    state = t.member_status().where("platform_id is not null and sponsor_id is not null")
    new = (
        t.member_feed()
        .where("platform_id is not null and sponsor_id is not null")
        .select(*KEY, "batch_id", "record_no")
        .distinct()
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("records"))
        .join(state.select(*KEY), KEY, "left_anti")
        .withColumns({"plain_platform": plain("platform_id"), "plain_sponsor": plain("sponsor_id")})
        .where("plain_platform <> '' and plain_sponsor <> ''")
    )
    stored = state.select(
        plain("platform_id").alias("plain_platform"),
        plain("sponsor_id").alias("plain_sponsor"),
        F.col("platform_id").alias("stored_platform_id"),
        F.col("sponsor_id").alias("stored_sponsor_id"),
        F.col("status").alias("stored_status"),
    )
    return new.join(stored, ["plain_platform", "plain_sponsor"]).select(
        *KEY, "stored_platform_id", "stored_sponsor_id", "stored_status", "records"
    )


# Lower-casing by lower() would also change letters outside A-Z.
NEAR_MISS_ENROLMENTS_SQL = """
WITH new AS (
  SELECT platform_id, sponsor_id, count(DISTINCT (batch_id, record_no)) AS records
  FROM member_feed f
  WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM member_status m WHERE m.platform_id = f.platform_id AND m.sponsor_id = f.sponsor_id)
  GROUP BY 1, 2
)
SELECT n.platform_id, n.sponsor_id, m.platform_id AS stored_platform_id, m.sponsor_id AS stored_sponsor_id,
       m.status AS stored_status, n.records
FROM new n JOIN member_status m
  ON translate(trim(n.platform_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(m.platform_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
 AND translate(trim(n.sponsor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(m.sponsor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE trim(n.platform_id, ' ') <> '' AND trim(n.sponsor_id, ' ') <> ''"""


def foreign_sponsor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose sponsor differs from the sponsor their file was
    submitted for; a run would write them into another sponsor's state."""
    t = Tables(spark, tables_dir)
    rows = with_file_sponsor(t.member_feed(), t.feed_runs())
    return rows.where(is_foreign(F.col("sponsor_id"), F.col("file_sponsor_id"))).select(
        "batch_id", "record_no", "platform_id", "file_sponsor_id", F.col("sponsor_id").alias("record_sponsor_id")
    )


FOREIGN_SPONSOR_ROWS_SQL = """
SELECT f.batch_id, f.record_no, f.platform_id, r.sponsor_id AS file_sponsor_id, f.sponsor_id AS record_sponsor_id
FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id
WHERE f.sponsor_id IS NOT NULL AND f.sponsor_id <> r.sponsor_id"""


def conflicting_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated in one file with disagreeing records."""
    return conflicting_keys(Tables(spark, tables_dir).member_feed())


CONFLICTING_FEED_KEYS_SQL = """
SELECT batch_id, platform_id, sponsor_id, count(*) AS records,
       count(DISTINCT is_terminated) + max(CASE WHEN is_terminated IS NULL THEN 1 ELSE 0 END) AS flag_values,
       count(DISTINCT member_id) + max(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END) AS member_ids
FROM member_feed
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
GROUP BY batch_id, platform_id, sponsor_id
HAVING count(DISTINCT is_terminated) + max(CASE WHEN is_terminated IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT member_id) + max(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT sub_client) + max(CASE WHEN sub_client IS NULL THEN 1 ELSE 0 END) > 1"""


def termination_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flag text senders use, how often, and whether the job
    reads it as a termination."""
    feed = Tables(spark, tables_dir).member_feed()
    return feed.groupBy(F.col("is_terminated").alias("flag")).agg(F.count(F.lit(1)).alias("records")).select(
        "flag", "records", termination_flag(F.col("flag")).alias("terminates")
    )


TERMINATION_FLAG_VALUES_SQL = """
SELECT is_terminated AS flag, count(*) AS records, is_terminated IN ('true', 'TRUE') AS terminates
FROM member_feed GROUP BY is_terminated"""


def termination_flag_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the job's strict reading of its flag."""
    feed = Tables(spark, tables_dir).member_feed()
    return feed.select("batch_id", "record_no", "is_terminated", termination_flag(F.col("is_terminated")).alias("terminated"))


TERMINATION_FLAG_SQL = """
SELECT batch_id, record_no, is_terminated, is_terminated IN ('true', 'TRUE') AS terminated FROM member_feed"""


def feed_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per roster file, files without records included, counting
    the defects that change what a run writes.

    Records are summed per (file, record sponsor) before anything is joined,
    so even a file holding a large share of all records reaches the join
    with ``feed_runs`` as a handful of rows; the file's sponsor then decides
    which of those rows are foreign. Repeats come from distinct record
    numbers (copies share ``(batch_id, record_no)``) and conflicting keys
    from :func:`disagreeing_keys`, each aggregated per file.
    """
    t = Tables(spark, tables_dir)
    runs = t.feed_runs()
    feed = t.member_feed()

    def n(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    per_sponsor = feed.groupBy("batch_id", "sponsor_id").agg(
        F.count(F.lit(1)).alias("records"),
        n(null_key()).alias("null_key"),
        n(empty_key()).alias("empty_key"),
        n(F.col("is_terminated").isNull()).alias("null_flags"),
        n(odd_flag(F.col("is_terminated"))).alias("odd_flags"),
    )
    file_sponsor = runs.select("batch_id", F.col("sponsor_id").alias("file_sponsor_id"))
    per_file = (
        per_sponsor.join(file_sponsor, "batch_id", "inner")
        .groupBy("batch_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("null_key").alias("null_key"),
            F.sum("empty_key").alias("empty_key"),
            F.sum(F.when(is_foreign(F.col("sponsor_id"), F.col("file_sponsor_id")), F.col("records"))).alias("foreign"),
            F.sum("null_flags").alias("null_flags"),
            F.sum("odd_flags").alias("odd_flags"),
        )
    )
    distinct_records = feed.groupBy("batch_id").agg(F.count_distinct("record_no").alias("distinct_records"))
    conflicts = disagreeing_keys(feed).groupBy("batch_id").agg(F.count(F.lit(1)).alias("conflicting_keys"))
    counts = ["records", "repeated", "null_key", "empty_key", "foreign", "conflicting_keys", "null_flags", "odd_flags"]
    return (
        runs.select("batch_id", "sponsor_id")
        .join(per_file, "batch_id", "left")
        .join(distinct_records, "batch_id", "left")
        .join(conflicts, "batch_id", "left")
        .withColumn("repeated", F.col("records") - F.col("distinct_records"))
        .select("batch_id", "sponsor_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


FEED_BATCH_QUALITY_SQL = f"""
WITH rows AS (
  SELECT f.*, r.sponsor_id AS file_sponsor_id FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id
), distinct_rows AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM member_feed) GROUP BY batch_id
), per_file AS (
  SELECT batch_id, count(*) AS records,
         count(*) FILTER (WHERE platform_id IS NULL OR sponsor_id IS NULL) AS null_key,
         count(*) FILTER (WHERE platform_id = '' OR sponsor_id = '') AS empty_key,
         count(*) FILTER (WHERE sponsor_id IS NOT NULL AND sponsor_id <> file_sponsor_id) AS foreign_,
         count(*) FILTER (WHERE is_terminated IS NULL) AS null_flags,
         count(*) FILTER (WHERE is_terminated IS NOT NULL
                          AND is_terminated NOT IN ('true', 'TRUE', 'false', 'FALSE')) AS odd_flags
  FROM rows GROUP BY batch_id
), conflicts AS (
  SELECT batch_id, count(*) AS conflicting_keys FROM ({CONFLICTING_FEED_KEYS_SQL}) GROUP BY batch_id
)
SELECT r.batch_id, r.sponsor_id, coalesce(p.records, 0) AS records,
       coalesce(p.records - d.n, 0) AS repeated, coalesce(p.null_key, 0) AS null_key,
       coalesce(p.empty_key, 0) AS empty_key, coalesce(p.foreign_, 0) AS "foreign",
       coalesce(c.conflicting_keys, 0) AS conflicting_keys, coalesce(p.null_flags, 0) AS null_flags,
       coalesce(p.odd_flags, 0) AS odd_flags
FROM feed_runs r LEFT JOIN per_file p ON r.batch_id = p.batch_id
LEFT JOIN distinct_rows d ON r.batch_id = d.batch_id
LEFT JOIN conflicts c ON r.batch_id = c.batch_id"""


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process events submitted on more than one roster file: re-sent files."""
    runs = Tables(spark, tables_dir).feed_runs()
    first = F.min(F.struct("received_at", "batch_id"))
    last = F.max(F.struct(F.col("received_at"), (-F.col("batch_id")).alias("neg_batch")))
    grouped = runs.groupBy("process_event_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("sponsor_id").alias("sponsors"),
        first.alias("first"),
        last.alias("last"),
    )
    return grouped.where(F.col("files") > 1).select(
        "process_event_id",
        "files",
        "sponsors",
        F.col("first.batch_id").alias("first_batch_id"),
        (-F.col("last.neg_batch")).alias("last_batch_id"),
        F.col("first.received_at").alias("first_received"),
        F.col("last.received_at").alias("last_received"),
    )


REPEATED_DELIVERIES_SQL = """
SELECT process_event_id, count(*) AS files, count(DISTINCT sponsor_id) AS sponsors,
       arg_min(batch_id, (received_at, batch_id)) AS first_batch_id,
       arg_max(batch_id, (received_at, -batch_id)) AS last_batch_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_runs GROUP BY process_event_id HAVING count(*) > 1"""


def _lag_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("transaction_date")


def batch_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster file: dated records, late ones (more than 30 days older
    than the file), future-dated ones and the largest lag in whole days."""
    t = Tables(spark, tables_dir)
    runs = t.feed_runs()
    rows = with_file_sponsor(t.member_feed(), runs, ["received_at"]).where(F.col("transaction_date").isNotNull())
    lag = _lag_micros()
    per_file = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("dated"),
        F.sum(F.when(lag > LATE_AFTER_DAYS * DAY_MICROS, 1).otherwise(0)).alias("late"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).alias("future"),
        F.max(lag).alias("max_lag"),
    )
    return runs.select("batch_id").join(per_file, "batch_id", "left").select(
        "batch_id",
        F.coalesce("dated", F.lit(0)).cast("bigint").alias("dated"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
        F.coalesce("future", F.lit(0)).cast("bigint").alias("future"),
        F.floor(F.col("max_lag") / F.lit(DAY_MICROS)).cast("bigint").alias("max_lag_days"),
    )


BATCH_ARRIVAL_LAG_SQL = f"""
WITH lags AS (
  SELECT f.batch_id, epoch_us(r.received_at) - epoch_us(f.transaction_date) AS lag
  FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id
  WHERE f.transaction_date IS NOT NULL
)
SELECT r.batch_id, count(l.lag) AS dated,
       count(*) FILTER (WHERE l.lag > {LATE_AFTER_DAYS} * {DAY_MICROS}) AS late,
       count(*) FILTER (WHERE l.lag < 0) AS future,
       CAST(floor(max(l.lag) / {DAY_MICROS}) AS BIGINT) AS max_lag_days
FROM feed_runs r LEFT JOIN lags l ON r.batch_id = l.batch_id GROUP BY r.batch_id"""


def inactive_sponsor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster files submitted for a sponsor the registry does not know, or
    no longer lists as active."""
    t = Tables(spark, tables_dir)
    sponsors = t.sponsors().select("sponsor_id", "active", F.lit(True).alias("listed"))
    joined = t.feed_runs().join(sponsors, "sponsor_id", "left")
    reason = F.when(F.col("listed").isNull(), "unknown").when(~F.col("active"), "inactive")
    return joined.select("batch_id", "sponsor_id", "received_at", reason.alias("reason")).where(F.col("reason").isNotNull())


INACTIVE_SPONSOR_FILES_SQL = """
SELECT r.batch_id, r.sponsor_id, r.received_at,
       CASE WHEN s.sponsor_id IS NULL THEN 'unknown' ELSE 'inactive' END AS reason
FROM feed_runs r LEFT JOIN sponsors s ON r.sponsor_id = s.sponsor_id
WHERE s.sponsor_id IS NULL OR NOT s.active"""


def new_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record sponsor: keys in roster files with no stored row yet, and
    when the first file containing one arrived."""
    t = Tables(spark, tables_dir)
    rows = with_file_sponsor(t.member_feed(), t.feed_runs(), ["received_at"]).where(
        F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull()
    )
    first_per_key = rows.groupBy(*KEY).agg(F.min("received_at").alias("first_seen"))
    new_keys = first_per_key.join(t.member_status().select(*KEY), KEY, "left_anti")
    return new_keys.groupBy("sponsor_id").agg(
        F.count(F.lit(1)).alias("new_keys"), F.min("first_seen").alias("first_seen")
    )


NEW_ENROLMENTS_SQL = """
WITH keys AS (
  SELECT f.platform_id, f.sponsor_id, min(r.received_at) AS first_seen
  FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id
  WHERE f.platform_id IS NOT NULL AND f.sponsor_id IS NOT NULL
  GROUP BY f.platform_id, f.sponsor_id
)
SELECT k.sponsor_id, count(*) AS new_keys, min(k.first_seen) AS first_seen
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM member_status m WHERE m.platform_id = k.platform_id AND m.sponsor_id = k.sponsor_id)
GROUP BY k.sponsor_id"""


def _feed_with_stored(t: Tables, stored_cols: dict[str, str]) -> DataFrame:
    stored = t.member_status().select(*KEY, *[F.col(c).alias(a) for c, a in stored_cols.items()])
    return t.member_feed().join(stored, KEY, "inner")


def stale_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than the stored row they would be compared with."""
    rows = _feed_with_stored(Tables(spark, tables_dir), {"transaction_date": "stored_date"})
    return rows.where(F.col("stored_date") > F.col("transaction_date")).select(
        "batch_id", "record_no", *KEY, F.col("transaction_date").alias("feed_date"), "stored_date"
    )


STALE_FEED_ROWS_SQL = """
SELECT f.batch_id, f.record_no, f.platform_id, f.sponsor_id, f.transaction_date AS feed_date,
       m.transaction_date AS stored_date
FROM member_feed f JOIN member_status m ON f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id
WHERE m.transaction_date > f.transaction_date"""


def reinstatement_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records saying a terminated member is active again; termination is
    sticky, so the job ignores them."""
    rows = _feed_with_stored(Tables(spark, tables_dir), {"status": "stored_status"})
    flag = F.col("is_terminated")
    return rows.where(
        flag.isNotNull() & ~flag.isin(*TERMINATION_VALUES) & (F.col("stored_status") == "terminated")
    ).select("batch_id", "record_no", *KEY, "is_terminated")


REINSTATEMENT_BLOCKED_SQL = """
SELECT f.batch_id, f.record_no, f.platform_id, f.sponsor_id, f.is_terminated
FROM member_feed f JOIN member_status m ON f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id
WHERE f.is_terminated IS NOT NULL AND f.is_terminated NOT IN ('true', 'TRUE') AND m.status = 'terminated'"""


def ignored_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that change a member's id or group code but resolve to the
    stored status; only status is compared, so the job never writes them."""
    t = Tables(spark, tables_dir)
    stored = t.member_status().select(
        *KEY,
        F.col("status").alias(STORED_STATUS),
        F.col("member_id").alias("stored_member_id"),
        F.col("sub_client").alias("stored_sub_client"),
    )
    rows = t.member_feed().join(stored, KEY, "inner").withColumn(MATCHED, F.lit(True))
    resolved = resolve_matched(rows)
    same_status = F.col("status").eqNullSafe(F.col(STORED_STATUS))
    differs = ~F.col("member_id").eqNullSafe(F.col("stored_member_id")) | ~F.col("sub_client").eqNullSafe(
        F.col("stored_sub_client")
    )
    return resolved.where(same_status & differs).select(
        "batch_id", "record_no", *KEY,
        F.col("member_id").alias("feed_member_id"), "stored_member_id",
        F.col("sub_client").alias("feed_sub_client"), "stored_sub_client",
    )


STATUS_CASE_SQL = """CASE WHEN f.is_terminated IN ('true', 'TRUE') THEN 'terminated'
              WHEN f.is_terminated IS NULL THEN NULL
              WHEN NOT matched THEN 'unclaimed'
              WHEN stored_status IN ('claimed', 'terminated', 'unclaimed') THEN stored_status END"""

IGNORED_ATTRIBUTE_CHANGES_SQL = f"""
WITH j AS (
  SELECT f.*, TRUE AS matched, m.status AS stored_status, m.member_id AS stored_member_id,
         m.sub_client AS stored_sub_client
  FROM member_feed f JOIN member_status m ON f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id
), r AS (SELECT j.*, {STATUS_CASE_SQL.replace('f.', 'j.')} AS status FROM j)
SELECT batch_id, record_no, platform_id, sponsor_id, member_id AS feed_member_id, stored_member_id,
       sub_client AS feed_sub_client, stored_sub_client
FROM r
WHERE status IS NOT DISTINCT FROM stored_status
  AND (member_id IS DISTINCT FROM stored_member_id OR sub_client IS DISTINCT FROM stored_sub_client)"""


def members_absent_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members no roster file mentions; the job leaves them as they
    are rather than terminating them."""
    t = Tables(spark, tables_dir)
    feed_keys = (
        t.member_feed().select(*KEY).where(F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull()).distinct()
    )
    return t.member_status().select(*KEY, "status").join(feed_keys, KEY, "left_anti")


MEMBERS_ABSENT_FROM_FEED_SQL = """
SELECT m.platform_id, m.sponsor_id, m.status FROM member_status m
WHERE NOT EXISTS (SELECT 1 FROM member_feed f WHERE f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id)"""


def _resolved_all(t: Tables) -> DataFrame:
    rows = with_file_sponsor(t.member_feed(), t.feed_runs())
    return resolve_each_file(rows, t.member_status())


def resolve_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every file resolved against its own file sponsor's
    stored state as given: a what-if before any run is applied."""
    resolved = _resolved_all(Tables(spark, tables_dir))
    return resolved.select("batch_id", "record_no", *KEY, "is_terminated", STORED_STATUS, "status")


RESOLVE_ALL_SQL_CTES = f"""
j AS (
  SELECT f.*, m.platform_id IS NOT NULL AS matched, m.status AS stored_status
  FROM member_feed f JOIN feed_runs r ON f.batch_id = r.batch_id
  LEFT JOIN member_status m ON f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id
                           AND m.sponsor_id = r.sponsor_id
), resolved AS (SELECT j.*, {STATUS_CASE_SQL.replace('f.', 'j.')} AS status FROM j)"""

RESOLVE_ALL_BATCHES_SQL = f"""WITH {RESOLVE_ALL_SQL_CTES}
SELECT batch_id, record_no, platform_id, sponsor_id, is_terminated, stored_status, status FROM resolved"""


TASK_RECORDS = 250_000  # roster records that one task counts


def run_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster file, what a run would write if applied alone to the
    stored state: changes by new status, new keys and current rows.

    Records of one file and key whose flags fall in the same class
    (termination, NULL, anything else) resolve alike, so the feed is first
    counted per (file, key, flag class). It is dealt out by key, once for all
    that follows, in parts of a fixed size: a task's memory stays the same
    however large the feed is.
    A key's change count m and record count n give its n x m current rows.
    """
    t = Tables(spark, tables_dir)
    flag = F.col("is_terminated")
    flag_class = F.when(termination_flag(flag), F.lit("true")).when(flag.isNotNull(), F.lit("false"))
    feed = t.member_feed().select("batch_id", *KEY, flag_class.alias("is_terminated"))
    feed = feed.repartition(-(-feed.count() // TASK_RECORDS) or 1, *KEY)
    classes = feed.groupBy("batch_id", *KEY, "is_terminated").agg(F.count(F.lit(1)).alias("n"))
    resolved = resolve_each_file(with_file_sponsor(classes, few_files(t.feed_runs())), t.member_status())
    per_status = resolved.groupBy("batch_id", *KEY, "status").agg(
        F.sum("n").alias("n"),
        F.max(is_change(F.col(MATCHED), F.col("status"), F.col(STORED_STATUS)).cast("int")).alias("change"),
        F.max(F.col(MATCHED).cast("int")).alias("matched"),
    )
    keyed = F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull()
    per_key = per_status.groupBy("batch_id", *KEY).agg(
        F.sum("n").alias("n"),
        F.sum("change").alias("m"),
        F.sum(F.when(F.col("change") == 1, 1 - F.col("matched")).otherwise(0)).alias("unmatched_changes"),
        F.sum(F.when((F.col("change") == 1) & (F.col("status") == "terminated"), 1).otherwise(0)).alias("t"),
        F.sum(F.when((F.col("change") == 1) & (F.col("status") == "unclaimed"), 1).otherwise(0)).alias("u"),
        F.sum(F.when((F.col("change") == 1) & F.col("status").isNull(), 1).otherwise(0)).alias("z"),
    )
    per_file = per_key.groupBy("batch_id").agg(
        F.sum("m").alias("changes"),
        F.sum("t").alias("to_terminated"),
        F.sum("u").alias("to_unclaimed"),
        F.sum("z").alias("to_null"),
        F.sum(F.when(keyed, F.col("unmatched_changes")).otherwise(0)).alias("new_keys"),
        F.sum(F.when(keyed, F.col("n") * F.col("m")).otherwise(0)).alias("current_rows"),
    )
    counts = ["changes", "to_terminated", "to_unclaimed", "to_null", "new_keys", "current_rows"]
    return t.feed_runs().select("batch_id", "sponsor_id").join(per_file, "batch_id", "left").select(
        "batch_id", "sponsor_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


RUN_CHANGE_SUMMARY_SQL = f"""WITH {RESOLVE_ALL_SQL_CTES}, scoped AS (
  SELECT r.batch_id, m.platform_id, m.sponsor_id, m.status
  FROM feed_runs r JOIN member_status m ON m.sponsor_id = r.sponsor_id
  WHERE r.batch_id IN (SELECT batch_id FROM member_feed)
), changes AS (
  SELECT batch_id, platform_id, sponsor_id, status FROM resolved
  EXCEPT
  SELECT batch_id, platform_id, sponsor_id, status FROM scoped
), flagged AS (
  SELECT c.*, NOT EXISTS (SELECT 1 FROM scoped s WHERE s.batch_id = c.batch_id
                          AND s.platform_id = c.platform_id AND s.sponsor_id = c.sponsor_id) AS new_key
  FROM changes c
), rowsn AS (
  SELECT c.batch_id, count(*) AS current_rows
  FROM resolved r JOIN changes c ON r.batch_id = c.batch_id AND r.platform_id = c.platform_id
                                 AND r.sponsor_id = c.sponsor_id
  GROUP BY c.batch_id
), per_file AS (
  SELECT batch_id, count(*) AS changes,
         count(*) FILTER (WHERE status = 'terminated') AS to_terminated,
         count(*) FILTER (WHERE status = 'unclaimed') AS to_unclaimed,
         count(*) FILTER (WHERE status IS NULL) AS to_null,
         count(*) FILTER (WHERE new_key AND platform_id IS NOT NULL AND sponsor_id IS NOT NULL) AS new_keys
  FROM flagged GROUP BY batch_id
)
SELECT r.batch_id, r.sponsor_id, coalesce(p.changes, 0) AS changes,
       coalesce(p.to_terminated, 0) AS to_terminated, coalesce(p.to_unclaimed, 0) AS to_unclaimed,
       coalesce(p.to_null, 0) AS to_null, coalesce(p.new_keys, 0) AS new_keys,
       coalesce(n.current_rows, 0) AS current_rows
FROM feed_runs r LEFT JOIN per_file p ON r.batch_id = p.batch_id LEFT JOIN rowsn n ON r.batch_id = n.batch_id"""


def approx_members_per_sponsor(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per record sponsor, with a HyperLogLog++
    sketch per sponsor (relative standard deviation ``rsd``): each task
    keeps a fixed-size sketch per sponsor and only sketches are shuffled."""
    feed = Tables(spark, tables_dir).member_feed().where(F.col("sponsor_id").isNotNull())
    return feed.groupBy("sponsor_id").agg(F.approx_count_distinct("platform_id", rsd).cast("double").alias("people"))


def approx_feed_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile arrival lag in hours per
    file sponsor, from a mergeable quantile sketch per sponsor."""
    t = Tables(spark, tables_dir)
    rows = with_file_sponsor(t.member_feed(), t.feed_runs(), ["received_at"]).where(
        F.col("transaction_date").isNotNull()
    )
    hours = (_lag_micros() / F.lit(3_600_000_000.0)).alias("lag_hours")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("file_sponsor_id").alias("sponsor_id")).agg(q.alias("q")).select(
        "sponsor_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


EARLIER_FILES = 5  # a sponsor's files before one of them can be judged
SPREADS = 5  # how many times the usual spread a file may be off


def suspicious_roster_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster files whose share of terminations is far from that of the
    sponsor's earlier files. To be looked at before they are applied: no later
    file undoes a wrong termination.

    The share is counted per 1,000 records, rounded down. ``usual_share`` is the
    median share of the sponsor's earlier files and ``spread`` their median
    distance from it. Neither is moved much by a few faulty files, so those count
    like all others. Files without records are passed over.
    """
    t = Tables(spark, tables_dir)
    gone = F.count_if(F.coalesce(termination_flag(F.col("is_terminated")), F.lit(False)))
    records = F.count(F.lit(1))
    files = t.member_feed().groupBy("batch_id").agg(
        records.alias("records"), F.floor(gone * SCALE / records).cast("bigint").alias("share")
    )
    runs = t.feed_runs().select("batch_id", "sponsor_id", F.unix_micros("received_at").alias("received"))
    judged = with_baseline(runs.join(files, "batch_id"), "sponsor_id", "received", "batch_id", "share")
    off = (F.col("n_before") >= EARLIER_FILES) & (F.abs(F.col("share") - F.col("usual")) > SPREADS * F.col("spread"))
    return judged.where(off).select(
        "batch_id", "sponsor_id", "records", "share", F.col("usual").alias("usual_share"), "spread"
    )


SUSPICIOUS_ROSTER_FILES_SQL = f"""
WITH files AS (
  SELECT r.batch_id, r.sponsor_id, r.received_at, count(*) AS records,
         count(*) FILTER (WHERE f.is_terminated IN ('true', 'TRUE')) * 1000 // count(*) AS share
  FROM feed_runs r JOIN member_feed f ON f.batch_id = r.batch_id
  GROUP BY r.batch_id, r.sponsor_id, r.received_at
), earlier AS (
  SELECT a.batch_id, a.sponsor_id, a.records, a.share, list_sort(list(b.share)) AS shares
  FROM files a JOIN files b ON a.sponsor_id = b.sponsor_id AND (b.received_at, b.batch_id) < (a.received_at, a.batch_id)
  GROUP BY a.batch_id, a.sponsor_id, a.records, a.share
), usual AS (
  SELECT *, shares[(len(shares) + 1) // 2] AS usual_share FROM earlier WHERE len(shares) >= {EARLIER_FILES}
), judged AS (
  SELECT *, list_sort([abs(x - usual_share) for x in shares])[(len(shares) + 1) // 2] AS spread FROM usual
)
SELECT batch_id, sponsor_id, records, share, usual_share, spread
FROM judged WHERE abs(share - usual_share) > {SPREADS} * spread"""
