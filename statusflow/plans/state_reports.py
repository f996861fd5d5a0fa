"""Reads and reports over the stored current-state table.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole table; the ``*_SQL`` constants state what each returns, in
DuckDB SQL over the tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..schema import KNOWN_STATUSES, TERMINATED
from ..session import snapshot
from ..sources.tables import Tables, filtered_scan as apply_predicate, latest_batch_id, run_parameters
from ..sources.tables import sponsor_scope as scope

# The test predicate of a filtered scan: keeps rows whose status is exactly
# the lower-case 'terminated'.
TERMINATED_PREDICATE = "status = 'terminated'"


def load_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current-state table with its declared 12-column schema."""
    return Tables(spark, tables_dir).member_status()


LOAD_STATUS_TABLE_SQL = "SELECT * FROM member_status"


def filtered_scan(spark: SparkSession, tables_dir: str, predicate: str | Column | None = TERMINATED_PREDICATE) -> DataFrame:
    """The current-state table under an optional row predicate, pushed down
    to the Parquet scan; ``None`` keeps every row."""
    return apply_predicate(Tables(spark, tables_dir).member_status(), predicate)


FILTERED_SCAN_SQL = f"SELECT * FROM member_status WHERE {TERMINATED_PREDICATE}"


def sponsor_scope(spark: SparkSession, tables_dir: str, sponsor_id: str | None = None) -> DataFrame:
    """One sponsor's stored rows: the state a run for that sponsor compares
    against. Defaults to the sponsor of the most recently received file."""
    t = Tables(spark, tables_dir)
    if sponsor_id is None:
        runs = t.feed_runs()
        sponsor_id = run_parameters(runs, latest_batch_id(runs)).sponsor_id
    return scope(t.member_status(), sponsor_id)


SPONSOR_SCOPE_SQL = """
SELECT * FROM member_status
WHERE sponsor_id = (SELECT sponsor_id FROM feed_runs ORDER BY received_at DESC, batch_id DESC LIMIT 1)"""


def sponsor_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members per sponsor and exact status, with the sponsor's name
    from the registry. Counted first, then named: the join sees one row per
    (sponsor, status)."""
    t = Tables(spark, tables_dir)
    counts = t.member_status().groupBy("sponsor_id", "status").agg(F.count(F.lit(1)).alias("members"))
    names = t.sponsors().select("sponsor_id", "sponsor_name")
    return counts.join(names, "sponsor_id", "left").select("sponsor_id", "sponsor_name", "status", "members")


SPONSOR_STATUS_COUNTS_SQL = """
SELECT m.sponsor_id, s.sponsor_name, m.status, count(*) AS members
FROM member_status m LEFT JOIN sponsors s ON m.sponsor_id = s.sponsor_id
GROUP BY m.sponsor_id, s.sponsor_name, m.status"""


def sub_client_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members per sponsor, exact group code and exact status."""
    state = Tables(spark, tables_dir).member_status()
    return state.groupBy("sponsor_id", "sub_client", "status").agg(F.count(F.lit(1)).alias("members"))


SUB_CLIENT_STATUS_COUNTS_SQL = """
SELECT sponsor_id, sub_client, status, count(*) AS members FROM member_status
GROUP BY sponsor_id, sub_client, status"""


def unknown_stored_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose status is missing or not exactly one of the three
    known values; a run turns each of them into NULL."""
    state = Tables(spark, tables_dir).member_status()
    unknown = F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES)
    return state.where(unknown).groupBy("sponsor_id", "status").agg(F.count(F.lit(1)).alias("rows"))


UNKNOWN_STORED_STATUSES_SQL = """
SELECT sponsor_id, status, count(*) AS "rows" FROM member_status
WHERE status IS NULL OR status NOT IN ('claimed', 'unclaimed', 'terminated')
GROUP BY sponsor_id, status"""


def multi_sponsor_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People enrolled through two or more sponsors, with how their
    statuses split across those enrolments."""
    state = Tables(spark, tables_dir).member_status()
    status = F.col("status")

    def n(cond) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    grouped = state.groupBy("platform_id").agg(
        F.count_distinct("sponsor_id").alias("sponsors"),
        n(status == TERMINATED).alias("terminated"),
        n(status.isin("claimed", "unclaimed")).alias("active"),
        n(status.isNull() | ~status.isin(*KNOWN_STATUSES)).alias("other"),
    )
    return grouped.where(F.col("sponsors") >= 2)


MULTI_SPONSOR_MEMBERS_SQL = """
SELECT platform_id, count(DISTINCT sponsor_id) AS sponsors,
       count(*) FILTER (WHERE status = 'terminated') AS terminated,
       count(*) FILTER (WHERE status IN ('claimed', 'unclaimed')) AS active,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('claimed', 'unclaimed', 'terminated')) AS other
FROM member_status GROUP BY platform_id HAVING count(DISTINCT sponsor_id) >= 2"""


def linked_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who seem to be registered more than once: platform ids that share
    a sponsor's member number in the roster files or the stored state, directly
    or through others, each with its group and the group's size.

    Each id is linked to the smallest one of its member number, never to all
    others, so a number that very many rows carry costs no more than its rows.
    """
    t = Tables(spark, tables_dir)
    parts = ["platform_id", "sponsor_id", "member_id"]
    rows = t.member_feed().select(*parts).unionByName(t.member_status().select(*parts))
    for part in parts:
        rows = rows.where(F.trim(part) != "")
    rows = snapshot(rows.distinct(), "memberships")
    first = rows.groupBy("sponsor_id", "member_id").agg(F.min("platform_id").alias("b"), F.max("platform_id").alias("last"))
    shared = first.where("b <> last").drop("last")
    groups = components(rows.join(shared, ["sponsor_id", "member_id"]).select(F.col("platform_id").alias("a"), "b"))
    groups = snapshot(groups, "groups")
    sizes = groups.groupBy("component").agg(F.count("node").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("platform_id"), F.col("component").alias("group_id"), "group_size")


LINKED_MEMBERSHIPS_SQL = """
WITH RECURSIVE numbers AS (
  SELECT DISTINCT platform_id, sponsor_id, member_id
  FROM (SELECT platform_id, sponsor_id, member_id FROM member_feed
        UNION ALL SELECT platform_id, sponsor_id, member_id FROM member_status)
  WHERE trim(platform_id, ' ') <> '' AND trim(sponsor_id, ' ') <> '' AND trim(member_id, ' ') <> ''
), links AS (
  SELECT DISTINCT x.platform_id AS a, y.platform_id AS b
  FROM numbers x JOIN numbers y ON x.sponsor_id = y.sponsor_id AND x.member_id = y.member_id AND x.platform_id <> y.platform_id
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), groups AS (
  SELECT a AS platform_id, least(a, min(b)) AS group_id FROM reached GROUP BY a
)
SELECT platform_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
