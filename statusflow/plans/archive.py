"""Move members who left long ago out of the stored tables.

The job writes both tables anew, each split into what stays and what is archived,
and notes the result in a journal once everything stands. The given tables are
only read, so a job that stops loses nothing; asked again, it starts afresh in
folders of its own, or returns the noted result if there is one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import KEY, STATE_COLUMNS, STATE_SCHEMA, TERMINATED
from ..session import scratch_path
from ..sources.journal import Journal
from ..sources.stores import read_back
from ..sources.tables import Tables, to_micros

ARCHIVES = "archives"  # journal records of finished jobs
DEFAULT_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class SplitTables:
    """The stored tables after archiving, and the archive beside them."""

    spark: SparkSession
    folder: str

    def _part(self, table: str, archived: bool) -> DataFrame:
        path = f"{self.folder}/{table}/archived={str(archived).lower()}"
        return read_back(self.spark, path, STATE_SCHEMA)

    def current(self) -> DataFrame:
        return self._part("member_status", False)

    def history(self) -> DataFrame:
        return self._part("status_history", False)

    def archived_members(self) -> DataFrame:
        return self._part("member_status", True)

    def archived_history(self) -> DataFrame:
        return self._part("status_history", True)


def archivable(state: DataFrame, feed: DataFrame, feed_runs: DataFrame, before: Column) -> DataFrame:
    """``state`` with ``archived``: whether a member was terminated before an
    instant and is in no roster file received since.

    Later files then resolve and write the same with or without that row. Only
    rows of members terminated by then are moved to look them up in the files."""
    left = F.coalesce((F.col("status") == TERMINATED) & (F.col("transaction_date") < before), F.lit(False))
    recent = feed_runs.where(F.col("received_at") >= before).select("batch_id")
    seen = feed.join(recent, "batch_id", "left_semi").select(*KEY).distinct().withColumn("seen", F.lit(True))
    looked_up = state.where(left).join(seen, KEY, "left").select(*STATE_COLUMNS, F.col("seen").isNull().alias("archived"))
    return state.where(~left).select(*STATE_COLUMNS, F.lit(False).alias("archived")).unionByName(looked_up)


def archive_members(
    state: DataFrame, history: DataFrame, feed: DataFrame, feed_runs: DataFrame, before: dt.datetime, folder: str
) -> SplitTables:
    """Split both stored tables under ``folder`` by :func:`archivable`; a member's
    history follows its current-state row. Run again with the same instant and
    folder, a finished job only returns its result."""
    spark, micros = state.sparkSession, to_micros(before)
    journal = Journal(spark, f"{folder.rstrip('/')}/_journal")
    with journal.claim(wait_seconds=3600, stale_seconds=120):
        for record in journal.records(ARCHIVES).values():
            if record["before"] == micros:
                return SplitTables(spark, record["folder"])
        split = SplitTables(spark, f"{folder.rstrip('/')}/{uuid.uuid4().hex}")
        marked = archivable(state, feed, feed_runs, F.timestamp_micros(F.lit(micros)))
        marked.write.partitionBy("archived").parquet(f"{split.folder}/member_status")
        gone = split.archived_members().select(*KEY).distinct().withColumn("gone", F.lit(True))
        logged = history.join(gone, KEY, "left").select(*STATE_COLUMNS, F.col("gone").isNotNull().alias("archived"))
        logged.write.partitionBy("archived").parquet(f"{split.folder}/status_history")
        journal.open(ARCHIVES, {"before": micros, "folder": split.folder})
        return split


def archive_terminated_members(
    spark: SparkSession, tables_dir: str, before: dt.datetime = DEFAULT_BEFORE, folder: str | None = None
) -> DataFrame:
    """Archive members terminated before an instant whom no later roster file
    mentions, so that the stored tables stop growing. Returns the archived
    current-state rows, each with the number of history rows that went along."""
    t = Tables(spark, tables_dir)
    split = archive_members(
        t.member_status(), t.status_history(), t.member_feed(), t.feed_runs(), before, folder or scratch_path(spark, "archive")
    )
    logged = split.archived_history().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return split.archived_members().join(logged, KEY, "left").select(
        *STATE_COLUMNS, F.coalesce("n", F.lit(0)).cast("bigint").alias("logged_changes")
    )


ARCHIVE_TERMINATED_MEMBERS_SQL = """
SELECT m.*, (SELECT count(*) FROM status_history h
             WHERE h.platform_id = m.platform_id AND h.sponsor_id = m.sponsor_id) AS logged_changes
FROM member_status m
WHERE m.status = 'terminated' AND m.transaction_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM member_feed f JOIN feed_runs r ON r.batch_id = f.batch_id
                  WHERE f.platform_id = m.platform_id AND f.sponsor_id = m.sponsor_id
                    AND r.received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')"""
