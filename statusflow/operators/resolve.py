"""Status resolution: look up each feed record's stored row and apply the
status rules (left join, then one projection)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.status import resolved_status
from ..schema import KEY, check_feed

MATCHED = "matched"
STORED_STATUS = "stored_status"


def match_stored(feed: DataFrame, scoped_state: DataFrame) -> DataFrame:
    """Every feed row, repeats kept, with ``matched`` (a stored row has the
    same key) and ``stored_status``. Keys compare as exact text with plain
    equality, so NULL keys match nothing.

    The stored side is pruned to key and status before the join. Neither
    side is hinted: adaptive execution broadcasts whichever side turns out
    small at run time and splits skewed keys otherwise.
    """
    stored = scoped_state.select(
        *KEY, F.col("status").alias(STORED_STATUS), F.lit(True).alias(MATCHED)
    )
    joined = feed.join(stored, KEY, "left")
    return joined.select(
        *feed.columns,
        F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED),
        F.col(STORED_STATUS),
    )


def resolve_matched(matched: DataFrame) -> DataFrame:
    """Add ``status`` to the output of :func:`match_stored`."""
    return matched.withColumn(
        "status", resolved_status(F.col("is_terminated"), F.col(MATCHED), F.col(STORED_STATUS))
    )


def resolve_status(feed: DataFrame, scoped_state: DataFrame) -> DataFrame:
    """All feed columns unchanged plus ``status``, one row per feed row."""
    check_feed(feed)
    return resolve_matched(match_stored(feed, scoped_state)).select(*feed.columns, "status")


def resolved_preview(resolved: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` resolved rows by platform id (NULL first, plain string
    order) then record number, numbered from 1. Planned as a top-k: each
    task keeps its best ``n`` rows and only those are merged."""
    order = [F.col("platform_id").asc_nulls_first(), F.col("record_no").asc_nulls_first()]
    top = resolved.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def resolve_each_file(feed_with_sponsor: DataFrame, state: DataFrame) -> DataFrame:
    """Resolve records of many files at once, each against the stored rows
    of its own file's sponsor, with no writes between files.

    A stored row can only be in a file's scope when the record's sponsor is
    the file's sponsor, so one left join of the whole feed with the whole
    state on the key, plus that test, gives every file's lookup in a single
    shuffle. ``feed_with_sponsor`` carries ``file_sponsor_id``.
    """
    stored = state.select(*KEY, F.col("status").alias("_state_status"), F.lit(True).alias("_state_row"))
    joined = feed_with_sponsor.join(stored, KEY, "left")
    in_scope = F.coalesce(F.col("_state_row"), F.lit(False)) & (F.col("sponsor_id") == F.col("file_sponsor_id"))
    matched = joined.withColumns(
        {
            MATCHED: in_scope,
            STORED_STATUS: F.when(in_scope, F.col("_state_status")),
        }
    ).drop("_state_status", "_state_row")
    return resolve_matched(matched)
