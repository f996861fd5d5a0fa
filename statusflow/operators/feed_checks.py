"""Record-level checks on roster feeds: which records carry another
sponsor's id, which keys conflict inside one file, which flags are odd."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import KEY

# Flag texts the status rules recognise as a definite answer.
PLAIN_FLAG_VALUES = ("true", "TRUE", "false", "FALSE")


#: Up to so many files their details (about 100 bytes each) go to every executor,
#: so that the feed isn't shuffled for them; those of more files are joined by shuffle.
BROADCAST_FILES = 2_000_000


def few_files(runs: DataFrame) -> DataFrame:
    """``runs``, one row per file, to be broadcast if there are not too many."""
    return F.broadcast(runs) if runs.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES else runs


def with_file_sponsor(feed: DataFrame, feed_runs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Attach each record's file sponsor (and any other ``feed_runs``
    columns) by ``batch_id``. ``feed_runs`` has one row per file, so it is
    far smaller than the feed; adaptive execution broadcasts it when its
    measured size allows and shuffles otherwise."""
    runs = feed_runs.select("batch_id", F.col("sponsor_id").alias("file_sponsor_id"), *(extra or []))
    return feed.join(runs, "batch_id", "inner")


def is_foreign(record_sponsor: Column, file_sponsor: Column) -> Column:
    """A record whose non-NULL sponsor differs, as exact text, from its
    file's sponsor."""
    return record_sponsor.isNotNull() & (record_sponsor != file_sponsor)


def null_key(df_platform: Column | None = None, df_sponsor: Column | None = None) -> Column:
    p = F.col("platform_id") if df_platform is None else df_platform
    s = F.col("sponsor_id") if df_sponsor is None else df_sponsor
    return p.isNull() | s.isNull()


def empty_key() -> Column:
    return (F.col("platform_id") == "") | (F.col("sponsor_id") == "")


def odd_flag(flag: Column) -> Column:
    """A non-NULL flag other than exactly 'true', 'TRUE', 'false' or 'FALSE'."""
    return flag.isNotNull() & ~flag.isin(*PLAIN_FLAG_VALUES)


def differs(col: str) -> Column:
    """Whether a group holds more than one value of a column, NULL counting as
    one. Takes only its least and greatest value and a count."""
    some_null = F.count(col) < F.count(F.lit(1))
    return (F.count(col) > 0) & (some_null | (F.min(col) != F.max(col)))


def distinct_with_null(col: str) -> Column:
    """Number of distinct values, NULL counting as one value: wrapping the
    value in a struct keeps NULL rows in ``count(DISTINCT ...)``."""
    return F.count_distinct(F.struct(F.col(col)))


def disagreeing_keys(feed: DataFrame) -> DataFrame:
    """File and key of records that disagree in flag, member id or group code
    (NULL equal to NULL), found by sums that combine on the map side."""
    keyed = feed.where(F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull())
    disagree = differs("is_terminated") | differs("member_id") | differs("sub_client")
    return keyed.groupBy("batch_id", *KEY).agg(disagree.alias("disagree")).where("disagree").drop("disagree")


def conflicting_keys(feed: DataFrame) -> DataFrame:
    """Keys repeated inside one file whose records disagree, with the number of
    records, flags and member ids. Counting distinct values multiplies the rows
    it is given, so only records of keys that disagree get there."""
    key = ["batch_id", *KEY]
    return (
        feed.select(*key, "is_terminated", "member_id")
        .join(disagreeing_keys(feed), key, "left_semi")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("records"),
            distinct_with_null("is_terminated").alias("flag_values"),
            distinct_with_null("member_id").alias("member_ids"),
        )
    )
