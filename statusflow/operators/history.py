"""Operators over the history log: dedupe, per-key ordering and the latest
row per key. Orderings are expressed as struct sort keys, so "latest per
key" is a ``max``/``min`` aggregate that combines on the map side instead of
a window that gathers a whole key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import KEY, STATE_COLUMNS

# Tie-break columns after transaction_date and status, in table order.
TIE_COLUMNS = [c for c in STATE_COLUMNS if c not in ("transaction_date", "status")]


def dedupe(history: DataFrame) -> DataFrame:
    """Distinct history rows: all 12 columns equal, NULL equal to NULL, text
    exact. Partial aggregation drops copies before the shuffle."""
    return history.select(*STATE_COLUMNS).distinct()


def timeline_order() -> list[Column]:
    """Time order of a key's history: transaction_date, then status
    ascending with NULL last, then the remaining columns ascending with
    NULLs first."""
    return [
        F.col("transaction_date").asc(),
        F.col("status").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in TIE_COLUMNS],
    ]


def timeline_sort_key() -> Column:
    """A struct whose ascending order is the timeline order."""
    return F.struct(
        F.col("transaction_date").alias("ts"),
        F.col("status").isNull().alias("status_null"),
        F.col("status").alias("status_key"),
        *[F.col(c).alias(f"tie_{c}") for c in TIE_COLUMNS],
    )


def timeline(history: DataFrame, chunk: str | None = "month") -> DataFrame:
    """Each key's dated, distinct history rows numbered in time order, with
    the status of the row before each one.

    Rows are numbered within (key, ``chunk`` of transaction_date) windows;
    per-chunk row counts and last statuses, one row per chunk, are chained
    per key to give each chunk its starting number and the status before
    it. A key with a very long history is thus spread over many tasks.
    """
    dated = dedupe(history).where(F.col("transaction_date").isNotNull())
    chunk_col = F.date_trunc(chunk, F.col("transaction_date")) if chunk else F.timestamp_seconds(F.lit(0))
    rows = dated.withColumn("chunk", chunk_col)
    if chunk:
        rows = rows.repartition(*KEY, "chunk")
    local = Window.partitionBy(*KEY, "chunk").orderBy(*timeline_order())
    rows = rows.withColumns(
        {"local_seq": F.row_number().over(local), "local_prev": F.lag("status").over(local)}
    )
    chunks = rows.groupBy(*KEY, "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(timeline_sort_key().alias("k"), F.col("status").alias("last"))).alias("end"),
    )
    by_key = Window.partitionBy(*KEY).orderBy("chunk")
    chunks = chunks.select(
        *KEY,
        "chunk",
        F.coalesce(F.sum("n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("end.last").over(by_key).alias("prev_chunk_status"),
    )
    joined = rows.join(chunks, [*KEY, "chunk"], "inner")
    return joined.select(
        *KEY,
        (F.col("offset") + F.col("local_seq")).cast("int").alias("seq"),
        "transaction_date",
        "status",
        "event_id",
        F.when(F.col("local_seq") == 1, F.col("prev_chunk_status")).otherwise(F.col("local_prev")).alias("prev_status"),
    )


def transitions(history: DataFrame) -> DataFrame:
    """Counts of status moves per sponsor, from each key's timeline; steps
    between equal statuses (NULL equal to NULL) are not moves."""
    steps = timeline(history).where(F.col("seq") > 1).where(~F.col("prev_status").eqNullSafe(F.col("status")))
    return steps.groupBy(
        "sponsor_id", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def latest_sort_key() -> Column:
    """A struct whose minimum is a key's latest row: greatest
    transaction_date (NULL dates last), then status ascending with NULL
    last, then the remaining columns ascending with NULLs first."""
    ts = F.col("transaction_date")
    return F.struct(
        ts.isNull().alias("ts_null"),
        (-F.unix_micros(ts)).alias("neg_ts"),
        F.col("status").isNull().alias("status_null"),
        F.col("status").alias("status_key"),
        *[F.col(c).alias(f"tie_{c}") for c in TIE_COLUMNS],
    )


def latest_per_key(history: DataFrame) -> DataFrame:
    """Each key's latest history row, all 12 columns."""
    best = history.groupBy(*KEY).agg(F.min(F.struct(latest_sort_key().alias("k"), F.struct(*STATE_COLUMNS).alias("row"))).alias("b"))
    return best.select(*[F.col(f"b.row.{c}").alias(c) for c in STATE_COLUMNS])


def status_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """Each key's latest dated row at or before ``instant``; keys whose
    first dated row is later are absent."""
    dated = history.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= instant))
    return latest_per_key(dated).select(*KEY, "status", "event_id", "transaction_date")


def terminations_by_month(history: DataFrame) -> DataFrame:
    """Distinct members whose logged status became 'terminated', per sponsor
    and UTC calendar month."""
    rows = history.where((F.col("status") == "terminated") & F.col("transaction_date").isNotNull())
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp(F.col("transaction_date"), F.current_timezone())))
    return rows.groupBy("sponsor_id", month.alias("month")).agg(F.count_distinct("platform_id").alias("members"))
