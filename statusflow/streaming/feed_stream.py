"""Structured Streaming forms of the job over a folder of landed roster
files.

* :func:`start_reconcile_stream` applies each micro-batch of landed files as
  one resumable replay step (files in arrival order within it), so the
  current-state table and history log stay up to date. Spark's checkpoint
  records which files each micro-batch held; the replay's own progress
  record makes a re-run micro-batch finish its writes instead of repeating
  them.
* :func:`start_status_counts` keeps running counts of resolved statuses per
  file sponsor.
* :func:`start_quarantine` diverts records the job cannot key or that carry
  another sponsor's id into a quarantine table and writes the rest to an
  accepted table, idempotently per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.feed_checks import is_foreign, with_file_sponsor
from ..operators.resolve import resolve_each_file
from ..plans.replay import Replay
from ..schema import FEED_SCHEMA, KEY
from ..session import snapshot
from ..sources.stores import append_rows, read_back

EPOCH = "epoch_id"


def read_landed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster records as a stream of landed Parquet files, with the declared
    feed schema (a streaming file source never infers one)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


class UnregisteredFileError(RuntimeError):
    """Records landed before their file was registered."""


def files_of(batch: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """The ``feed_runs`` rows of the files in a micro-batch, read from it once.
    A file that is not registered fails the micro-batch, which leaves it to be
    tried again; no record is lost."""
    ids = snapshot(batch.select("batch_id").distinct(), "batch-files")
    missing = ids.join(feed_runs, "batch_id", "left_anti").limit(5).collect()
    if missing:
        raise UnregisteredFileError(f"files not registered yet: {[r[0] for r in missing]}")
    return snapshot(feed_runs.join(ids, "batch_id", "left_semi"), "batch-runs")


class FileOrderError(RuntimeError):
    """A micro-batch holds a file that should have been applied earlier."""


ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def check_arrival_order(replay: Replay, step: str, files: DataFrame) -> None:
    """Refuse files that arrived before, or are the same as, the last file of
    an earlier micro-batch: the state they should have met is gone. The last
    file of this micro-batch is then recorded under its step."""
    spark = replay.spark
    path = f"{replay.work}/arrivals"
    arrival = F.struct("received_at", "batch_id")
    earlier = read_back(spark, path, ARRIVALS_SCHEMA).where(F.col("step") != step)
    last = earlier.agg(F.max(arrival).alias("last"))
    late = files.crossJoin(F.broadcast(last)).where(arrival <= F.col("last")).select("batch_id").limit(5).collect()
    if late:
        raise FileOrderError(f"files landed after later ones were applied, or in parts: {[r[0] for r in late]}")
    ends = files.agg(F.max(arrival).alias("last")).where("last is not null")
    append_rows(ends.select(F.lit(step).alias("step"), "last.received_at", "last.batch_id"), path)


def start_reconcile_stream(
    stream: DataFrame,
    feed_runs: Callable[[], DataFrame],
    replay: Replay,
    checkpoint: str,
    available_now: bool = True,
    fail_after_history_in_epoch: int | None = None,
) -> StreamingQuery:
    """Reconcile landed files as they arrive. Each micro-batch is a replay
    step named after its epoch id. ``fail_after_history_in_epoch`` stops the
    query right after that epoch's history append, to drill a restart.
    ``feed_runs`` is called for each micro-batch, so that files registered
    after the start are known. Files must land whole and in arrival order; how
    micro-batches group them then makes no difference, and a micro-batch that
    breaks the order fails before it writes (:class:`FileOrderError`)."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        step = f"epoch-{epoch_id:012d}"
        runs = files_of(batch, feed_runs())
        check_arrival_order(replay, step, runs)
        rows = replay.file_rows(batch, runs)
        replay.apply_step(step, rows, fail_after_history=(epoch_id == fail_after_history_in_epoch))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField(EPOCH, T.LongType()),
    ]
)


def start_status_counts(
    stream: DataFrame,
    feed_runs: Callable[[], DataFrame],
    state: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running counts of resolved statuses per file sponsor. Each record is
    resolved against its file sponsor's stored state; ``feed_runs`` and ``state``
    are called for each micro-batch, so files registered after the start count
    too. A micro-batch adds its counts to those of the one before and writes the
    sums to a partition of its own, which a repeated one replaces."""

    def count(batch: DataFrame, epoch_id: int) -> None:
        resolved = resolve_each_file(with_file_sponsor(batch, files_of(batch, feed_runs())), state())
        new = resolved.groupBy(F.col("file_sponsor_id").alias("sponsor_id"), "status").agg(F.count(F.lit(1)).alias("records"))
        both = new.unionByName(status_counts(batch.sparkSession, target, before=epoch_id))
        sums = both.groupBy("sponsor_id", "status").agg(F.sum("records").alias("records"))
        sums = snapshot(sums.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")), "status-counts")
        sums.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(target)

    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def status_counts(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The latest running counts, or those that micro-batch ``before`` found."""
    stored = read_back(spark, target, COUNTS_SCHEMA)
    if before is not None:
        stored = stored.where(F.col(EPOCH) < before)
    last = stored.agg(F.max(EPOCH)).first()[0]
    return stored.where(F.col(EPOCH) == F.lit(last)).drop(EPOCH)


def quarantine_reason(file_sponsor: F.Column) -> F.Column:
    """Why a record cannot go to a run: a NULL key part, an empty key part
    (blank-padded ids are not empty), or another sponsor's id; the first
    that applies."""
    p, s = F.col("platform_id"), F.col("sponsor_id")
    return (
        F.when(p.isNull() | s.isNull(), F.lit("null_key"))
        .when((p == "") | (s == ""), F.lit("empty_key"))
        .when(is_foreign(s, file_sponsor), F.lit("foreign_sponsor"))
    )


def start_quarantine(
    stream: DataFrame,
    feed_runs: Callable[[], DataFrame],
    quarantine: str,
    accepted: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Split landed records into quarantined and accepted tables. Each
    micro-batch overwrites its own ``epoch_id`` partition of both, so a
    re-run micro-batch replaces rather than repeats its rows. ``feed_runs``
    is called for each micro-batch."""

    def split(batch: DataFrame, epoch_id: int) -> None:
        rows = with_file_sponsor(batch, files_of(batch, feed_runs())).withColumn("reason", quarantine_reason(F.col("file_sponsor_id")))
        rows = rows.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).persist()
        try:
            bad = rows.where(F.col("reason").isNotNull()).select("batch_id", "record_no", *KEY, "reason", EPOCH)
            good = rows.where(F.col("reason").isNull()).select(*FEED_SCHEMA.fieldNames(), EPOCH)
            for df, path in ((bad, quarantine), (good, accepted)):
                (
                    df.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(EPOCH)
                    .parquet(path)
                )
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
