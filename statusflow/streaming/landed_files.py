"""Reconciliation of roster files in the order they were announced, once each
has landed whole.

Records stream into an inbox as they come, in any order and grouping. The landing
log says which files are complete. A complete file is applied unless an earlier
file of its sponsor is still missing: terminations are sticky, so a file applied
too early could not be put right later. Files of other sponsors go on meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.replay import Replay, open_replay
from ..schema import FEED_COLUMNS, FEED_SCHEMA
from ..session import scratch_path, snapshot
from ..sources.stores import read_back
from ..sources.tables import Tables, table_path
from .feed_stream import EPOCH, read_landed

INBOX_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField(EPOCH, T.LongType())])
RELEASED_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("batch_id", T.LongType())])


def landing_states(landings: DataFrame) -> DataFrame:
    """Every announced file with whether it has landed, and ``waits_for``: the
    first file of its sponsor that came earlier and is still missing, or NULL."""
    arrival = F.struct("received_at", "batch_id")
    gaps = landings.where(F.col("completed_at").isNull()).groupBy("sponsor_id").agg(F.min(arrival).alias("gap"))
    return landings.join(gaps, "sponsor_id", "left").select(
        "batch_id",
        "sponsor_id",
        "received_at",
        F.col("completed_at").isNotNull().alias("landed"),
        F.when(arrival > F.col("gap"), F.col("gap.batch_id")).alias("waits_for"),
    )


def held_back(landings: DataFrame) -> DataFrame:
    """The landed files that wait, each with the missing file it waits for."""
    return landing_states(landings).where(F.col("landed") & F.col("waits_for").isNotNull()).drop("landed")


class LandingQueue:
    """Files between their landing and their run.

    All of it lies in the replay's work folder: the inbox, a list of the files
    released in each step, and the replay's own progress. A queue opened again on
    the same folder goes on where the last one stopped.
    """

    def __init__(self, replay: Replay):
        self.replay = replay
        self.spark = replay.spark
        self.inbox = f"{replay.work}/inbox"
        self.released = f"{replay.work}/released"

    def collect(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Move what the stream holds now into the inbox. Each micro-batch has
        a partition of its own, which a repeated one replaces."""

        def keep(batch: DataFrame, epoch_id: int) -> None:
            rows = batch.select(*FEED_COLUMNS, F.lit(epoch_id).cast("bigint").alias(EPOCH))
            # A file's records side by side let later reads skip the others.
            rows = rows.sortWithinPartitions("batch_id")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(self.inbox)

        return stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def release(self, landings: DataFrame, feed_runs: DataFrame) -> list[str]:
        """Apply all files that have landed and wait for none, as one replay step
        in arrival order. Returns the steps applied, a stopped one first.

        ``landings`` must have been read before :meth:`collect` began, so that the
        inbox has every record of the files it calls complete."""
        released = read_back(self.spark, self.released, RELEASED_SCHEMA)
        steps = sorted(r.step for r in released.select("step").distinct().collect())
        applied = [step for step in steps if self._apply(step, feed_runs)]
        ready = landing_states(landings).where(F.col("landed") & F.col("waits_for").isNull())
        ready = ready.join(feed_runs, "batch_id", "left_semi").join(released, "batch_id", "left_anti").select("batch_id")
        ready = snapshot(ready.distinct(), "ready-files")
        if not ready.isEmpty():
            step = f"landed-{len(steps):012d}"
            ready.select(F.lit(step).alias("step"), "batch_id").coalesce(1).write.mode("append").parquet(self.released)
            self._apply(step, feed_runs)
            applied.append(step)
        return applied

    def _apply(self, step: str, feed_runs: DataFrame) -> bool:
        if self.replay.is_done(step):
            return False
        files = read_back(self.spark, self.released, RELEASED_SCHEMA).where(F.col("step") == step)
        records = read_back(self.spark, self.inbox, INBOX_SCHEMA).drop(EPOCH).join(files, "batch_id", "left_semi")
        self.replay.apply_step(step, self.replay.file_rows(records, feed_runs))
        return True


def reconcile_landed(
    stream: DataFrame,
    landings: Callable[[], DataFrame],
    feed_runs: Callable[[], DataFrame],
    replay: Replay,
    checkpoint: str,
) -> DataFrame:
    """Take in all records that have landed and apply the files that may go.
    Call it again, with the same folders, whenever more has landed.

    A file that was held back is applied after later files of other sponsors. It
    only meets their work where it holds records of those sponsors.

    Returns the files still held back.
    """
    known = snapshot(landings(), "landing-log")
    queue = LandingQueue(replay)
    queue.collect(stream, checkpoint).awaitTermination()
    queue.release(known, feed_runs())
    return held_back(known)


def reconcile_landed_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the roster records under ``tables_dir`` and apply every file that
    has landed and is not held back, on a continuation of the stored tables.
    Returns the current-state table. With ``work``, a later call goes on from
    there with what has landed since."""
    t = Tables(spark, tables_dir)
    work = work or scratch_path(spark, "landed-files")
    replay = open_replay(spark, tables_dir, work=work)
    # A stream takes a single file only by a pattern.
    stream = read_landed(spark, table_path(tables_dir, "member_feed") + "*")
    reconcile_landed(stream, t.feed_landings, t.feed_runs, replay, f"{work}/checkpoint")
    return replay.store.read()
