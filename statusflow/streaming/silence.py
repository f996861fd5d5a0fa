"""Watching the landing log for sponsors that have stopped sending files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..schema import FEED_LANDINGS_SCHEMA
from ..session import scratch_path, snapshot
from ..sources.stores import read_back
from ..sources.tables import Tables, table_path
from .feed_stream import EPOCH

EARLIER_FILES = 3  # arrivals needed before a sponsor's interval is known
PATIENCE = 3  # intervals without a file that make a sponsor silent

_TIME = T.TimestampType()
STATE_SCHEMA = T.StructType(
    [
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("first_at", _TIME),
        T.StructField("at", _TIME),
        T.StructField("number", T.LongType()),
        T.StructField("reported", T.BooleanType()),
        T.StructField(EPOCH, T.LongType()),
    ]
)
SILENCE_SCHEMA = T.StructType(
    [
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("silent_since", _TIME),
        T.StructField("due_at", _TIME),
        T.StructField(EPOCH, T.LongType()),
    ]
)


def judged(arrivals: DataFrame, state: DataFrame) -> DataFrame:
    """New arrivals after each sponsor's last one, which ``state`` holds, with
    ``due_at`` (NULL while too few files came before) and whether the sponsor was
    ``silent`` by then: its next file comes later, or that of any sponsor does."""
    last = state.select("sponsor_id", F.col("first_at").alias("known_first"), F.col("at").alias("known_at"), F.col("number").alias("known"))
    new = arrivals.select("sponsor_id", F.col("received_at").alias("at")).distinct().join(last, "sponsor_id", "left")
    new = new.where(F.col("known_at").isNull() | (F.col("at") > F.col("known_at")))
    by_time = Window.partitionBy("sponsor_id").orderBy("at")
    new = new.select(
        "sponsor_id",
        F.coalesce("known_first", F.first("at").over(by_time)).alias("first_at"),
        "at",
        (F.coalesce("known", F.lit(0)) + F.row_number().over(by_time)).alias("number"),
        F.lit(False).alias("reported"),
    )
    rows = new.unionByName(state.select(new.columns))
    now = F.broadcast(rows.agg(F.max("at").alias("now")))  # one row
    waited = F.unix_seconds("at") - F.unix_seconds("first_at")
    patience = F.floor(waited * PATIENCE / (F.col("number") - 1))
    due = F.when(F.col("number") > EARLIER_FILES, F.timestamp_seconds(F.unix_seconds("at") + patience))
    rows = rows.withColumns({"due_at": due, "next_at": F.lead("at").over(by_time)}).crossJoin(now)
    return rows.withColumn("silent", F.coalesce(F.coalesce("next_at", "now") > F.col("due_at"), F.lit(False)))


def start_silence_watch(
    stream: DataFrame, sponsors: Callable[[], DataFrame], folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Report each active sponsor once when ``PATIENCE`` times its average
    interval has passed without a new file, as soon as any later file shows it.

    ``stream`` is the landing log, in order of arrival. What is known of each
    sponsor, one row, and the reports lie in ``folder``; each micro-batch has a
    partition of its own there, which a repeated one replaces.
    """

    def watch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = read_back(spark, f"{folder}/state", STATE_SCHEMA).where(F.col(EPOCH) < epoch_id)
        newest = state.agg(F.max(EPOCH)).first()[0]
        rows = snapshot(judged(batch, state.where(F.col(EPOCH) == F.lit(newest)).drop(EPOCH)), "arrivals")
        active = sponsors().where("active").select("sponsor_id").distinct()
        silences = rows.where("silent and not reported").join(active, "sponsor_id", "left_semi")
        silences = silences.select("sponsor_id", F.col("at").alias("silent_since"), "due_at")
        latest = rows.where("next_at is null").select("sponsor_id", "first_at", "at", "number", (F.col("reported") | F.col("silent")).alias("reported"))
        for df, name in ((silences, "silences"), (latest, "state")):
            df = df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).coalesce(1)
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(f"{folder}/{name}")

    writer = stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silences(spark: SparkSession, folder: str) -> DataFrame:
    """All reports so far. One stays when the sponsor sends again."""
    return read_back(spark, f"{folder}/silences", SILENCE_SCHEMA).drop(EPOCH)


def silent_sponsors(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Watch the landing log under ``tables_dir`` up to its end and return the
    silences it shows. With ``work``, a later call goes on from there."""
    t = Tables(spark, tables_dir)
    work = work or scratch_path(spark, "silences")
    stream = spark.readStream.schema(FEED_LANDINGS_SCHEMA).parquet(table_path(tables_dir, "feed_landings") + "*")
    start_silence_watch(stream, t.sponsors, work, f"{work}/checkpoint").awaitTermination()
    return silences(spark, work)


SILENT_SPONSORS_SQL = """
WITH arrivals AS (SELECT DISTINCT sponsor_id, received_at AS ts FROM feed_landings),
numbered AS (
  SELECT *, row_number() OVER w AS n, first_value(ts) OVER w AS first_at, lead(ts) OVER w AS next_at
  FROM arrivals WINDOW w AS (PARTITION BY sponsor_id ORDER BY ts)
), due AS (
  SELECT *, ts + to_seconds((3 * (epoch(ts) - epoch(first_at))::BIGINT) // (n - 1)) AS due_at FROM numbered WHERE n > 3
)
SELECT sponsor_id, ts AS silent_since, due_at FROM due
WHERE coalesce(next_at, (SELECT max(received_at) FROM feed_landings)) > due_at
  AND sponsor_id IN (SELECT sponsor_id FROM sponsors WHERE active)"""
