"""The two tables a run writes, and the guarded append.

* :class:`StatusStore` is the current-state table, partitioned by sponsor and
  a hash bucket of ``platform_id``. Files have no upsert, so a run rewrites
  only the partitions its rows touch; every other partition stays as it is.
  The sponsor partition value is a copy of ``sponsor_id``, used for pruning
  only; the id itself stays a data column, so '007' and '' read back
  exactly as written.
* :class:`HistoryLog` is the append-only change log, partitioned by month.
  Each appended row carries the run's event id and roster file id, so a
  retried append can see what its first attempt already wrote.

Both take a folder of Parquet files by its path, or a table of a catalog in any
format (:mod:`statusflow.sources.places`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..operators.changes import pick_winners
from ..schema import KEY, STATE_COLUMNS, STATE_SCHEMA
from ..session import discard, scratch_path, snapshot
from .journal import Journal
from .places import SMALL_FILES, MissingTableError, Place, place_of

SPONSOR_PART = "sponsor_part"
BUCKET = "key_bucket"
RUN_EVENT = "run_event_id"
RUN_BATCH = "run_batch_id"
RUN_DATE = "run_month"
OVERWRITE = "overwrites"  # records of partitions about to be replaced
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])


def append_rows(rows: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> bool:
    """Append ``rows`` to a table folder unless there are none. An empty
    input is a success that writes no file at all. Returns whether anything
    was written."""
    if rows.isEmpty():
        return False
    writer = rows.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def read_back(spark: SparkSession, path: str, schema: T.StructType = STATE_SCHEMA) -> DataFrame:
    """Read a table folder with a declared schema; a folder that was never
    written reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class StatusStore:
    """Current-state table, one row per (sponsor_id, platform_id).

    ``buckets`` splits each sponsor's folder by a hash of ``platform_id`` so
    that an upsert rewrites only the buckets its keys fall in. It is fixed
    when the table is created and kept in the table's ``_layout`` record;
    left unset, it is sized from the largest sponsor so that a bucket holds
    about ``rows_per_bucket`` rows.

    ``earlier`` is a state kept elsewhere that this table continues. It is
    read in place; only partitions that an upsert touches are written here,
    and from then on read from here.
    """

    def __init__(
        self,
        spark: SparkSession,
        where: str | Place,
        buckets: int | None = None,
        rows_per_bucket: int = 4_000_000,
        earlier: DataFrame | None = None,
    ):
        self.spark = spark
        self.place = place_of(spark, where)
        self.path = self.place.name
        self.journal = Journal(spark, f"{self.place.control}/_journal")
        self.rows_per_bucket = rows_per_bucket
        self._buckets = buckets
        self.earlier = earlier

    @contextmanager
    def claim(self, wait_seconds: float = 3600, stale_seconds: float = 120) -> Iterator[None]:
        """The right to change this table. A run holds it from reading the
        state to its last write, so runs that overlap take turns. It covers
        all sponsors, as a roster file may hold records of another one. A job
        that was killed loses its claim after ``stale_seconds``; what it left
        half replaced is whole again before the claim's holder reads anything."""
        self._stored()  # fails if there is no table, which a claim would create
        with self.journal.claim(wait_seconds, stale_seconds):
            self._finish_overwrites()
            yield

    @property
    def buckets(self) -> int:
        if self._buckets is None:
            layout = read_back(self.spark, f"{self.place.control}/_layout", LAYOUT_SCHEMA).collect()
            if not layout:
                raise ValueError(f"no current-state table at {self.path}")
            self._buckets = int(layout[0].buckets)
        return self._buckets

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [*STATE_SCHEMA.fields, T.StructField(SPONSOR_PART, T.StringType()), T.StructField(BUCKET, T.IntegerType())]
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.select(*STATE_COLUMNS).withColumns(
            {SPONSOR_PART: self.sponsor_part(F.col("sponsor_id")), BUCKET: self.bucket()}
        )

    @staticmethod
    def sponsor_part(sponsor: F.Column) -> F.Column:
        """Partition value for a sponsor id; Spark stores '' as the NULL
        partition, so the two share one folder."""
        return F.when(sponsor != "", sponsor)

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("platform_id"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        # A wrong path must fail: as an empty table it would make every member new.
        if self.earlier is None:
            return self.place.read(self.schema)
        own = read_place(self.place, self.schema)
        moved = own.select(F.col(SPONSOR_PART).alias("moved_part"), F.col(BUCKET).alias("moved_bucket")).distinct()
        same = F.col(SPONSOR_PART).eqNullSafe(F.col("moved_part")) & (F.col(BUCKET) == F.col("moved_bucket"))
        # At most sponsors x buckets rows, so the earlier state needs no shuffle.
        return self._with_parts(self.earlier).join(F.broadcast(moved), same, "left_anti").unionByName(own)

    def read(self) -> DataFrame:
        """The whole table, 12 columns in stored order. Identifiers are read
        as text, so partition values such as '000278' keep their zeros."""
        return self._stored().select(*STATE_COLUMNS)

    def scoped(self, sponsor_id: str) -> DataFrame:
        """One sponsor's rows; the filter prunes to that sponsor's folders."""
        part = self.sponsor_part(F.lit(sponsor_id))
        return (
            self._stored()
            .where(F.col(SPONSOR_PART).eqNullSafe(part) & (F.col("sponsor_id") == F.lit(sponsor_id)))
            .select(*STATE_COLUMNS)
        )

    def _write(self, rows: DataFrame) -> None:
        self.place.replace(rows, [SPONSOR_PART, BUCKET])

    def initialize(self, rows: DataFrame) -> "StatusStore":
        """Create the table from a snapshot with the 12 state columns."""
        self._lay_out(rows)
        self.place.create(self._with_parts(rows).repartition(SPONSOR_PART, BUCKET), [SPONSOR_PART, BUCKET])
        return self

    def continue_from(self, rows: DataFrame) -> "StatusStore":
        """Create the table as the continuation of a state kept elsewhere,
        without copying it."""
        self._lay_out(rows)
        self.earlier = rows
        return self

    def _lay_out(self, rows: DataFrame) -> None:
        if self._buckets is None:
            largest = rows.groupBy("sponsor_id").count().agg(F.max("count")).collect()[0][0] or 0
            self._buckets = max(1, -(-largest // self.rows_per_bucket))
        self.spark.createDataFrame([(self._buckets,)], LAYOUT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.place.control}/_layout"
        )

    def upsert(self, new_rows: DataFrame, one_per_key: bool = False) -> bool:
        """Give each key of ``new_rows`` exactly one new row (see
        :func:`pick_winners`) in place of its stored row; rows of all other
        keys stay. Returns False, writing nothing, when there are no rows.
        With ``one_per_key`` the rows are those of a written table that
        repeats no key, and are taken as they are.

        Only the (sponsor, bucket) partitions the new rows touch are read and
        rewritten, whole and unscoped, so a record written into another
        sponsor's state leaves the rest of that sponsor intact. The merged
        partitions are checkpointed before the overwrite, so the write never
        reads the files it replaces.
        """
        self._finish_overwrites()
        picked = None
        if one_per_key:
            winners = self._with_parts(new_rows)
        else:
            picked = scratch_path(self.spark, "winners")
            self._with_parts(pick_winners(new_rows.select(*STATE_COLUMNS))).write.parquet(picked)
            winners = self.spark.read.schema(self.schema).parquet(picked)
        # The touched partition list is bounded by sponsors x buckets, not by
        # the data, so it may come to the driver and be broadcast.
        touched = [(r[0], r[1]) for r in winners.select(SPONSOR_PART, BUCKET).distinct().collect()]
        if not touched:
            if picked:
                discard(self.spark, picked)
            return False
        parts = T.StructType([T.StructField(SPONSOR_PART, T.StringType()), T.StructField(BUCKET, T.IntegerType())])
        touched_df = self.spark.createDataFrame(touched, parts)
        stored = self._stored()
        if self.place.replaces_partitions:
            stored = self._in_partitions(stored, touched, F.broadcast(touched_df))
        path = scratch_path(self.spark, "merged")
        self._replaced(stored, winners).write.options(**SMALL_FILES).parquet(path)
        self.journal.open(OVERWRITE, {"merged": path})
        self._finish_overwrites()
        if picked:
            discard(self.spark, picked)
        return True

    @staticmethod
    def _replaced(stored: DataFrame, winners: DataFrame) -> DataFrame:
        """``winners`` and the stored rows of other keys. Both are brought
        together by partition, the only shuffle of an upsert: a partition's rows
        are then in one file, from which it can be written without another."""
        both = stored.withColumn("new", F.lit(False)).unionByName(winners.withColumn("new", F.lit(True)))
        same_key = Window.partitionBy(SPONSOR_PART, BUCKET, *KEY)
        both = both.repartition(SPONSOR_PART, BUCKET).withColumn("replaced", F.max("new").over(same_key))
        null_key = F.col("platform_id").isNull() | F.col("sponsor_id").isNull()  # equal to no other
        return both.where(F.col("new") | ~F.col("replaced") | null_key).drop("new", "replaced")

    @staticmethod
    def _in_partitions(stored: DataFrame, touched: list[tuple[str | None, int]], touched_df: DataFrame) -> DataFrame:
        """Stored rows of the touched partitions. The filters on sponsor and
        bucket skip folders; the one on the id skips row groups of a state that
        is kept elsewhere, without these partitions."""
        sponsors = sorted({s for s, _ in touched if s is not None})
        any_null = F.lit(len(sponsors) < len({s for s, _ in touched}))
        sponsor_id = F.col("sponsor_id")
        return (
            stored.where(sponsor_id.isin(sponsors) | (any_null & (sponsor_id.isNull() | (sponsor_id == ""))))
            .where(F.col(SPONSOR_PART).isin(sponsors) | (any_null & F.col(SPONSOR_PART).isNull()))
            .where(F.col(BUCKET).isin(sorted({b for _, b in touched})))
            .alias("s")
            .join(
                touched_df.alias("t"),
                F.col(f"s.{SPONSOR_PART}").eqNullSafe(F.col(f"t.{SPONSOR_PART}"))
                & (F.col(f"s.{BUCKET}") == F.col(f"t.{BUCKET}")),
                "left_semi",
            )
        )

    def _finish_overwrites(self) -> None:
        """Write merged partitions that were noted but not yet put in place.
        An overwrite removes a partition before the new one stands, so a stop
        in between is repaired from the merged rows."""
        for name, record in self.journal.records(OVERWRITE).items():
            self._write(self.spark.read.parquet(record["merged"]))
            self.journal.close(OVERWRITE, name)
            discard(self.spark, record["merged"])


def read_place(place: Place, schema: T.StructType) -> DataFrame:
    """A stored table, empty if it was never written."""
    try:
        return place.read(schema)
    except (AnalysisException, MissingTableError):
        return place.spark.createDataFrame([], schema)


def run_month(run_ts: F.Column) -> F.Column:
    """The history partition of a time: the first day of its month in UTC,
    whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(run_ts, F.current_timezone())), "month")


class HistoryLog:
    """Append-only change log with the 12 state columns plus run tags.

    ``earlier`` is history logged before this folder existed, read as it is
    (never copied or rewritten); the log is that history followed by every
    run appended here.
    """

    def __init__(self, spark: SparkSession, where: str | Place, earlier: DataFrame | None = None):
        self.spark = spark
        self.place = place_of(spark, where)
        self.path = self.place.name
        self.earlier = earlier

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                *STATE_SCHEMA.fields,
                T.StructField(RUN_EVENT, T.StringType()),
                T.StructField(RUN_BATCH, T.LongType()),
                T.StructField(RUN_DATE, T.DateType()),
            ]
        )

    def _stored(self) -> DataFrame:
        return read_place(self.place, self.schema)

    def _append(self, rows: DataFrame) -> bool:
        """Append rows unless there are none."""
        if rows.isEmpty():
            return False
        self.place.append(rows, [RUN_DATE])
        return True

    def read(self) -> DataFrame:
        logged = self._stored().select(*STATE_COLUMNS)
        if self.earlier is not None:
            logged = self.earlier.select(*STATE_COLUMNS).unionByName(logged)
        return logged

    def appended(self) -> DataFrame:
        """Rows appended by runs, with their run tags."""
        return self._stored().where(F.col(RUN_EVENT).isNotNull())

    def initialize(self, rows: DataFrame) -> "HistoryLog":
        """Load earlier history, untagged, as the start of the log."""
        tagged = rows.select(
            *STATE_COLUMNS,
            F.lit(None).cast("string").alias(RUN_EVENT),
            F.lit(None).cast("bigint").alias(RUN_BATCH),
            F.lit(None).cast("date").alias(RUN_DATE),
        )
        self.place.create(tagged, [RUN_DATE])
        return self

    def logged_for_run(self, event_id: str, batch_id: int | None, filed: F.Column | None = None) -> DataFrame:
        """Rows an earlier attempt of the same run already appended. Without
        ``filed`` every month is searched, as a retry may run in another one."""
        stored = self._stored()
        if filed is not None:
            stored = stored.where(F.col(RUN_DATE) == run_month(filed))
        return (
            stored.where(F.col(RUN_EVENT) == F.lit(event_id))
            .where(F.col(RUN_BATCH).eqNullSafe(F.lit(batch_id).cast("bigint")))
            .select(*STATE_COLUMNS)
        )

    def append_run(
        self, rows: DataFrame, event_id: str, batch_id: int | None, run_ts: F.Column, filed: F.Column | None = None
    ) -> bool:
        """Append one run's history rows, tagged with its event id and file,
        leaving out rows already logged for that run (a multiset difference,
        so the run's own repeats are kept). Appending the same run twice, or
        after a failed attempt, adds nothing the second time.

        ``filed`` is a time that every attempt of the run gives alike, such as
        the file's arrival. The rows then go to the partition of its month, and
        only that one is searched for earlier attempts."""
        logged = self.logged_for_run(event_id, batch_id, filed)
        missing = rows.select(*STATE_COLUMNS)
        if not logged.isEmpty():
            # written first: a table can't be appended to while it is read
            missing = snapshot(missing.exceptAll(logged), "unlogged")
        tagged = missing.select(
            *STATE_COLUMNS,
            F.lit(event_id).alias(RUN_EVENT),
            F.lit(batch_id).cast("bigint").alias(RUN_BATCH),
            run_month(run_ts if filed is None else filed).alias(RUN_DATE),
        )
        return self._append(tagged)

    def append_tagged(self, tagged: DataFrame, check_logged: bool = True) -> bool:
        """Append rows that already carry their run tags (several runs at
        once), leaving out rows those runs already logged. A caller that
        knows no attempt of these runs can have appended anything yet may
        skip that check."""
        if not check_logged:
            return self._append(tagged)
        runs = tagged.select(RUN_EVENT, RUN_BATCH, RUN_DATE).distinct()
        # Run dates bound the partitions an earlier attempt could have
        # written; only those are read back.
        dates = [r[0] for r in runs.select(RUN_DATE).distinct().collect()]
        logged = (
            self._stored()
            .where(F.col(RUN_DATE).isin([d for d in dates if d is not None]))
            .join(runs, [RUN_EVENT, RUN_BATCH, RUN_DATE], "left_semi")
        )
        cols = [*STATE_COLUMNS, RUN_EVENT, RUN_BATCH, RUN_DATE]
        missing = tagged.select(*cols).exceptAll(logged.select(*cols))
        return self._append(snapshot(missing, "unlogged"))
