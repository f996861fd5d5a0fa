"""Reading the job's tables with their declared schemas (scans and filters)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FEED_SCHEMA, STATE_COLUMNS, TABLE_SCHEMAS, check_feed


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Scan a table with a declared schema. The format is configuration;
    Parquet is the default."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def filtered_scan(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """Apply an optional row predicate; rows where it is false or NULL are
    dropped, and no predicate keeps every row. The filter sits right above
    the scan so Catalyst pushes it into the Parquet reader."""
    if predicate is None:
        return df
    return df.where(predicate)


def sponsor_scope(state: DataFrame, sponsor_id: str) -> DataFrame:
    """Keep one sponsor's stored rows. The id is bound as a value, never
    spliced into SQL text, so quotes and leading zeros are data."""
    return state.where(F.col("sponsor_id") == F.lit(sponsor_id))


@dataclass(frozen=True)
class Tables:
    """The job's input tables under one folder, one ``NAME.parquet`` each."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """A table with its declared schema. A declared schema would fill in
        columns a file lacks and hide others, so the file's own columns are
        checked first."""
        path, schema = table_path(self.root, name), TABLE_SCHEMAS.get(name)
        if schema is not None:
            own = read_table(self.spark, path)
            if name == "member_feed":
                check_feed(own)  # a column missing here stays missing for later checks
                schema = T.StructType([f for f in schema.fields if f.name in own.columns])
            elif missing := [f.name for f in schema.fields if f.name not in own.columns]:
                raise ValueError(f"table {name} lacks column(s): {', '.join(missing)}")
        return read_table(self.spark, path, schema)

    def member_status(self) -> DataFrame:
        return self.read("member_status").select(*STATE_COLUMNS)

    def status_history(self) -> DataFrame:
        return self.read("status_history").select(*STATE_COLUMNS)

    def member_feed(self) -> DataFrame:
        return self.read("member_feed")

    def feed_runs(self) -> DataFrame:
        return self.read("feed_runs")

    def feed_landings(self) -> DataFrame:
        return self.read("feed_landings")

    def sponsors(self) -> DataFrame:
        return self.read("sponsors")

    def feed_batch(self, batch_id: int) -> DataFrame:
        """One roster file's records, every column and repeat kept, checked
        for the key and flag columns before any status work."""
        return load_feed_batch(self.member_feed(), batch_id)


def load_feed_batch(member_feed: DataFrame, batch_id: int) -> DataFrame:
    feed = check_feed(member_feed)
    if "batch_id" in feed.columns:
        feed = feed.where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
    return feed


def empty_feed(spark: SparkSession) -> DataFrame:
    """A feed with the declared roster columns and no rows."""
    return spark.createDataFrame([], FEED_SCHEMA)


@dataclass(frozen=True)
class RunParameters:
    """What a run needs besides its feed: the sponsor whose state it reads,
    the event id it stamps, its run time and when its file was received (epoch
    microseconds, UTC; the run time where that is not known)."""

    batch_id: int | None
    sponsor_id: str
    event_id: str
    run_micros: int
    received_micros: int | None = None

    def run_ts(self) -> Column:
        """The run time as a timestamp cut to whole seconds, one value for
        every row of the run."""
        return F.date_trunc("second", F.timestamp_micros(F.lit(self.run_micros)))

    def filed(self) -> Column | None:
        """When the file was received: the same for every attempt of the run."""
        return None if self.received_micros is None else F.timestamp_micros(F.lit(self.received_micros))


def to_micros(ts: dt.datetime) -> int:
    """Epoch microseconds of a datetime; a naive one is read as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


class RunParameterError(ValueError):
    """A run was asked for without a sponsor or event id."""


def check_parameters(sponsor_id: str | None, event_id: str | None) -> None:
    missing = [n for n, v in (("sponsor id", sponsor_id), ("event id", event_id)) if v is None or v == ""]
    if missing:
        raise RunParameterError("run needs a non-empty " + " and ".join(missing))


def run_parameters(feed_runs: DataFrame, batch_id: int, run_ts: dt.datetime | None = None) -> RunParameters:
    """Look up one roster file's sponsor and event id. The run time defaults
    to the file's arrival time, so a retry stamps the same time."""
    row = (
        feed_runs.where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
        .select("sponsor_id", "process_event_id", F.unix_micros("received_at").alias("micros"))
        .limit(2)
        .collect()
    )
    if len(row) != 1:
        raise RunParameterError(f"roster file {batch_id} is {'unknown' if not row else 'listed twice'}")
    sponsor, event, micros = row[0]
    check_parameters(sponsor, event)
    return RunParameters(batch_id, sponsor, event, micros if run_ts is None else to_micros(run_ts), micros)


def latest_batch_id(feed_runs: DataFrame) -> int:
    """The most recently received roster file (ties to the larger id): the
    file a scheduled run would pick up next."""
    row = feed_runs.orderBy(F.col("received_at").desc(), F.col("batch_id").desc()).select("batch_id").limit(1).collect()
    if not row:
        raise RunParameterError("no roster files are listed")
    return int(row[0][0])
