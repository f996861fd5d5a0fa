"""Reading inputs, keeping intermediate tables, and joining to small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is sent to every executor only if it has at most so many
#: rows of fixed width; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``rows`` rows. ``df``
    should be a written table with narrow rows, so that counting is cheap."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those whose ``key`` has the lowest hash.

    Rows are thinned by that hash before they are ordered, so that what meets
    in one place stays near ``rows`` however many partitions ``df`` has.
    """
    share = (1.2 * rows + 1000) / max(1, df.count())
    order = F.xxhash64(key)
    if share < 1:
        df = df.filter(order < int((share - 0.5) * 2**64))
    return df.orderBy(order, key).limit(rows)
