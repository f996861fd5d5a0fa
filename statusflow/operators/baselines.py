"""What is usual for a series so far, and how far each new value is from it.

The median and the spread of all earlier values have no running form in SQL.
Values here are whole numbers in a small range, so everything before a month
fits in one count per value; each month of each series is then a task of its own
that starts from those counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1000  # values run from 0 to this


def lower_median(counts: np.ndarray) -> int:
    """The median of values given as a count per value; of an even number of
    values, the lower of the two in the middle."""
    upto = np.cumsum(counts)
    return int(np.searchsorted(upto, (upto[-1] + 1) // 2))


def usual_and_spread(counts: np.ndarray) -> tuple[int, int]:
    """The median, and the median distance of the values from it."""
    usual = lower_median(counts)
    apart = np.zeros(len(counts), dtype=np.int64)
    apart[: len(counts) - usual] += counts[usual:]
    apart[1 : usual + 1] += counts[:usual][::-1]
    return usual, lower_median(apart)


def with_baseline(values: DataFrame, series: str, at: str, order: str, value: str) -> DataFrame:
    """``values`` with ``n_before``, ``usual`` and ``spread``: the number, median
    and median distance from it of all earlier values of the same series.

    Values of a series are ordered by the time ``at`` (epoch microseconds), then
    by the whole number ``order``, which tells any two of them apart. The first has
    no baseline (NULL).
    """
    month = F.date_format(F.timestamp_micros(at), "yyyy-MM")
    placed = values.withColumn("_month", month)
    counts = placed.groupBy(series, "_month", value).agg(F.count(F.lit(1)).alias("n"))
    # Every month of a series by every value it ever takes: bounded by the
    # calendar and the range of values, whatever the number of rows.
    months, taken = counts.select(series, "_month").distinct(), counts.select(series, value).distinct()
    before = Window.partitionBy(series, value).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        months.join(taken, series)
        .join(counts, [series, "_month", value], "left")
        .select(
            F.col(series).alias("_series"),
            F.col("_month").alias("_until"),
            F.col(value).alias("_value"),
            F.sum("n").over(before).alias("_n"),
        )
        .where("_n > 0")
    )

    schema = T.StructType(
        [*values.schema.fields, *[T.StructField(c, T.LongType()) for c in ("n_before", "usual", "spread")]]
    )

    def follow(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SCALE + 1, dtype=np.int64)
        counts[known["_value"].to_numpy(dtype=np.int64)] = known["_n"].to_numpy(dtype=np.int64)
        rows = rows.sort_values([at, order])
        n, found = int(counts.sum()), []
        for x in rows[value].to_numpy(dtype=np.int64):
            found.append((n, *(usual_and_spread(counts) if n else (None, None))))
            counts[x] += 1
            n += 1
        new = pd.DataFrame(found, columns=["n_before", "usual", "spread"], index=rows.index, dtype="Int64")
        return pd.concat([rows.drop(columns="_month"), new], axis=1)[schema.fieldNames()]

    known = earlier.groupBy("_series", "_until")
    return placed.groupBy(series, "_month").cogroup(known).applyInPandas(follow, schema)
