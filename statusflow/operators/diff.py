"""Comparing two snapshots of the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import KEY, STATE_COLUMNS


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys only in ``after`` ('added'), only in ``before`` ('removed'), or
    in both with any column different, NULLs equal ('changed'), with the
    status on each side. Both snapshots hold one row per key.

    One full outer join on the key; each side is shuffled once.
    """
    cols = [c for c in STATE_COLUMNS if c not in KEY]
    x = before.select(*KEY, F.struct(*cols).alias("x"), F.lit(True).alias("in_x"))
    y = after.select(*KEY, F.struct(*cols).alias("y"), F.lit(True).alias("in_y"))
    joined = x.join(y, KEY, "full_outer")
    in_x = F.coalesce(F.col("in_x"), F.lit(False))
    in_y = F.coalesce(F.col("in_y"), F.lit(False))
    change = F.when(~in_x, "added").when(~in_y, "removed").when(~F.col("x").eqNullSafe(F.col("y")), "changed")
    return joined.select(
        *KEY,
        change.alias("change"),
        F.col("x.status").alias("status_before"),
        F.col("y.status").alias("status_after"),
    ).where(F.col("change").isNotNull())
