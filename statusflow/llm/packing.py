"""Batches of documents of similar length, with little padding.

Documents are put into length buckets, each document padded to its bucket's
upper bound, and batches of a fixed token budget are formed inside a bucket.
The bounds come from a dynamic programme over the histogram of all lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statusflow.session import snapshot

WORDS = r"[^\x20\x09-\x0D]+"


def rounded_length(length: Column, precision_bits: int = 7) -> Column:
    """``length`` rounded up to ``precision_bits`` leading binary digits.

    Lengths up to 2**precision_bits stay exact; longer ones grow by less than
    2**(1 - precision_bits). However much text there is, few values remain
    (under 2**precision_bits for each doubling of the longest length).
    """
    digits = F.length(F.bin(length))
    step = F.pow(F.lit(2), F.greatest(digits - precision_bits, F.lit(0))).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the padding
    of a histogram: sum over documents of (bound of its bucket - length).

    ``lengths`` ascending and distinct. Row by row over the number of buckets;
    each row takes the best last bucket for every prefix of the histogram.
    """
    n = len(lengths)
    if not n:
        return []
    many = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    size = lengths.astype(np.float64)
    # Only padded tokens matter: the real tokens are the same for any bounds.
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cut = []
    for _ in range(min(buckets, n)):
        new, back = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        new[0] = 0
        for end in range(1, n + 1):
            total = cost[:end] + (many[end] - many[:end]) * size[end - 1]
            back[end] = np.argmin(total)
            new[end] = total[back[end]]
        cost = new
        cut.append(back)
    bounds, end = [], n
    for back in reversed(cut):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(back[end])
    return bounds[::-1]


def pack(
    docs: DataFrame,
    length: Column,
    id_col: str = "doc_id",
    buckets: int = 16,
    token_budget: int = 65_536,
    slices: int | None = None,
) -> DataFrame:
    """Place every row of ``docs`` in a batch.

    Adds ``n_tokens`` (``length``; NULL counts as 0), ``bucket_bound`` (the
    length it is padded to), ``batch_id`` (``bound-number``), ``slot`` (place
    in the batch, from 0) and ``over_budget`` (longer than the token budget:
    such a row is a batch of its own, whole). Input columns of these names are
    replaced. Batches hold ``token_budget // bound`` rows, the last of a
    bucket what is left. Rows that share an id are placed one by one. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    places = ("n_tokens", "bucket_bound", "batch_id", "slot", "over_budget")
    rows = docs.drop(*places).withColumn("n_tokens", F.coalesce(length, F.lit(0)).cast("long"))
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A bucket may hold most rows, so rows are numbered in slices of a bucket
    # by a hash of the id, each slice starting where those before it end.
    rows = rows.withColumn("slot", F.pmod(F.xxhash64(id_col), F.lit(slices)).cast("long"))
    # Packed lengths are at least 1: an empty text still takes a place.
    padded = rounded_length(F.greatest(F.col("n_tokens"), F.lit(1)))
    padded = F.when(F.col("n_tokens") <= token_budget, F.least(padded, F.lit(token_budget))).otherwise(padded)
    counted = snapshot(rows.groupBy(padded.alias("padded"), "slot").agg(F.count("*").alias("n")), "lengths")
    histogram = counted.groupBy("padded").agg(F.sum("n").alias("n")).toPandas().sort_values("padded")
    # Rows over the budget are batches of their own. They get the last bucket, so
    # that no other row is padded to more than the budget.
    fits = histogram[histogram["padded"] <= token_budget]
    over = [int(histogram["padded"].max())] if len(fits) < len(histogram) else []
    bounds = optimal_bounds(fits["padded"].to_numpy(), fits["n"].to_numpy(), max(1, buckets - len(over))) + over or [1]

    def bound_of(size: Column) -> Column:
        bound = F.lit(bounds[-1]).cast("long")
        for b in reversed(bounds[:-1]):
            bound = F.when(size <= b, F.lit(b).cast("long")).otherwise(bound)
        return bound

    rows = rows.withColumn("bucket_bound", bound_of(F.col("n_tokens")))
    sizes = counted.groupBy(bound_of(F.col("padded")).alias("bucket_bound"), "slot").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("bucket_bound").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket_bound", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("batch_id"))
    within = Window.partitionBy("bucket_bound", "slot").orderBy(id_col, "n_tokens")
    number = F.col("batch_id") + F.row_number().over(within) - 1
    capacity = F.greatest(F.floor(F.lit(token_budget) / F.col("bucket_bound")), F.lit(1))
    kept = [c for c in rows.columns if c not in places]
    return (
        rows.join(F.broadcast(starts), ["bucket_bound", "slot"])  # at most buckets * slices rows
        .withColumn("batch_id", number)
        .select(
            *kept,
            "n_tokens",
            "bucket_bound",
            F.concat_ws("-", "bucket_bound", F.floor(F.col("batch_id") / capacity)).alias("batch_id"),
            F.pmod("batch_id", capacity).cast("long").alias("slot"),
            (F.col("n_tokens") > token_budget).alias("over_budget"),
        )
    )


def word_count(text: str = "text") -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0))
