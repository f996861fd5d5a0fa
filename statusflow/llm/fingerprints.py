"""Fingerprints of texts that are sensitive to the order of their content.

Order min-hashing: every run of a few characters (k-mer) gets the number of its
occurrence in the text, so that repeats count. For each of many hash functions
the few numbered k-mers of the smallest hashes are selected, put back into text
order, and hashed together. Two texts agree in such a hash if they share the
selected k-mers and have them in the same order, which edits and moved passages
both make rarer; the share of equal hashes thus falls with the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statusflow.llm.wordhash import mix

LENGTH = 8  # characters in a k-mer
TAKEN = 2  # k-mers hashed together
HASHES = 64
DIGITS = 4  # hexadecimal, for the 16 bits kept of each hash
PART = 4096  # k-mers ranked at a time

_ODD = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def numbered_kmers(text: str) -> np.ndarray:
    """A hash of every k-mer of the text with its occurrence number, in text
    order. A text shorter than a k-mer counts as one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    size = min(LENGTH, len(points))
    if not size:
        return points
    hashes = np.full(len(points) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        hashes = hashes * _STEP + points[k : len(points) - size + 1 + k]
    hashes = mix(hashes)
    # Sorted with their places in the low bits, equal k-mers stand in text order.
    low = np.uint64(len(hashes).bit_length())
    ordered = np.sort(hashes >> low << low | np.arange(len(hashes), dtype=np.uint64))
    at, kmers = (ordered & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64), ordered >> low
    repeated = np.flatnonzero(kmers[1:] == kmers[:-1]) + 1
    if len(repeated):
        runs = np.flatnonzero(np.diff(repeated, prepend=-1) != 1)
        number = np.arange(1, len(repeated) + 1) - np.repeat(runs, np.diff(runs, append=len(repeated)))
        hashes[at[repeated]] = mix(hashes[at[repeated]] + number.astype(np.uint64) * _STEP)
    return hashes


def _smallest(kmers: np.ndarray) -> np.ndarray:
    """Places of the ``TAKEN`` k-mers of lowest rank for each hash function. A
    function multiplies the upper half of a k-mer's hash with an odd number of
    its own. Fewer k-mers than ``TAKEN`` are taken again."""
    keys, columns = (kmers >> np.uint64(32)).astype(np.uint32), np.arange(HASHES)
    places, ranks = [], []
    for start in range(0, len(keys), PART):
        part = _ODD[:, None] * keys[None, start : start + PART]
        for _ in range(TAKEN):
            at = part.argmin(axis=1)
            places.append(start + at)
            ranks.append(part[columns, at].copy())
            part[columns, at] = np.iinfo(np.uint32).max
    best = np.argsort(np.array(ranks), axis=0, kind="stable")[:TAKEN]
    return np.array(places)[best, columns]


def order_minhash(text: str | None) -> str:
    """The fingerprint of a whole text: ``HASHES`` hashes of ``DIGITS`` digits
    each. NULL and the empty text have an empty one."""
    kmers = numbered_kmers(text or "")
    if not len(kmers):
        return ""
    chosen = _smallest(kmers)
    chosen.sort(axis=0)
    total = np.zeros(HASHES, dtype=np.uint64)
    for row in chosen:
        total = mix(total * _STEP + kmers[row])
    return (total >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with fingerprints of text columns: ``columns`` gives the name of
    the new column for each of them. Rows keep their order and partitions."""
    added = [T.StructField(into, T.StringType()) for into in columns.values()]
    kept = [i for i, name in enumerate(rows.columns) if name not in columns.values()]
    schema = T.StructType([*[rows.schema.fields[i] for i in kept], *added])
    places = [rows.columns.index(name) for name in columns]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([order_minhash(text.as_py()) for text in batch.column(i)], pa.string()) for i in places]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *made], schema.names)

    return rows.mapInArrow(apply, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1. Two
    empty fingerprints are alike, an empty and another one are not."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(HASHES - 1)),
        F.lit(0),
        lambda n, i: n + (F.substring(one, i * DIGITS + 1, DIGITS) == F.substring(other, i * DIGITS + 1, DIGITS)).cast("int"),
    )
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(same / HASHES)
