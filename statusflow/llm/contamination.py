"""Benchmark passages inside texts, found whole or slightly edited.

If a text holds an item of length L with at most k edits, the two share at
least L - q + 1 - k*q of the item's character q-grams, all on diagonals at
most k apart. Shared q-grams are counted in overlapping bands of diagonals;
only bands that reach the bound are aligned, in a band around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statusflow.llm.wordhash import mix
from statusflow.session import snapshot

EDITS = 0.05  # edits allowed for each character of an item
Q = 10  # characters of a q-gram: as many as leave the bound positive for any item
ITEMS_AT_ONCE = 20_000  # benchmark items sent to the tasks in one pass
_FILTER_BITS = 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> str:
    """Lower case, white space runs as one space, none at the ends."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each position on."""
    if len(codes) < Q:
        return np.zeros(0, dtype=np.uint64)
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * _STEP + one[1:]
    four = two[:-2] * _STEP**2 + two[2:]
    eight = four[:-4] * _STEP**4 + four[4:]
    return mix(eight[:-2] * _STEP**2 + two[8:])


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple]):
        self.ids = [key for key, _ in items]
        self.codes = [_codes(normalised(text)) for _, text in items]
        self.budget = [int(len(c) * EDITS) for c in self.codes]
        self.need = np.array([max(1, len(c) - Q + 1 - k * Q) for c, k in zip(self.codes, self.budget)])
        grams = [qgrams(c) for c in self.codes]
        sizes = [len(g) for g in grams]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, int)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = [i for i, c in enumerate(self.codes) if 0 < len(c) < Q]

    def regions(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """Item, and first and last diagonal, of each band of diagonals that
        shares enough q-grams with a text; for each item the fullest first."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, grams[at], "left")
        n = np.searchsorted(self.hashes, grams[at], "right") - low
        if not n.any():
            return []
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        entry = np.repeat(low, n) + nth
        item, diagonal = self.item[entry], np.repeat(at, n) - self.place[entry]
        enough = (np.bincount(item, minlength=len(self.need)) >= self.need)[item]
        item, diagonal = item[enough], diagonal[enough]
        found = []
        for i in np.unique(item).tolist():
            # Bands of 2 * width diagonals, each overlapping the next by half.
            width = self.budget[i] + 1
            band, count = np.unique(diagonal[item == i] // width, return_counts=True)
            shared = dict(zip(band.tolist(), count.tolist()))
            both = {b: shared.get(b, 0) + shared.get(b + 1, 0) for b in {*shared, *(x - 1 for x in shared)}}
            for b in sorted(both, key=lambda b: (-both[b], b)):
                if both[b] >= self.need[i]:
                    found.append((i, b * width, (b + 2) * width - 1))
        return found

    def edits(self, codes: np.ndarray, item: int, low: int, high: int) -> int:
        """Least edits between an item and any stretch of a text, over
        alignments that stay within the budget of diagonals low to high. A
        text may be taken to go on at both ends with characters that match
        nothing: that costs as much as leaving the item's own characters out."""
        own, budget = self.codes[item], self.budget[item]
        low, high = low - budget, high + budget
        lanes = np.arange(high - low + 1)
        window = np.full(len(own) + len(lanes), 0xFFFFFFFF, dtype=np.uint32)
        first, last = max(0, low), min(len(codes), low + len(window))
        window[first - low : last - low] = codes[first:last]
        row = np.zeros(len(lanes) + 1, dtype=np.int64)
        row[-1] = len(own) + 1
        for i, char in enumerate(own):
            new = np.minimum(row[:-1] + (window[i : i + len(lanes)] != char), row[1:] + 1)
            row[:-1] = np.minimum.accumulate(new - lanes) + lanes
            if i % 16 == 15 and row.min() > budget:
                break
        return int(row.min())

    def found_in(self, text: str | None) -> list[tuple[int, int]]:
        """Items a text holds within their edit budget, with their edits."""
        text = normalised(text)
        codes = _codes(text)
        best: dict[int, int] = {}
        for item, low, high in self.regions(codes):
            if item not in best and (edits := self.edits(codes, item, low, high)) <= self.budget[item]:
                best[item] = edits
        for item in self.short:  # shorter than a q-gram: only whole
            if self.codes[item].tobytes().decode("utf-32-le") in text:
                best[item] = 0
        return sorted(best.items())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``id_col``, ``item_col`` and ``edits`` for each benchmark item that a
    text holds with at most one edit in twenty characters.

    Letter case and the kind and amount of white space do not matter. Items
    are taken in passes of at most ``ITEMS_AT_ONCE``, so a benchmark of any
    size can be searched. NULL and blank texts and items match nothing;
    repeated rows are reported each time, other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").alias("item_text")).filter("item_text is not null")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_kind, item_kind = rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {id_kind}, item {item_kind}, edits int"
    out = None
    for n in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item", "item_text"), F.lit(passes)) == n) if passes > 1 else items
        block = [tuple(r) for r in chosen.collect()]
        found = rows.mapInArrow(_searcher(block, to_arrow_type(items.schema["item"].dataType)), schema)
        if passes > 1:  # so that only one pass's items are held at a time
            found = snapshot(found, "leaks")
        out = found if out is None else out.union(found)
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "edits")


def _searcher(block: list[tuple], item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block)
        for batch in batches:
            hits = [
                (key.as_py(), items.ids[item], edits)
                for key, text in zip(batch.column(0), batch.column(1))
                for item, edits in items.found_in(text.as_py())
            ]
            if hits:
                ids, found, edits = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.column(0).type), pa.array(found, item_type), pa.array(edits, pa.int32())],
                    ["id", "item", "edits"],
                )

    return search
