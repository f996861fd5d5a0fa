"""Groups of texts whose sets of word shingles are similar, found exactly.

Two sets link when their Jaccard similarity reaches a threshold. Candidates
come from signatures made by partitioning and enumeration: sets of a size
band that are similar enough differ in at most ``k`` shingles. The shingle
domain is dealt into more partitions than ``k`` differences can spoil, and
for each partition the subsets of its parts are enumerated, so at least one
subset holds the same shingles of both sets. Every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statusflow.operators.components import components
from statusflow.llm.tables import small_side
from statusflow.llm.wordhash import mix, shingle_set
from statusflow.session import snapshot

BAND_STEP = 1.5  # each size band reaches this many times as far as the last
SMALL_SET = 128  # sets up to this size enumerate subsets of parts
SPARE = 0.3  # partitions beyond those that differences can spoil, as a share of them
WORDS_OF_BITS = 16  # 64-bit words of the parity sketch
BLOCK_SHINGLES = 300_000  # shingles of a block of sets that are compared with each other


def most_differences(size: int, other: int, percent: int) -> int:
    """In how many shingles two similar sets of these sizes can differ."""
    # |r - s| + |s - r| <= (1 - t) / (1 + t) * (|r| + |s|)
    return (size + other) * (100 - percent) // (100 + percent)


class Band:
    """Signatures of all sets whose partner has at most ``top`` shingles."""

    def __init__(self, number: int, top: int, percent: int):
        self.top, self.percent = top, percent
        self.parts, self.spoilt = (3, 1) if top <= SMALL_SET else (1, 0)
        # A partition misses only if more than ``spoilt`` of its parts differ.
        bad = most_differences(top, top, percent) // (self.spoilt + 1)
        self.partitions = bad + 1 + int(bad * SPARE)
        n = self.partitions * self.parts
        self.edges = np.array([i * (1 << 64) // n for i in range(1, n)], dtype=np.uint64)
        chosen = list(combinations(range(self.parts), self.parts - self.spoilt))
        self.subsets = np.array([[p in c for p in range(self.parts)] for c in chosen], dtype=np.uint64).T
        salts = np.arange(self.partitions * len(chosen), dtype=np.uint64) + np.uint64(number << 40)
        self.salts = mix(salts).reshape(self.partitions, len(chosen))

    def signatures(self, shingles: np.ndarray, sums: np.ndarray) -> np.ndarray:
        cut = np.concatenate(([0], np.searchsorted(shingles, self.edges), [len(shingles)]))
        total = np.diff(sums[cut]).reshape(self.partitions, self.parts) @ self.subsets
        count = np.diff(cut).reshape(self.partitions, self.parts).astype(np.uint64) @ self.subsets
        found = mix(total ^ self.salts)
        # Subsets with few shingles match by chance. Each set leaves out as many
        # partitions as leave one that must match. Equal subsets rank equally, so
        # of two sets the one that asks for more keeps a match that both have.
        rank = (np.minimum(count, np.uint64(1 << 20)) << np.uint64(40)) | (found >> np.uint64(24))
        size = len(shingles)
        partner = min(self.top, size * 100 // self.percent)
        bad = most_differences(size, partner, self.percent) // (self.spoilt + 1)
        least = np.partition(rank.min(axis=1), self.partitions - bad - 1)[self.partitions - bad - 1]
        return found[rank >= least]


@cache
def bands(percent: int) -> tuple[list[int], list[Band]]:
    """Largest sizes of the bands (up to 2**40), and the bands made so far."""
    tops, size = [], 4.0
    while size < 1 << 40:
        size = max(size * BAND_STEP, size + 1)
        tops.append(int(size))
    return tops, []


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set: any two different sets of at least
    ``percent`` similarity have one in common. Sets so small that only equal
    ones are similar have none."""
    size = len(shingles)
    if 2 * size * 100 // percent * (100 - percent) < 100 + percent:
        return shingles[:0]
    tops, made = bands(percent)
    first = np.searchsorted(tops, size)
    last = np.searchsorted(tops, size * 100 // percent)  # its largest partner
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    while len(made) <= last:
        made.append(Band(len(made), tops[len(made)], percent))
    return np.concatenate([made[i].signatures(shingles, sums) for i in range(first, last + 1)])


def set_id(shingles: np.ndarray) -> int:
    """An id of the whole set, equal for equal sets."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each bit: two sketches
    differ in at most as many bits as the sets do in shingles."""
    bits = np.bincount((mix(shingles) >> np.uint64(40)).astype(np.int64) % (64 * WORDS_OF_BITS), minlength=64 * WORDS_OF_BITS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            yield key.as_py(), shingle_set(text.as_py(), width)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def shingle_digests(docs: DataFrame, width: int) -> DataFrame:
    """id, ``n_shingles`` and ``set_id`` (NULL for an empty set) of each row."""

    def digest(batches):
        schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
        rows = ((key, len(s), set_id(s) if len(s) else None) for key, s in _texts(batches, width))
        yield from _batches(rows, schema, 20_000)

    return docs.mapInArrow(digest, "id long, n_shingles long, set_id long")


def signature_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature`` and ``set_id`` of every set, each set once per task."""

    def sign(batches):
        seen: set[int] = set()
        for _, shingles in _texts(batches, width):
            if len(shingles) and (key := set_id(shingles)) not in seen:
                seen.add(key)
                # 48 bits keep chance matches rare, and less of them is moved.
                found = (signatures(shingles, percent) >> np.uint64(16)).view(np.int64)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), key))], ["signature", "set_id"]
                    )

    return docs.mapInArrow(_merged(sign), "signature long, set_id long")


def _merged(make, rows: int = 50_000):
    """Join small record batches into larger ones."""

    def run(batches):
        held, n = [], 0
        for batch in make(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def stored_sets(docs: DataFrame, width: int) -> DataFrame:
    """``set_id``, ``size``, ``shingles``, ``part`` (those in the first eighth
    of the hash range) and parity sketch of each row."""
    bits = [f"b{i}" for i in range(WORDS_OF_BITS)]

    def store(batches):
        schema = pa.schema(
            [("set_id", pa.int64()), ("size", pa.int64()), ("shingles", pa.list_(pa.int64())), ("part", pa.list_(pa.int64()))]
            + [(b, pa.int64()) for b in bits]
        )
        rows = (
            (set_id(s), len(s), s.view(np.int64), s[: np.searchsorted(s, np.uint64(1 << 61))].view(np.int64), *parity_sketch(s))
            for _, s in _texts(batches, width)
            if len(s)
        )
        yield from _batches(rows, schema, 500)

    return docs.mapInArrow(store, "set_id long, size long, shingles array<long>, part array<long>, " + ", ".join(f"{b} long" for b in bits))


def _apart(words: int = WORDS_OF_BITS) -> Column:
    """Number of bits in which the first words of the sketches of x and y differ."""
    return sum((F.bit_count(F.col(f"x.b{i}").bitwiseXOR(F.col(f"y.b{i}"))) for i in range(words)), F.lit(0))


def _can_link(percent: int, words: int = WORDS_OF_BITS) -> Column:
    """Whether sizes and sketches of sets x and y leave a link possible."""
    return _apart(words) * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _similar(pairs: DataFrame, sets: DataFrame, column: str, percent: int) -> DataFrame:
    """Those pairs of set ids that differ in few enough shingles of a column."""
    ends = small_side(snapshot(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "ends"))
    near = sets.select("set_id", "size", column).join(ends, "set_id", "left_semi")
    x, y = near.alias("x"), near.alias("y")
    apart = F.size(f"x.{column}") + F.size(f"y.{column}") - 2 * F.size(F.array_intersect(f"x.{column}", f"y.{column}"))
    return (
        pairs.join(x, F.col("a") == F.col("x.set_id"))
        .join(y, F.col("b") == F.col("y.set_id"))
        .filter(apart * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent))
        .select("a", "b")
    )


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of set ids whose sets are similar enough. Most
    others already differ too much in a part of their shingles, so whole sets
    travel for few pairs."""
    return _similar(snapshot(_similar(pairs, sets, "part", percent), "likely"), sets, "shingles", percent)


def spanning_links(sets: list[np.ndarray], right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what similar pairs join, none needless. Pairs are made
    of a set not marked ``right`` and one that is, or if none is, of any two."""
    if right.all():  # the other block is empty
        return []
    sizes = np.array([len(s) for s in sets])
    left = np.flatnonzero(~right)
    values, owner = np.concatenate([sets[i] for i in left]), np.repeat(left, sizes[left])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group, links = np.arange(len(sets)), []
    for j in np.flatnonzero(right) if right.any() else left:
        low = np.searchsorted(values, sets[j], "left")
        n = np.searchsorted(values, sets[j], "right") - low
        found = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(found, minlength=len(sets))
        for i in np.flatnonzero((both * (100 + percent) >= percent * (sizes + sizes[j])) & (group != group[j])):
            if group[i] != group[j]:
                group[group == group[i]] = group[j]
                links.append((int(i), int(j)))
    return links


def links_in_clusters(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between all sets of each cluster (``node``, ``component``).

    A cluster is dealt into blocks of bounded size, and every two blocks are
    compared in a task of their own, which returns spanning links only.
    """
    placed = sets.select("set_id", "size", "shingles").join(small_side(clusters), F.col("set_id") == F.col("node"))
    sizes = placed.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = placed.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt.select("component", "block", "set_id", "shingles", other.alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        found = [x.values.to_numpy() for x in lists]
        right = (table.column("block").to_numpy() > table.column("low").to_numpy())
        links = spanning_links(found, right, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return (
        pairs.withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("component", "low", "high")
        .applyInArrow(compare, "a long, b long")
    )


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, itself included.

    Two rows link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` in a hundred. A text of fewer words is
    one shingle; a NULL or wordless text has none and links with nothing.
    Equal sets always link, so repeated rows share a component. Ids are whole
    numbers; rows without an id form no group of their own (NULL component).
    Other columns are ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    digests = snapshot(shingle_digests(rows, width), "digests")
    first = digests.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"))

    # Sets that share a signature, each beside the first one and the one before.
    by_signature = Window.partitionBy("signature").orderBy("set_id")
    shared = snapshot(
        signature_rows(rows, width, percent)
        .withColumn("before", F.lag("set_id").over(by_signature))
        .withColumn("first", F.first("set_id").over(by_signature))
        .filter("set_id <> before and set_id <> first"),
        "shared",
    )
    pairs = shared.select(F.explode(F.array("first", "before")).alias("a"), F.col("set_id").alias("b")).distinct()
    wanted = shared.select(F.explode(F.array("set_id", "first")).alias("set_id")).distinct()
    wanted = snapshot(first.join(wanted, "set_id", "left_semi").select("id"), "wanted")
    sets = snapshot(stored_sets(rows.join(small_side(wanted), "id", "left_semi"), width), "sets")
    sketches = sets.drop("shingles")
    x, y = sketches.alias("x"), sketches.alias("y")
    pairs = snapshot(
        pairs.join(x, F.col("a") == F.col("x.set_id"))
        .join(y, F.col("b") == F.col("y.set_id"))
        .select(
            "a", "b", _can_link(percent).alias("likely"),
            # Roughly: half of their shingles in common, as far as bits can tell.
            (_apart() <= F.least((F.col("x.size") + F.col("y.size")) * 0.35, F.lit(20 * WORDS_OF_BITS))).alias("alike"),
        )
        .filter("likely or alike"),
        "pairs",
    )

    # Versions of one text may be very many, and most share signatures. They
    # are put in clusters, and a cluster is compared block by block.
    clusters = snapshot(components(pairs.filter("alike")), "clusters")
    links = links_in_clusters(sets, clusters, percent)

    # Sets of different clusters: those named beside each other above (all, if
    # at most three share a signature), and the rest of larger signatures.
    cluster = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    ends = [cluster.select(F.col("set_id").alias(c), F.col("cluster").alias(f"{c}_cluster")) for c in "ab"]
    named = pairs.filter("likely").join(ends[0], "a", "left").join(ends[1], "b", "left")
    named = named.filter("a_cluster is null or b_cluster is null or a_cluster <> b_cluster").select("a", "b")
    large = shared.groupBy("signature").agg(F.min("first").alias("first"), F.count("*").alias("n")).filter("n > 2")
    members = shared.select("signature", "set_id").join(large.select("signature"), "signature", "left_semi")
    members = members.union(large.select("signature", "first")).join(cluster, "set_id", "left")
    members = members.withColumn("cluster", F.coalesce("cluster", "set_id"))
    # Similar texts share many signatures. Of those with the same sets, one is enough.
    same = F.bit_xor(F.xxhash64("set_id")).alias("same"), F.count("*").alias("n")
    mixed = members.groupBy("signature").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"), *same).filter("low <> high")
    mixed = mixed.groupBy("same", "n").agg(F.min("signature").alias("signature"))
    # Half of each sketch is enough here and halves what is shuffled.
    half = small_side(sketches.select("set_id", "size", *[f"b{i}" for i in range(WORDS_OF_BITS // 2)]), 200_000)
    members = snapshot(members.join(mixed.select("signature"), "signature", "left_semi"), "members").join(half, "set_id")
    x, y = members.alias("x"), members.alias("y")
    across = x.join(
        y,
        (F.col("x.signature") == F.col("y.signature"))
        & (F.col("x.set_id") < F.col("y.set_id"))
        & (F.col("x.cluster") != F.col("y.cluster"))
        & _can_link(percent, WORDS_OF_BITS // 2),
    ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    across = named.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(across).distinct()
    groups = components(links.union(verified(snapshot(across, "across"), sets, percent)))

    lowest = (
        first.join(groups, F.col("set_id") == F.col("node"))
        .withColumn("least", F.min("id").over(Window.partitionBy("component")))
        .select("set_id", "least")
    )
    lowest = first.join(lowest, "set_id", "left").select("set_id", F.coalesce("least", "id").alias("least"))
    return digests.join(lowest, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )
