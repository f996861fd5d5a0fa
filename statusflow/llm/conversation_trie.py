"""A prefix trie of conversations: how many share their first turns, and how
much text that sharing saves when common beginnings are processed once.

Turns are hashed in blocks of fixed length. A prefix is identified by the
exclusive or of one hash per position and turn, which can be built up from whole
blocks as well as from single turns. So conversations are first grouped by the
blocks they pass through; equal blocks are from then on one row, however many
conversations share them. A block that is the only one after its prefix is a
plain chain of nodes. Only where several blocks follow the same prefix are their
turns grouped one by one to find where they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statusflow.session import snapshot

BLOCK = 4  # turns hashed together
CHUNK = 1024  # blocks, or nodes, of one conversation that are chained in one task
PREFIX = ["h1", "h2"]  # the hash of a prefix; both are 0 for the empty one
BEFORE = ["before1", "before2"]
EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1, NULL ``turn`` first, then
    by turn, role and text, with a digest of role and text and the text's bytes.
    NULL roles and texts count as empty. Repeated rows are turns of their own.

    Takes conv_id, turn, role and text; returns conv_id, position, digest and
    n_bytes. A very long conversation is numbered in several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # A beginning of role and text is enough to deal rows into ordered ranges.
    start = F.substring(F.concat("role", F.lit("\0"), "text"), 1, 48)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    placed = (
        rows.repartitionByRange(*order, start)
        .sortWithinPartitions(*order, "role", "text")
        .select(
            "conv_id",
            F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("digest"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    placed = snapshot(placed, "ordered-turns")
    pieces = placed.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    position = F.col("row") - F.col("first") + F.col("offset") + 1
    return placed.join(pieces, ["conv_id", "part"]).select("conv_id", position.alias("position"), "digest", "n_bytes")


def _xor(column: str) -> Column:
    return F.bit_xor(column)


def _paths(numbered: DataFrame) -> DataFrame:
    """One row per conversation and block: the hashes of the prefixes before and
    after it, and its turns."""
    block = F.floor((F.col("position") - 1) / BLOCK)
    turn = F.struct(
        "position",
        F.xxhash64("position", "digest").alias("t1"),
        F.xxhash64("digest", "position", F.lit("second")).alias("t2"),
        "n_bytes",
    )
    turns = numbered.select("conv_id", block.alias("block"), turn.alias("turn"))
    blocks = turns.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), _xor("turn.t1").alias("b1"), _xor("turn.t2").alias("b2")
    )
    # Chain the blocks of a conversation: within stretches, then over stretches.
    blocks = blocks.withColumn("stretch", F.floor(F.col("block") / CHUNK))
    within = Window.partitionBy("conv_id", "stretch").orderBy("block")
    blocks = blocks.withColumns({"r1": _xor("b1").over(within), "r2": _xor("b2").over(within)})
    stretches = blocks.groupBy("conv_id", "stretch").agg(_xor("b1").alias("s1"), _xor("b2").alias("s2"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    stretches = stretches.select(
        "conv_id", "stretch", *[F.coalesce(_xor(c).over(earlier), zero).alias(o) for c, o in (("s1", "o1"), ("s2", "o2"))]
    )
    after = [F.col(f"r{i}").bitwiseXOR(F.col(f"o{i}")) for i in (1, 2)]
    before = [a.bitwiseXOR(F.col(f"b{i}")) for i, a in enumerate(after, 1)]
    return blocks.join(stretches, ["conv_id", "stretch"]).select(
        "conv_id", "block", "turns", *[c.alias(n) for c, n in zip([*before, *after], [*BEFORE, *PREFIX])]
    )


def _turn_nodes(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """A row for every turn of each block: the prefix that ends with it, the
    prefix before it, and the columns ``kept``."""
    start = F.struct(*[F.col(c).alias(c) for c in (*BEFORE, *PREFIX)], F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"))

    def step(done: Column, turn: Column) -> Column:
        last = F.when(F.size(done) > 0, F.element_at(done, -1))
        h1, h2 = [F.coalesce(last[h], F.col(b)) for h, b in zip(PREFIX, BEFORE)]
        node = F.struct(
            h1.alias("before1"),
            h2.alias("before2"),
            h1.bitwiseXOR(turn["t1"]).alias("h1"),
            h2.bitwiseXOR(turn["t2"]).alias("h2"),
            turn["position"].alias("depth"),
            turn["n_bytes"].alias("n_bytes"),
        )
        return F.concat(done, F.array(node))

    none = F.filter(F.array(start), lambda _: F.lit(False))
    nodes = F.aggregate("turns", none, step)
    return blocks.select(*kept, F.explode(nodes).alias("node")).select(*kept, "node.*")


def _refined(blocks: DataFrame, sums: list[str]) -> DataFrame:
    """Nodes of the trie from distinct blocks, with ``sums`` added up and the
    smallest ``first`` conversation."""
    kept = ["first", *sums]
    chains = _turn_nodes(blocks.filter("alone"), kept)
    parting = _turn_nodes(blocks.filter("not alone"), kept)
    merged = parting.groupBy(*PREFIX).agg(
        F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in sums],
        *[F.first(c).alias(c) for c in (*BEFORE, "depth", "n_bytes")],
    )
    return chains.unionByName(merged)


def _from_here_on(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``nodes`` with, for each of ``columns``, its sum over the node and the
    deeper ones of the same owner, as ``<column>_on``."""
    nodes = nodes.withColumn("stretch", F.floor(F.col("depth") / CHUNK))
    within = Window.partitionBy("first", "stretch").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    deeper = Window.partitionBy("first").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    stretches = nodes.groupBy("first", "stretch").agg(*[F.sum(c).alias(c) for c in columns])
    stretches = stretches.select("first", "stretch", *[F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"{c}_deeper") for c in columns])
    nodes = nodes.withColumns({f"{c}_on": F.sum(c).over(within) for c in columns}).join(stretches, ["first", "stretch"])
    return nodes.withColumns({f"{c}_on": F.col(f"{c}_on") + F.col(f"{c}_deeper") for c in columns})


def ends_hashes(ends: DataFrame) -> DataFrame:
    """For each prefix the SHA-256 of the ids of the conversations that end with
    it, ascending and joined by commas. The ids of one prefix are ordered and
    joined in several tasks; only the joined pieces meet."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, int], list[int]] = {}
            for h1, h2, conv in zip(*[c.to_pylist() for c in batch.columns]):
                rows.setdefault((h1, h2), []).append(conv)
            columns = zip(*[(h1, h2, ids[0], ",".join(map(str, ids))) for (h1, h2), ids in rows.items()])
            names = [*PREFIX, "from", "ids"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(node: tuple[int, int], state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"h1": [node[0]], "h2": [node[1]], "ends_sha256": [state.hexdigest()]})

        node, state = None, None
        for batch in batches:
            for h1, h2, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (h1, h2) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    yield made(node, state)
                node, state = (h1, h2), hashlib.sha256(ids.encode())
        if node is not None:
            yield made(node, state)

    ordered = ends.select(*PREFIX, "conv_id").repartitionByRange(*PREFIX, "conv_id").sortWithinPartitions(*PREFIX, "conv_id")
    pieces = ordered.mapInArrow(join, "h1 long, h2 long, from long, ids string")
    pieces = pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "from")
    return pieces.mapInArrow(digest, "h1 long, h2 long, ends_sha256 string")


def prefix_trie(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``numbered`` holds the turns as :func:`number_turns` gives them;
    ``conversations`` names each conversation once as conv_id, those without
    turns included. A node is a distinct sequence of first turns, the root the
    empty one. It has the columns

    * conv_id: its smallest conversation; with ``depth``, that names the node,
    * parent_conv_id: the same of the node one turn shorter (NULL at the root),
    * n_convs, n_children, n_leaves: conversations that start with it, nodes one
      turn longer, and nodes below or at it that none continues,
    * saved_bytes: bytes of text not repeated if every turn below or at it is
      stored once,
    * ends_sha256: hash of the ids of the conversations that end with it.

    No conversations give no rows.
    """
    paths = snapshot(_paths(numbered), "conversation-blocks")
    blocks = paths.groupBy(*PREFIX).agg(
        F.count("conv_id").alias("n_convs"),
        F.min("conv_id").alias("first"),
        *[F.first(c).alias(c) for c in ("turns", *BEFORE)],
    )
    blocks = snapshot(blocks, "distinct-blocks")
    single = blocks.groupBy(*BEFORE).agg(F.count("first").alias("n"), F.min(F.struct(*PREFIX)).alias("only")).filter("n = 1")
    single = single.select("only.*", F.lit(True).alias("single"))
    blocks = blocks.join(single, PREFIX, "left").withColumn("alone", F.coalesce("single", F.lit(False))).drop("single")
    blocks = snapshot(blocks, "marked-blocks")

    zero = F.lit(0).cast("long")
    everyone = conversations.agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("first")).filter("n_convs > 0")
    root = everyone.select(
        "first", "n_convs", *[F.lit(None).cast("long").alias(c) for c in BEFORE], *[zero.alias(c) for c in (*PREFIX, "depth", "n_bytes")]
    )
    nodes = snapshot(_refined(blocks, ["n_convs"]).unionByName(root), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(*[F.col(b).alias(h) for b, h in zip(BEFORE, PREFIX)])
    nodes = nodes.join(children.agg(F.count("first").alias("n_children")), PREFIX, "left").fillna(0, "n_children")

    # A node belongs to its smallest conversation. What a conversation owns is
    # the last stretch of its path, so the sum below a node is what its owner has
    # from there on, and all that the other conversations through it own.
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    leaf = (F.col("n_children") == 0).cast("long")
    nodes = snapshot(_from_here_on(nodes.withColumns({"saved": saved, "leaf": leaf}), ["saved", "leaf"]), "owned-nodes")
    owners = nodes.groupBy("first").agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("all_leaves"))
    owners = snapshot(owners.withColumnRenamed("first", "conv_id"), "owners")
    sums = ["all_saved", "all_leaves"]
    through = paths.select("conv_id", *PREFIX).join(owners, "conv_id").groupBy(*PREFIX).agg(*[F.sum(c).alias(c) for c in sums])
    below = _refined(blocks.join(through, PREFIX, "left").fillna(0, sums), sums).select(*PREFIX, *sums)
    below = below.unionByName(owners.agg(*[F.sum(c).alias(c) for c in sums]).select(*[zero.alias(c) for c in PREFIX], *sums))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("block", *PREFIX)).alias("end")).select("conv_id", "end.h1", "end.h2")
    ends = conversations.join(last, "conv_id", "left").fillna(0, PREFIX)

    parents = nodes.select(*[F.col(h).alias(b) for h, b in zip(PREFIX, BEFORE)], F.col("first").alias("parent_conv_id"))
    whole = owners.withColumnRenamed("conv_id", "first")
    return (
        nodes.join(below, PREFIX)
        .join(whole.withColumnsRenamed({"all_saved": "own_saved", "all_leaves": "own_leaves"}), "first")
        .join(ends_hashes(ends), PREFIX, "left")
        .join(parents, BEFORE, "left")
        .select(
            F.col("first").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.col("all_leaves") - F.col("own_leaves") + F.col("leaf_on")).alias("n_leaves"),
            (F.col("all_saved") - F.col("own_saved") + F.col("saved_on")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.lit(EMPTY_HASH)).alias("ends_sha256"),
        )
    )
