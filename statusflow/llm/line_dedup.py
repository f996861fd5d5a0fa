"""Repeated and nearly repeated lines of a corpus, removed after the first.

The edits allowed grow with a line's length. Lines within them are found by
blocks: a line cut into one block more than the edits allowed keeps a block
whole in any line within that distance. The blocks of each line are indexed;
other lines probe with the substrings that can match them, and pairs that
meet are verified by their edit distance. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.llm.tables import small_side
from statusflow.session import snapshot

CHARS_PER_EDIT = 20  # a line may differ by one edit in so many characters
BUSY = 64  # lines with a block in common that are first compared with one of them
MOST_WORDS = 24  # as a power of two: at most 128 MB of bits tell which blocks there are
MIN_CHARS = 30  # shorter lines recur by chance, and go only together with a neighbour


def allowed_edits(length: Column, edits: int, chars_per_edit: int | None) -> Column:
    """One edit in so many characters, but at least ``edits``."""
    return F.greatest(F.lit(edits), F.floor(length / chars_per_edit).cast("int")) if chars_per_edit else F.lit(edits)


def length_class(length: Column, edits: int, chars_per_edit: int | None) -> Column:
    """Struct of the smallest length (``low``) of the class a length is in, the
    most ``edits`` allowed there, and the ``size`` of its blocks. A class is at
    least as wide as its edits, so lines that near are in it or the next."""
    step = F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(length)) - 4, F.lit((edits - 1).bit_length())))
    low = (length - length % step).cast("int")
    most = allowed_edits(low + step - 1, edits, chars_per_edit)
    size = F.greatest(F.floor(low / (most + 1)).cast("int"), F.lit(1))
    return F.struct(low.alias("low"), most.alias("edits"), size.alias("size"))


def block_keys(lines: DataFrame, edits: int, chars_per_edit: int | None, probe: bool) -> DataFrame:
    """``line_id``, ``length`` and ``key`` of each line's own blocks, or of all
    substrings that can equal a block of a line as long or shorter, within the
    edits allowed for that line.

    Half of the blocks are counted from the start of the line and half from
    its end, as one of the halves has at most half of the edits. There some
    block is whole that has as many edits before it as blocks, and so is
    shifted by no more than its number.

    Each level is exploded into rows, which Spark compiles; the same as nested
    array functions takes several times as long.
    """
    length, i = F.col("length"), F.col("i")
    own = length_class(length, edits, chars_per_edit)
    kinds = F.array(own)
    if probe:
        shorter = own["low"] - 1  # the longest line of the class below
        near = (shorter > 0) & (length - shorter <= allowed_edits(shorter, edits, chars_per_edit))
        below = length_class(F.greatest(shorter, F.lit(1)), edits, chars_per_edit)
        kinds = F.when(near, F.array(own, below)).otherwise(kinds)
    ends = F.array(*[F.struct(F.lit(side).alias("side"), x.alias("text")) for side, x in enumerate([F.col("line"), F.reverse("line")])])
    rows = lines.select("line_id", "length", F.explode(ends).alias("end")).select("*", F.explode(kinds).alias("kind"))
    rows = rows.select("line_id", "length", "end.*", "kind.*")
    last = F.floor((F.col("edits") - 1 + F.col("side")) / 2).cast("int")
    rows = rows.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    # With very many blocks the ranges of their shifts overlap: then each
    # substring counts once, for any block.
    many = F.col("edits") > 32
    down = F.when(many, F.least(i, F.floor(F.col("size") / 2).cast("int"))).otherwise(i) if probe else F.lit(0)
    up = F.when(i == F.col("last"), i).otherwise(down) if probe else F.lit(0)
    piece = F.substring("text", i * F.col("size") + 1 - down, F.col("size") + down + up)
    rows = rows.select("line_id", "length", "low", "side", "size", F.when(many, -1).otherwise(i).alias("block"), (down + up).alias("shifts"), piece.alias("piece"))
    # The piece is no longer than its shifts allow; naming it here has it cut once for all of them.
    shifts = F.greatest("shifts", F.length("piece") - F.col("size"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), shifts)).alias("shift"))
    key = F.xxhash64("low", "side", "block", F.substring("piece", F.col("shift") + 1, F.col("size")))
    return rows.select("line_id", "length", key.alias("key"))


def without_lone_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, and with
    all others: a bit for each hash of a key is sent to every executor."""
    words = 1 << min(MOST_WORDS, max(9, (keys.count() // 8).bit_length()))  # of 64 bits, about eight for a key
    word = F.col("key").bitwiseAND(words - 1)
    bit = F.shiftrightunsigned("key", 58).cast("int")
    bits = keys.select(word.alias("word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int))").alias("bits"))
    bits = bits.union(keys.sparkSession.range(words).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    pages = bits.groupBy(F.shiftright("word", 9).alias("page")).agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))
    place = word.bitwiseAND(511).cast("int")
    found = rows.withColumn("page", F.shiftright(word, 9)).join(F.broadcast(pages), "page")
    return found.filter(F.getbit(F.get("words", place), bit) == 1).select(rows.columns)


def without_shared_ends(left: Column, right: Column) -> Column:
    """Struct of ``left`` and ``right`` without the start and the end they
    have in common, which no least edit touches. Steps of halving size take
    off an end of any length under 2**21 characters; more is merely kept."""
    steps = F.array(*[F.lit(1 << k) for k in range(20, -1, -1)])

    def shorter(state: Column, n: Column, front: bool) -> Column:
        x, y = state["left"], state["right"]
        if front:
            same = F.substring(x, F.lit(1), n) == F.substring(y, F.lit(1), n)
            cut = [F.substring(s, n + 1, F.length(s)) for s in (x, y)]
        else:
            same = F.right(x, n) == F.right(y, n)
            cut = [F.left(s, F.length(s) - n) for s in (x, y)]
        fits = F.least(F.length(x), F.length(y)) >= n
        return F.when(fits & same, F.struct(cut[0].alias("left"), cut[1].alias("right"))).otherwise(state)

    start = F.struct(left.alias("left"), right.alias("right"))
    ahead = F.aggregate(steps, start, lambda state, n: shorter(state, n, True))
    return F.aggregate(steps, ahead, lambda state, n: shorter(state, n, False))


def within_edits(left: Column, right: Column, edits: Column | int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and
    substitutions apart."""
    limit = F.lit(edits) if isinstance(edits, int) else edits
    return F.call_function("levenshtein", left, right, limit) >= 0


def split_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``id``, ``place`` and ``line`` of every line long enough to compare."""
    rows = docs.select(docs[id_col].alias("id"), F.posexplode(F.split(docs[text_col], "\n")).alias("place", "line"))
    return rows.filter((F.length("line") >= min_chars) & F.col("line").rlike(r"\S"))


def repeated_short_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``id`` and ``place`` of short lines that stood beside the same line
    before. Blank lines are passed over."""
    lines = F.transform(F.split(docs[text_col], "\n"), lambda line, i: F.struct(i.alias("place"), line.alias("line")))
    rows = docs.select(docs[id_col].alias("id"), F.filter(lines, lambda x: x["line"].rlike(r"\S")).alias("lines"))
    after = F.transform("lines", lambda x, i: F.struct(x.alias("x"), F.get("lines", i + 1).alias("y")))
    both = rows.select("id", F.explode(after).alias("two")).select("id", "two.x", "two.y")
    both = both.filter(F.col("y").isNotNull() & (F.least(F.length("x.line"), F.length("y.line")) < min_chars)).select(
        "id",
        F.col("x.place").alias("at"),
        F.xxhash64("x.line", F.lit("\n"), "y.line").alias("key"),
        F.transform(F.filter(F.array("x", "y"), lambda x: F.length(x["line"]) < min_chars), lambda x: x["place"]).alias("places"),
    )
    both = snapshot(both, "neighbours")
    first = both.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = small_side(snapshot(first.select("key", "first"), "repeated-neighbours"))
    return both.join(first, "key").filter("id <> first.id or at <> first.at").select("id", F.explode("places").alias("place"))


def within_limit(lines: DataFrame, pairs: DataFrame, edits: int, chars_per_edit: int | None) -> DataFrame:
    """Those ``pairs`` of line ids ``a``, ``b`` whose lines are near enough."""
    wanted = small_side(snapshot(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-ids"))
    texts = lines.join(wanted, "line_id", "left_semi").select("line_id", "line")
    texts = snapshot(texts.withColumn("most", allowed_edits(F.length("line"), edits, chars_per_edit)), "line-texts")
    left = texts.select(F.col("line_id").alias("a"), F.col("line").alias("left"), F.col("most").alias("left_most"))
    right = texts.select(F.col("line_id").alias("b"), F.col("line").alias("right"), F.col("most").alias("right_most"))
    rest = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.least("left_most", "right_most").alias("most"), without_shared_ends(F.col("left"), F.col("right")).alias("rest")
    )
    return rest.filter(within_edits(F.col("rest.left"), F.col("rest.right"), F.col("most"))).select("a", "b")


def near_pairs(lines: DataFrame, edits: int, chars_per_edit: int | None = None, later: bool = False) -> DataFrame:
    """Ids ``a``, ``b`` of different lines within ``edits`` of each other, or
    one edit in ``chars_per_edit`` characters of the shorter if that is more.
    ``lines``: ``line_id``, ``line``, and with ``later`` their place ``at``.

    Then only as many pairs are needed as show which lines have an earlier one
    near. Many lines may be made from one template: those with a block in common
    are first compared with the earliest of them, and two lines for which that
    has found an earlier one are not compared with each other.
    """
    limits = edits, chars_per_edit
    lines = lines.withColumn("length", F.length("line"))
    own = block_keys(lines, *limits, probe=False)
    blocks = snapshot(own.groupBy("key").agg(F.count("*").alias("n")), "blocks")
    # A text of one repeated character has the same key many times.
    probes = without_lone_keys(block_keys(lines, *limits, probe=True), blocks).repartition("key").distinct()
    found = None
    if later:
        busy = snapshot(blocks.filter(F.col("n") > BUSY).select("key"), "busy-blocks")
        if not busy.isEmpty():
            members = snapshot(own.select("key", "line_id").join(small_side(busy), "key"), "busy-lines")
            placed = members.join(lines.select("line_id", "at"), "line_id")
            first = placed.groupBy("key").agg(F.min(F.struct("at", "line_id")).alias("first")).select("key", F.col("first.line_id").alias("a"))
            pairs = members.join(first, "key").select("a", F.col("line_id").alias("b")).filter("a <> b").distinct()
            found = snapshot(within_limit(lines, snapshot(pairs, "template-pairs"), *limits), "template-lines")
            known = small_side(snapshot(found.select(F.col("b").alias("line_id"), F.lit(True).alias("known")).distinct(), "known-lines"))
            own, probes = own.join(known, "line_id", "left"), probes.join(known, "line_id", "left")
    x, y = own.alias("x"), probes.alias("y")
    most = allowed_edits(F.least("x.length", "y.length"), *limits)
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.line_id") != F.col("y.line_id")) & (F.abs(F.col("x.length") - F.col("y.length")) <= most)
    if found is not None:
        meet = meet & (F.col("x.known").isNull() | F.col("y.known").isNull())
    low, high = F.least("x.line_id", "y.line_id"), F.greatest("x.line_id", "y.line_id")
    pairs = snapshot(x.join(y, meet).select(low.alias("a"), high.alias("b")).distinct(), "line-pairs")
    near = within_limit(lines, pairs, *limits)
    return near if found is None else near.union(found)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, edits: int, min_chars: int) -> DataFrame:
    """``id`` and ``places`` of the lines of each document to remove."""
    # Texts stay where they are: copies are counted by the hashes of lines.
    lines = split_lines(docs, id_col, text_col, min_chars).withColumns({"line_id": F.xxhash64("line"), "at": F.struct("id", "place")})
    copied = lines.groupBy("line_id").agg(F.min("at").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copied = small_side(snapshot(copied.select("line_id", "first"), "copied-lines"))
    marked = lines.join(copied, "line_id", "left")
    once = marked.filter("first is null or at = first").select("line_id", "line", "at")
    # A line goes if one within the distance comes earlier in the corpus.
    pairs = snapshot(near_pairs(once, edits, CHARS_PER_EDIT, later=True), "near-pairs")
    ends = small_side(snapshot(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "near-ends"))
    order = snapshot(once.select("line_id", "at").join(ends, "line_id", "left_semi"), "near-places")
    both = pairs.join(order.select(F.col("line_id").alias("a"), F.col("at").alias("left")), "a").join(
        order.select(F.col("line_id").alias("b"), F.col("at").alias("right")), "b"
    )
    later = both.select(F.when(F.col("left") < F.col("right"), F.col("b")).otherwise(F.col("a")).alias("line_id")).distinct()
    later = small_side(snapshot(later.withColumn("near", F.lit(True)), "near-lines"))
    hits = marked.select("id", "place", "line_id", "at", "first").join(later, "line_id", "left").filter("near or at <> first")
    hits = hits.select("id", "place").union(repeated_short_lines(docs, id_col, text_col, min_chars))
    return hits.groupBy("id").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with later copies and near copies of lines taken out of the
    text, and the columns ``n_lines`` and ``n_removed`` added (or replaced).

    A line of at least ``min_chars`` characters goes if an equal or similar one
    (at most one edit in ``CHARS_PER_EDIT`` characters of the shorter, or
    ``edits`` if that is more) comes earlier: in a row with a smaller id,
    or higher up in the same text. A shorter line goes if it and the line before
    or after it, blank ones aside, stand together earlier; with ``min_chars`` 1
    there are no such lines, and each is compared by itself. Rows that share an id
    count as one document, so a repeated row loses no line to its copy. NULL
    texts stay NULL, with no lines; a text may end up empty. Rows without an
    id are compared with nothing and stay as they are.
    """
    places = snapshot(repeated_lines(docs.filter(docs[id_col].isNotNull()), id_col, text_col, edits, min_chars), "removals")
    gone = small_side(places, 200_000).select(F.struct("id", "places").alias("_gone"))
    rows = docs.drop("n_lines", "n_removed").join(gone, docs[id_col] == F.col("_gone.id"), "left")
    removed = F.greatest(F.size("_gone.places"), F.lit(0))
    lines = F.split(text_col, "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone.places", i)), "\n")
    return rows.select(
        *[F.when(removed > 0, left).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.greatest(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        removed.cast("long").alias("n_removed"),
    )
