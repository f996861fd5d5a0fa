"""Conversations rebuilt from messages that quote what they answer.

Each line's quote level is read from its ``>`` marks. What a message quotes
is normalised, hashed and joined to the latest earlier message with that
text; following those links gives each conversation, in reply order, with
quotes taken out. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statusflow.session import snapshot

MARKS = r"^(?:[ \t]?>)+[ \t]?"
#: A line that introduces a quote, in English, German, French and Spanish.
INTRODUCTION = r"(?i)(?:\bwrote|\bschrieb.*|\ba écrit|\bescribió)\s*:\s*$"


def _plain(text: Column) -> Column:
    """A text in lower case without its quote marks and white space."""
    return F.lower(F.translate(text, "> \t\n\x0b\f\r", ""))


def _key(text: Column) -> Column:
    """Hash of a plain text; NULL if blank."""
    return F.when(_plain(text) != "", F.xxhash64(_plain(text)))


def _lines(text: Column) -> Column:
    """Quote ``level`` and ``line`` without its marks, for each line of a text."""
    cut = F.transform(
        F.split(F.translate(F.coalesce(text, F.lit("")), "\r", ""), "\n"),
        lambda line: F.struct(line.alias("whole"), F.regexp_replace(line, MARKS, "").alias("line")),
    )

    def level(x: Column) -> Column:
        marks = x["whole"].substr(F.lit(1), F.length(x["whole"]) - F.length(x["line"]))
        return F.length(F.translate(marks, " \t", ""))

    return F.transform(cut, lambda x: F.struct(level(x).alias("level"), x["line"].alias("line")))


def parsed(messages: DataFrame, id_col: str, time_col: str, text_col: str) -> DataFrame:
    """``id``, ``at``, the message's own ``text``, the keys it can be quoted
    by, and the keys of what it quotes, best first."""
    rows = messages.select(
        F.col(id_col).alias("id"), F.col(time_col).alias("at"), F.col(text_col).alias("whole"), _lines(F.col(text_col)).alias("lines")
    )

    def pick(keep) -> Column:
        return F.transform(F.filter("lines", keep), lambda x: x["line"])

    unquoted = pick(lambda x: x["level"] == 0)
    answer = pick(lambda x: (x["level"] == 0) & ~x["line"].rlike(INTRODUCTION))
    parts = rows.select(
        "id",
        "at",
        "whole",
        F.when(F.exists("lines", lambda x: x["level"] > 0), answer).otherwise(unquoted).alias("own"),
        "lines",
    )
    levels = F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda x: x["level"]), lambda n: n > 0)))

    def passage(level: Column) -> Column:
        below = F.filter("lines", lambda x: x["level"] >= level)
        direct = F.filter(below, lambda x: (x["level"] == level) & ~x["line"].rlike(INTRODUCTION))
        return F.struct(*[F.transform(x, lambda y: y["line"]).alias(name) for x, name in ((below, "below"), (direct, "direct"))])

    def passage_keys(x: Column) -> Column:
        longest = F.array_max(F.transform(x["direct"], lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))))["s"]
        return F.array(
            _key(F.array_join(x["below"], "\n")),  # all of it, with what it quoted
            _key(F.array_join(x["direct"], "\n")),  # what its author wrote
            _key(longest),  # a part of that
        )

    own_lines = F.filter(F.transform("own", _plain), lambda s: s != "")
    return parts.select(
        "id",
        "at",
        F.trim(F.array_join("own", "\n")).alias("text"),
        F.array_compact(
            F.array_distinct(
                F.concat(F.array(_key(F.col("whole")), _key(F.array_join("own", "\n"))), F.transform(own_lines, lambda s: F.xxhash64(s)))
            )
        ).alias("keys"),
        F.flatten(F.transform(F.transform(levels, passage), passage_keys)).alias("quoted"),
    )


def quoted_messages(messages: DataFrame, slice_seconds: int) -> DataFrame:
    """``id`` and ``parent`` of each message that quotes an earlier one.

    A text may be posted very often, so a key's messages are searched one
    slice of time at a time; only the last message of each slice is carried
    on to the slices after it.
    """
    posts = messages.select(F.explode("keys").alias("key"), "at", F.lit(1).alias("post"), "id", F.lit(None).cast("int").alias("rank"))
    asked = messages.select(F.posexplode("quoted").alias("rank", "key"), "at", F.lit(0).alias("post"), "id")
    events = posts.unionByName(asked.filter("key is not null")).withColumn(
        "slice", F.floor(F.unix_timestamp("at") / slice_seconds)
    )
    events = snapshot(events, "quote-events")
    posted = F.when(F.col("post") == 1, F.struct("at", "id"))
    ends = events.groupBy("key", "slice").agg(F.max(posted).alias("end"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "slice", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    # At one instant questions come before posts: only earlier messages count.
    inside = Window.partitionBy("key", "slice").orderBy("at", "post", "id").rowsBetween(Window.unboundedPreceding, -1)
    answered = events.withColumn("near", F.last(posted, ignorenulls=True).over(inside)).filter("post = 0")
    found = answered.join(carried, ["key", "slice"]).withColumn("parent", F.coalesce("near", "carried"))
    best = found.filter("parent is not null").groupBy("id").agg(F.min(F.struct("rank", "parent")).alias("best"))
    return best.select("id", F.col("best.parent.id").alias("parent"))


def _roots(links: DataFrame) -> DataFrame:
    """``id``, ``parent``, ``root`` and ``depth``: each pass doubles the number
    of links followed, and takes only messages that have not met their root."""
    first = F.col("parent").isNull()
    now = links.select("id", "parent", F.coalesce("parent", "id").alias("root"), (~first).cast("int").alias("depth"), first.alias("done"))
    now = snapshot(now, "replies")
    done, left = now.filter("done"), now.filter("not done")
    while not left.isEmpty():
        above = done.union(left).select(
            F.col("id").alias("up"), F.col("root").alias("top"), F.col("depth").alias("more"), F.col("done").alias("met")
        )
        moved = left.join(above, F.col("root") == F.col("up")).select(
            "id", "parent", F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("met").alias("done")
        )
        moved = snapshot(moved, "replies")
        done, left = done.union(moved.filter("done")), moved.filter("not done")
    return done.drop("done")


def link_conversations(
    messages: DataFrame,
    id_col: str = "message_id",
    time_col: str = "sent_at",
    text_col: str = "text",
    slice_seconds: int = 86_400,
) -> DataFrame:
    """Per message: its id, ``conversation_id`` (id of its first message),
    ``turn`` (place in the conversation, from 0), ``parent_id`` (the message
    it answers), ``depth`` (number of messages above it) and its own ``text``.

    A message answers the latest earlier one that holds what it quotes: its
    whole text, else what its author wrote, else one line of that; if no such
    message is known, the same holds for the next deeper quote. Messages that
    quote nothing known start a conversation. NULL texts count as empty;
    of rows that share an id one is kept; rows without an id or time are left
    out, as they have no place in an order. Other columns are ignored.
    """
    rows = messages.filter(messages[id_col].isNotNull() & messages[time_col].isNotNull())
    rows = snapshot(parsed(rows.dropDuplicates([id_col]), id_col, time_col, text_col), "messages")
    parents = quoted_messages(rows, slice_seconds)
    tree = _roots(rows.select("id").join(parents, "id", "left"))
    placed = rows.select("id", "at", "text").join(tree, "id").withColumn("slice", F.floor(F.unix_timestamp("at") / slice_seconds))
    # Turns are numbered within slices of time, after all earlier slices.
    before = Window.partitionBy("root").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("root", "slice").agg(F.count("*").alias("n"))
    starts = sizes.select("root", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("root", "slice").orderBy("at", "id")
    return placed.join(starts, ["root", "slice"]).select(
        F.col("id").alias(id_col),
        F.col("root").alias("conversation_id"),
        (F.col("start") + F.row_number().over(within) - 1).alias("turn"),
        F.col("parent").alias("parent_id"),
        "depth",
        "text",
    )
