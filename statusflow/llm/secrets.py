"""Secrets in texts, and how widely each is copied over the corpus.

Every candidate keeps its place in the text. Its value's hash is counted over
all repositories and owners: a value that many owners publish is an example
from documentation, one that a single owner uses looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.llm.tables import small_side
from statusflow.session import snapshot

#: kind -> pattern of a match, pattern of its secret value (first group), and
#: the least number of characters of that value. Matches are found left to
#: right without overlap, then those with too short a value are dropped.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", r"^(.*)$", 20),
    "hex": (r"[0-9a-f]{24,}", r"^(.*)$", 24),
    "vendor": (
        r"gh[oprsu]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}",
        r"^(.*)$",
        1,
    ),
}
BASE_KINDS = ["assign", "access", "hex"]

# Marks set around matches; texts that hold them get another character of the
# same length in their place, which no pattern matches either.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ufffd"


def matches(text: Column, kind: str) -> Column:
    """All matches of one kind: structs of start, order of the kind, end
    (code points, end exclusive), kind and sha256 of the secret value."""
    pattern, value, least = PATTERNS[kind]
    order = list(PATTERNS).index(kind)
    marked = F.regexp_replace(text, f"({pattern})", f"{OPEN}$1{CLOSE}")
    empty = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string,sha256:string>>")

    def add(state: Column, part: Column) -> Column:
        match = F.substring_index(part, CLOSE, 1)
        secret = F.regexp_extract(match, value, 1)
        span = F.struct(
            state["at"].alias("start"),
            F.lit(order).alias("rank"),
            (state["at"] + F.length(match)).alias("end"),
            F.lit(kind).alias("kind"),
            F.sha2(secret, 256).alias("sha256"),
        )
        return F.struct(
            (state["at"] + F.length(part) - 1).alias("at"),
            F.when(F.length(secret) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    parts = F.split(marked, OPEN)
    start = F.struct(F.length(parts[0]).cast("long").alias("at"), empty.alias("spans"))
    found = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), start, add, lambda s: s["spans"])
    return F.when(F.contains(marked, F.lit(OPEN)), found).otherwise(empty)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``owner``, ``repository`` and ``spans``,
    all candidate secrets by start, then kind. NULL texts count as empty."""
    text = F.coalesce(docs[text_col], F.lit(""))
    clean = F.when(text.rlike(f"[{OPEN}{CLOSE}]"), F.translate(text, OPEN + CLOSE, OTHER * 2)).otherwise(text)
    rows = docs.select(docs[id_col], owner.cast("string").alias("owner"), repository.cast("string").alias("repository"), clean.alias("text"))
    spans = F.array_sort(F.concat(*[matches(F.col("text"), kind) for kind in PATTERNS]))
    return rows.select(id_col, "owner", "repository", spans.alias("spans"))


def secret_ownership(found: DataFrame) -> DataFrame:
    """Per secret value of ``find_secrets``: numbers of distinct repositories
    and owners. Counted in two steps, so a value copied into most repositories
    is combined before it is brought together. NULL owners count as one."""
    each = found.select("owner", "repository", F.explode("spans.sha256").alias("sha256"))
    per_owner = each.distinct().groupBy("sha256", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("sha256").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    example_owners: int = 3,
) -> DataFrame:
    """Per row of ``docs``: its id, ``spans`` (see ``matches``) and those
    split into ``live`` (fewer than ``example_owners`` distinct owners publish
    the value) and ``examples``. NULL, empty and clean texts have empty
    arrays; rows with one id are kept apart; other columns are ignored."""
    found = find_secrets(docs, owner, repository, id_col, text_col)
    found = snapshot(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    copied = secret_ownership(found).filter(F.col("n_owners") >= example_owners).select("sha256")
    copied = small_side(snapshot(copied, "copied-secrets"))
    examples = (
        found.select("row", F.explode("spans").alias("span"))
        .withColumn("sha256", F.col("span.sha256"))
        .join(copied, "sha256", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("sha256").alias("shared"))
    )
    shared = F.coalesce("shared", F.array().cast("array<string>"))
    return found.join(examples, "row", "left").select(
        id_col,
        "spans",
        F.filter("spans", lambda s: ~F.array_contains(shared, s["sha256"])).alias("live"),
        F.filter("spans", lambda s: F.array_contains(shared, s["sha256"])).alias("examples"),
    )
