"""Applying many roster files in arrival order as one distributed job.

Run after run, the job only ever changes a key through records of that key,
and what a run does to a key depends only on the key's state before the run,
the file's sponsor and the flags of the file's records for that key. So the
sequence of runs factors into one small state machine per key, evaluated
over that key's files in arrival order.

Per key and file the records fold to an *event*: whether the key belongs to
the file's sponsor, and whether any record has a termination flag (T), a
NULL flag (N) or any other flag (O). On a key's state before the event the
status rules give the change set and the state after it. After a key's
first event its status is always one of claimed, unclaimed, terminated or
NULL, and on those four states every event acts as one of

* a constant (the state after is fixed),
* the identity (a file of plain flags leaves a carried status alone), or
* a toggle (T and N together: terminated goes to NULL, anything else to
  terminated).

So the state before any event is the value of the last constant before it
(the key's first event counts as one, its output computed exactly from the
stored state) toggled once per toggle event in between. Such "set, then
toggle k times" functions compose associatively, so the running composite
is taken with window aggregates over a key's events: no per-row Python. A key
has at most one event per file, however often the file repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import JOB_CREATED_BY, KEY, STATE_COLUMNS, TERMINATION_VALUES
from ..sources.stores import RUN_BATCH, RUN_DATE, RUN_EVENT, run_month

# State codes: the key has no stored row, or its status is claimed,
# unclaimed, terminated, NULL, or some other text.
ABSENT, CLAIMED, UNCLAIMED, TERMINATED, NULL, OTHER = "A", "C", "U", "X", "Z", "W"
STATUS_OF_CODE = {CLAIMED: "claimed", UNCLAIMED: "unclaimed", TERMINATED: "terminated"}

ORDER = ["received_at", "batch_id"]

#: A file's records are handled in so many places, however large it is.
FILE_PARTS = 8


def state_code(status: Column, exists: Column) -> Column:
    return (
        F.when(~exists, F.lit(ABSENT))
        .when(status.isNull(), F.lit(NULL))
        .when(status == "claimed", F.lit(CLAIMED))
        .when(status == "unclaimed", F.lit(UNCLAIMED))
        .when(status == "terminated", F.lit(TERMINATED))
        .otherwise(F.lit(OTHER))
    )


def file_events(rows: DataFrame) -> DataFrame:
    """One row per (file, key) with a non-NULL key: the flag kinds present,
    the member id and group code a written row would carry (the smallest
    pair, NULLs first), and the file's run parameters. ``rows`` is the feed
    joined to ``feed_runs`` (``file_sponsor_id``, ``received_at``). They come
    placed by key, so that :func:`fold_events` moves none of them again."""
    flag = F.col("is_terminated").cast("string")
    term = flag.isin(*TERMINATION_VALUES)
    keyed = rows.where(F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull())
    # The file's sponsor and arrival depend on batch_id alone, so grouping by
    # them too carries them through. Its event id is long and random text that
    # only written rows need; they get it later.
    return keyed.repartition(*KEY).groupBy("batch_id", *KEY, "file_sponsor_id", "received_at").agg(
        F.max(F.coalesce(term, F.lit(False))).alias("has_t"),
        F.max(flag.isNull()).alias("has_n"),
        F.max(F.coalesce(~term, F.lit(False))).alias("has_o"),
        F.min(F.struct("member_id", "sub_client")).alias("who"),
    )


def _change_flags(st: Column, in_scope: Column, t: Column, n: Column, o: Column) -> tuple[Column, Column, Column]:
    """Which statuses (terminated, unclaimed, NULL) a run writes for a key
    in state ``st``, from the rules:

    * a key outside the run's scope, or with no stored row, gets every
      status its records resolve to: terminated (T), NULL (N), unclaimed (O);
    * a carried status (claimed, unclaimed, terminated) is never rewritten:
      T writes terminated unless already terminated, N writes NULL;
    * a stored NULL is rewritten only by T;
    * any other stored text is replaced: T by terminated, N or O by NULL.
    """
    seen = in_scope & (st != ABSENT)
    to_t = t & ~(seen & (st == TERMINATED))
    to_u = o & ~seen
    to_z = (n & ~(seen & (st == NULL))) | (seen & (st == OTHER) & o)
    return to_t, to_u, to_z


def _after(st: Column, flags: tuple[Column, Column, Column]) -> Column:
    """The state a run leaves: the first written status in status order
    (terminated, unclaimed, then NULL), or the state unchanged."""
    to_t, to_u, to_z = flags
    return F.when(to_t, F.lit(TERMINATED)).when(to_u, F.lit(UNCLAIMED)).when(to_z, F.lit(NULL)).otherwise(st)


def _codes(flags: tuple[Column, Column, Column]) -> Column:
    """The written statuses as an array of codes."""
    def one(flag: Column, code: str) -> Column:
        return F.when(flag, F.array(F.lit(code))).otherwise(F.array().cast("array<string>"))

    to_t, to_u, to_z = flags
    return F.concat(one(to_t, TERMINATED), one(to_u, UNCLAIMED), one(to_z, NULL))


def _settle(c: Column, k: Column) -> Column:
    """The state reached by setting ``c`` and then toggling ``k`` times."""
    flipped = F.when(c == TERMINATED, F.lit(NULL)).otherwise(F.lit(TERMINATED))
    twice = F.when(c == TERMINATED, F.lit(TERMINATED)).otherwise(F.lit(NULL))
    return F.when(k == 0, c).when(k % 2 == 1, flipped).otherwise(twice)


def _prefixes(df: DataFrame, part: list[str], order: list[str], c: str, k: str, out: str) -> DataFrame:
    """Running composites of the functions (set ``c`` if not NULL, then
    toggle ``k`` times) in ``order`` within ``part``: ``{out}_c``/``{out}_k``
    before each row and ``{out}_ci``/``{out}_ki`` up to and including it.

    Composing f then g gives g when g sets a value, else f with g's toggles
    added; so a composite is the last value set and the toggles after it.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(f"{out}_cum", F.sum(k).over(upto))
    df = df.withColumn(f"{out}_base", F.when(F.col(c).isNotNull(), F.col(f"{out}_cum") - F.col(k)))
    return df.withColumns(
        {
            f"{out}_c": F.last(c, ignorenulls=True).over(before),
            f"{out}_k": F.col(f"{out}_cum") - F.col(k)
            - F.coalesce(F.last(f"{out}_base", ignorenulls=True).over(before), F.lit(0)),
            f"{out}_ci": F.last(c, ignorenulls=True).over(upto),
            f"{out}_ki": F.col(f"{out}_cum")
            - F.coalesce(F.last(f"{out}_base", ignorenulls=True).over(upto), F.lit(0)),
        }
    ).drop(f"{out}_cum", f"{out}_base")


def fold_events(events: DataFrame, state: DataFrame, chunk: str | None = None) -> DataFrame:
    """Each event with its key's state code before and after it, its change
    set (codes) and whether it writes. Events of a key are ordered by the
    file's arrival time, ties by file id.

    Each key's events are one window partition, so events and state are
    shuffled by key once and all the rest happens in place. Where some keys
    appear in too many files for one task, ``chunk`` ('month', 'day', ...)
    cuts a key's events by arrival, at the price of several more shuffles:
    running composites are taken within each chunk, chunk composites are
    chained per key (one row per chunk), and each event then combines the
    state entering its chunk with the composite before it in the chunk.
    """
    stored = state.select(*KEY, state_code(F.col("status"), F.lit(True)).alias("s0"))
    in_scope = F.col("sponsor_id") == F.col("file_sponsor_id")
    t, n, o = F.col("has_t"), F.col("has_n"), F.col("has_o")
    part = [*KEY, "chunk"] if chunk else KEY
    if chunk:
        events = events.withColumn("chunk", F.date_trunc(chunk, F.col("received_at")))
        # A key's first event is the first of its earliest chunk; the earliest
        # chunk is a plain min, aggregated on the map side.
        first = events.groupBy(*KEY).agg(F.min("chunk").alias("first_chunk"))
        ev = events.join(first.join(stored, KEY, "left"), KEY, "inner").repartition(*part)
        earliest = F.col("chunk") == F.col("first_chunk")
    else:
        ev, earliest = events.join(stored, KEY, "left"), F.lit(True)
    ev = ev.withColumns({"in_scope": in_scope, "s0": F.coalesce("s0", F.lit(ABSENT))})
    local = Window.partitionBy(*part).orderBy(*ORDER)
    ev = ev.withColumn("is_first", earliest & (F.row_number().over(local) == 1))
    is_first = F.col("is_first")
    first_after = _after(F.col("s0"), _change_flags(F.col("s0"), in_scope, t, n, o))
    # On settled states every event sets a constant, leaves the state alone
    # or toggles it; a key's first event sets the state its rules give.
    const = (
        F.when(is_first, first_after)
        .when(~in_scope, F.when(t, F.lit(TERMINATED)).when(o, F.lit(UNCLAIMED)).otherwise(F.lit(NULL)))
        .when(t & ~n, F.lit(TERMINATED))
        .when(~t & n, F.lit(NULL))
    )
    toggle = F.when(~is_first & in_scope & t & n, 1).otherwise(0)
    ev = ev.withColumns({"fc": const, "fk": toggle})
    ev = _prefixes(ev, part, ORDER, "fc", "fk", "local")
    if chunk:
        # A chunk's composite is the running composite at its last event.
        whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ev = ev.withColumns({"cc": F.last("local_ci").over(whole), "ck": F.last("local_ki").over(whole)})
        chunks = ev.select(*KEY, "chunk", "cc", "ck").distinct()
        chunks = _prefixes(chunks, KEY, ["chunk"], "cc", "ck", "enter").select(*KEY, "chunk", "enter_c", "enter_k")
        ev = ev.join(chunks, [*KEY, "chunk"], "inner")
        entering = _settle(F.col("enter_c"), F.col("enter_k") + F.col("local_k"))
    else:
        entering = F.lit(None).cast("string")
    settled = F.when(F.col("local_c").isNotNull(), _settle(F.col("local_c"), F.col("local_k"))).otherwise(entering)
    ev = ev.withColumn("st", F.when(F.col("is_first"), F.col("s0")).otherwise(settled))
    flags = _change_flags(F.col("st"), in_scope, t, n, o)
    return ev.withColumns(
        {
            "changes": _codes(flags),
            "writes": flags[0] | flags[1] | flags[2],
            "after": _after(F.col("st"), flags),
        }
    )


def status_of(code: Column) -> Column:
    return (
        F.when(code == CLAIMED, F.lit("claimed"))
        .when(code == UNCLAIMED, F.lit("unclaimed"))
        .when(code == TERMINATED, F.lit("terminated"))
    )


def run_time(received_at: Column) -> Column:
    return F.date_trunc("second", received_at)


def writing_events(folded: DataFrame) -> DataFrame:
    """The events of :func:`fold_events` that write, with what
    :func:`replay_history` and :func:`replay_current` read of them."""
    return folded.where("writes").select(*KEY, *ORDER, "changes", "after", "who")


def event_ids(rows: DataFrame) -> DataFrame:
    """``batch_id`` and ``process_event_id`` of each file with records."""
    return rows.select("batch_id", "process_event_id").distinct()


def replay_history(writing: DataFrame, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """History rows of every writing event: each of the file's records of
    the key, once per change, with the feed's own audit values; plus the
    run tags (event id, file id, run date). ``runs`` gives each ``batch_id``
    its ``process_event_id``."""
    writes = writing.select("batch_id", *KEY, F.col("changes").alias("found"))
    recs = rows.where(F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull())
    recs = recs.select("batch_id", *[c for c in STATE_COLUMNS if c != "status"], "received_at")
    # Records meet their changes file by file, not spread by key: a file's records
    # repeat its long event id and other texts, which side by side take little room.
    both = recs.unionByName(writes, allowMissingColumns=True)
    both = both.withColumn("part", F.pmod(F.xxhash64(*KEY), F.lit(FILE_PARTS)).cast("int")).repartition("batch_id", "part")
    same_key = Window.partitionBy("batch_id", "part", *KEY)
    joined = both.withColumn("codes", F.flatten(F.collect_list("found").over(same_key))).where(F.col("found").isNull())
    joined = joined.withColumn("code", F.explode("codes")).withColumn("status", status_of(F.col("code")))
    joined = joined.join(runs.select("batch_id", "process_event_id"), "batch_id")
    return joined.select(
        *STATE_COLUMNS,
        F.col("process_event_id").alias(RUN_EVENT),
        F.col("batch_id").alias(RUN_BATCH),
        run_month(run_time(F.col("received_at"))).alias(RUN_DATE),
    )


def replay_current(writing: DataFrame, runs: DataFrame) -> DataFrame:
    """Each written key's row from its last writing event: the new status,
    the smallest member id and group code of the file's records, and that
    run's audit stamp. Taken with ``max`` over the arrival order, which
    combines on the map side. ``runs`` gives each ``batch_id`` its
    ``process_event_id``."""
    last = writing.groupBy(*KEY).agg(F.max(F.struct(*ORDER, "after", "who")).alias("l"))
    last = last.withColumn("batch_id", F.col("l.batch_id")).join(runs.select("batch_id", "process_event_id"), "batch_id")
    stamp = {
        "created_by": F.lit(JOB_CREATED_BY),
        "cw_user_id": F.lit(""),
        "cw_user_identity_id": F.lit(""),
        "cw_user_uuid": F.lit(""),
        "event_id": F.col("process_event_id"),
        "member_id": F.col("l.who.member_id"),
        "solr_query": F.lit(""),
        "status": status_of(F.col("l.after")),
        "sub_client": F.col("l.who.sub_client"),
        "transaction_date": run_time(F.col("l.received_at")),
    }
    return last.select(*[F.col(c) if c in KEY else stamp[c].alias(c) for c in STATE_COLUMNS])


__all__ = ["event_ids", "file_events", "fold_events", "replay_current", "replay_history", "writing_events"]
