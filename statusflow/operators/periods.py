"""Statuses over time: what the history log says of a key at any instant.

A key's dated rows are first reduced to one status per instant. What a row needs
from those before or after it is then found within calendar months, and carried
from month to month with one row per key and month, so that a key with a very
long history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.status import status_sort_key
from ..schema import CLAIMED, KEY, TERMINATED, UNCLAIMED

AT = "transaction_date"
MONTH = "month"


def status_points(history: DataFrame) -> DataFrame:
    """``at`` and ``status`` of each key at every instant that has dated rows:
    the first status ascending, NULL last. Repeated rows change nothing."""
    dated = history.where(F.col(AT).isNotNull() & F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull())
    first = dated.groupBy(*KEY, F.col(AT).alias("at")).agg(F.min(status_sort_key(F.col("status"))).alias("s"))
    return first.select(*KEY, "at", F.col("s.status_value").alias("status"))


def carried(rows: DataFrame, value: Column, into: str, onward: bool = True, own: bool = False) -> DataFrame:
    """``rows`` (keys and ``at``) with the last ``value`` that is not NULL
    among the key's rows before each one, as ``into``.

    With ``own`` the row's own value counts too. Without ``onward`` time runs
    backwards: the next value after each row. Rows of a key must differ in ``at``,
    or those that share it must not depend on each other.
    """
    direction = F.col("at").asc() if onward else F.col("at").desc()
    months = F.col(MONTH).asc() if onward else F.col(MONTH).desc()
    rows = rows.withColumns({MONTH: F.date_trunc("month", "at"), "_value": value})
    within = Window.partitionBy(*KEY, MONTH).orderBy(direction, F.col("_value").isNull())
    here = F.last("_value", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    known = F.struct("at", "_value")
    latest = (F.max if onward else F.min)(F.when(F.col("_value").isNotNull(), known))
    ends = rows.groupBy(*KEY, MONTH).agg(latest.alias("end"))
    earlier = Window.partitionBy(*KEY).orderBy(months).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*KEY, MONTH, F.last("end._value", ignorenulls=True).over(earlier).alias("_carried"))
    joined = rows.withColumn("_here", here).join(ends, [*KEY, MONTH])
    return joined.withColumn(into, F.coalesce("_here", "_carried")).drop(MONTH, "_value", "_here", "_carried")


def status_at(records: DataFrame, history: DataFrame) -> DataFrame:
    """Every record with ``logged_status`` and ``logged_at``: the status of its
    key at the record's own time, and since when. Both are NULL where nothing was
    logged by then, or where the record lacks a key part or a time."""
    named = records.select(F.struct("*").alias("record"), *KEY, F.col(AT).alias("at"))
    complete = F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull() & F.col("at").isNotNull()
    points = status_points(history).select("*", F.struct(F.col("at").alias("logged_at"), "status").alias("point"))
    # A record looks up its key's points as one more row among them.
    both = named.where(complete).unionByName(points.drop("status"), allowMissingColumns=True)
    found = carried(both, F.col("point"), "logged", own=True).where(F.col("record").isNotNull())
    rest = named.where(~complete).select("record", F.lit(None).cast(points.schema["point"].dataType).alias("logged"))
    rows = found.select("record", "logged").unionByName(rest)
    return rows.select("record.*", F.col("logged.status").alias("logged_status"), "logged.logged_at")


def standing(status: Column) -> Column:
    """'terminated', 'active' for claimed and unclaimed, or 'other'."""
    active = F.when(status.isin(CLAIMED, UNCLAIMED), "active")
    return F.when(status == TERMINATED, "terminated").otherwise(F.coalesce(active, F.lit("other")))


def standing_periods(history: DataFrame) -> DataFrame:
    """The longest unbroken stretches of each key's standing: ``standing``,
    ``start`` and ``end`` (not included; NULL while it lasts)."""
    points = status_points(history).select(*KEY, "at", standing(F.col("status")).alias("standing"))
    points = carried(points, F.col("standing"), "before")
    starts = points.where(~F.col("standing").eqNullSafe(F.col("before"))).drop("before")
    periods = carried(starts, F.col("at"), "end", onward=False)
    return periods.select(*KEY, "standing", F.col("at").alias("start"), "end")


def conflicting_periods(history: DataFrame) -> DataFrame:
    """Stretches in which a person is terminated at one sponsor and active at
    another, one row for each overlap of two periods.

    Only people with both are compared, and their periods only within a calendar
    year, so someone with very many periods is spread over several tasks. An
    overlap counts in the year it begins.
    """
    periods = standing_periods(history).where("standing <> 'other'")
    sides = periods.groupBy("platform_id").agg(
        F.min("sponsor_id").alias("low"), F.max("sponsor_id").alias("high"), F.min("standing").alias("one"), F.max("standing").alias("other")
    )
    periods = periods.join(sides.where("low <> high and one <> other").select("platform_id"), "platform_id", "left_semi")
    horizon = F.broadcast(history.agg(F.max(AT).alias("horizon")))  # one row
    years = F.sequence(F.year("start"), F.year(F.least("end", "horizon")))
    placed = periods.crossJoin(horizon).select("platform_id", "sponsor_id", "standing", "start", "end", F.explode(years).alias("year"))
    ended = placed.where("standing = 'terminated'").alias("t")
    active = placed.where("standing = 'active'").alias("a")
    start, end = F.greatest("t.start", "a.start"), F.least("t.end", "a.end")
    met = ended.join(
        active,
        (F.col("t.platform_id") == F.col("a.platform_id"))
        & (F.col("t.year") == F.col("a.year"))
        & (F.col("t.sponsor_id") != F.col("a.sponsor_id"))
        & (F.year(start) == F.col("t.year"))
        & (end.isNull() | (start < end)),
    )
    return met.select(
        "t.platform_id",
        F.col("t.sponsor_id").alias("terminated_sponsor_id"),
        F.col("a.sponsor_id").alias("active_sponsor_id"),
        start.alias("overlap_from"),
        end.alias("overlap_to"),
    )


def enrolment_survival(history: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of how long members stay enrolled, per sponsor.

    A member's time runs from the first row of status 'unclaimed' to the first
    'terminated' at or after it, or else to the latest time of the whole log, when
    the member counts as still enrolled. One row per sponsor and whole number of
    days after which someone was terminated.
    """
    dated = history.where(F.col(AT).isNotNull() & F.col("platform_id").isNotNull() & F.col("sponsor_id").isNotNull())
    starts = dated.where(F.col("status") == UNCLAIMED).groupBy(*KEY).agg(F.min(AT).alias("start"))
    ended = dated.where(F.col("status") == TERMINATED).select(*KEY, AT).join(starts, KEY).where(F.col(AT) >= F.col("start"))
    ends = ended.groupBy(*KEY).agg(F.min(AT).alias("end"))
    last = F.broadcast(dated.agg(F.max(AT).alias("last")))  # one row
    members = starts.join(ends, KEY, "left").crossJoin(last)
    micros = F.unix_micros(F.coalesce("end", "last")) - F.unix_micros("start")
    days = members.select("sponsor_id", F.floor(micros / F.lit(86_400_000_000)).alias("day"), F.col("end").isNotNull().cast("long").alias("ended"))
    # From here on there is one row per sponsor and day.
    counts = days.groupBy("sponsor_id", "day").agg(F.count("day").alias("members"), F.sum("ended").alias("terminated"))
    longest_first = Window.partitionBy("sponsor_id").orderBy(F.col("day").desc())
    counts = counts.withColumn("at_risk", F.sum("members").over(longest_first)).where("terminated > 0")
    shortest_first = Window.partitionBy("sponsor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stays = F.product(1 - F.col("terminated") / F.col("at_risk")).over(shortest_first)
    return counts.select("sponsor_id", "day", "at_risk", "terminated", stays.alias("still_enrolled"))
