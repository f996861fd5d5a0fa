"""Column expressions for the status rules. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import JOB_CREATED_BY, KNOWN_STATUSES, TERMINATED, TERMINATION_VALUES, UNCLAIMED



def null_string() -> Column:
    return F.lit(None).cast("string")


def termination_flag(flag: Column) -> Column:
    """True for exactly 'true' or 'TRUE', NULL for a NULL flag, false for
    every other text. Case and blanks matter; nothing is trimmed. A boolean
    flag is read through its text form."""
    return flag.cast("string").isin(*TERMINATION_VALUES)


def resolved_status(flag: Column, matched: Column, stored_status: Column) -> Column:
    """The status rules; the first that applies wins.

    1. a termination flag gives 'terminated' (so termination is sticky);
    2. a NULL flag gives NULL, even over a stored status;
    3. no stored row for the key gives 'unclaimed';
    4. a stored 'claimed', 'terminated' or 'unclaimed' is carried forward;
    5. any other stored status, NULL included, gives NULL.

    ``matched`` is true when the key has a stored row in the run's scope.
    """
    return (
        F.when(termination_flag(flag), F.lit(TERMINATED))
        .when(flag.isNull(), null_string())
        .when(~F.coalesce(matched, F.lit(False)), F.lit(UNCLAIMED))
        .when(stored_status.isin(*KNOWN_STATUSES), stored_status)
    )


def status_sort_key(status: Column) -> Column:
    """Orders statuses ascending with NULL last, as a struct prefix."""
    return F.struct(status.isNull().alias("status_is_null"), status.alias("status_value"))


def job_audit_stamp(event_id: str, run_ts: Column) -> dict[str, Column]:
    """The audit values the job writes on a current-state row: its own
    creator name, blanked user values, the run's event id and run time."""
    return {
        "created_by": F.lit(JOB_CREATED_BY),
        "cw_user_id": F.lit(""),
        "cw_user_identity_id": F.lit(""),
        "cw_user_uuid": F.lit(""),
        "event_id": F.lit(event_id),
        "solr_query": F.lit(""),
        "transaction_date": run_ts,
    }
