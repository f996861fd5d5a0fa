"""Declared schemas, key columns and the status vocabulary.

Every table the job touches is read with one of these schemas instead of an
inferred one, so identifiers stay text: sponsor ``000278`` never becomes the
integer 278 and an empty string never becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A stored enrolment is identified by this pair; every join of the job uses it.
KEY = ["platform_id", "sponsor_id"]

# Flag texts that mean termination. The comparison is exact: 'True', ' true',
# '1' and 'Y' are not terminations.
TERMINATION_VALUES = ("true", "TRUE")

# The three statuses a run can carry forward from the stored state.
CLAIMED = "claimed"
UNCLAIMED = "unclaimed"
TERMINATED = "terminated"
KNOWN_STATUSES = (CLAIMED, TERMINATED, UNCLAIMED)

# Audit stamp the job puts on every current-state row it writes.
JOB_CREATED_BY = "process_engine"
BLANKED_AUDIT_COLUMNS = ("cw_user_id", "cw_user_identity_id", "cw_user_uuid", "solr_query")

# The 12 columns of the current-state table and of the history log, in order.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("platform_id", T.StringType()),
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("cw_user_id", T.StringType()),
        T.StructField("cw_user_identity_id", T.StringType()),
        T.StructField("cw_user_uuid", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("solr_query", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sub_client", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
    ]
)
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]

# Feed audit values copied into history rows.
FEED_AUDIT_COLUMNS = [
    "created_by",
    "cw_user_id",
    "cw_user_identity_id",
    "cw_user_uuid",
    "event_id",
    "solr_query",
    "transaction_date",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("sub_client", T.StringType()),
        T.StructField("is_terminated", T.StringType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("cw_user_id", T.StringType()),
        T.StructField("cw_user_identity_id", T.StringType()),
        T.StructField("cw_user_uuid", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("solr_query", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

FEED_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("process_event_id", T.StringType()),
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("submitted_by", T.StringType()),
    ]
)

FEED_LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)

SPONSORS_SCHEMA = T.StructType(
    [
        T.StructField("sponsor_id", T.StringType()),
        T.StructField("sponsor_name", T.StringType()),
        T.StructField("sub_clients", T.ArrayType(T.StringType())),
        T.StructField("active", T.BooleanType()),
        T.StructField("onboarded_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "member_status": STATE_SCHEMA,
    "status_history": STATE_SCHEMA,
    "member_feed": FEED_SCHEMA,
    "feed_runs": FEED_RUNS_SCHEMA,
    "feed_landings": FEED_LANDINGS_SCHEMA,
    "sponsors": SPONSORS_SCHEMA,
}

# Columns a feed must carry for status resolution, and the one it must not.
REQUIRED_FEED_COLUMNS = ("platform_id", "sponsor_id", "is_terminated")
FORBIDDEN_FEED_COLUMNS = ("status",)


class FeedSchemaError(ValueError):
    """A feed cannot be reconciled as it is shaped."""


def check_feed(feed: DataFrame) -> DataFrame:
    """Fail, naming the columns, when a feed lacks a key or flag column or
    already carries ``status`` (a second ``status`` would make every later
    step ambiguous). Returns the feed unchanged."""
    cols = set(feed.columns)
    missing = [c for c in REQUIRED_FEED_COLUMNS if c not in cols]
    present = [c for c in FORBIDDEN_FEED_COLUMNS if c in cols]
    problems = []
    if missing:
        problems.append("missing required column(s): " + ", ".join(missing))
    if present:
        problems.append("already has column(s): " + ", ".join(present))
    if problems:
        raise FeedSchemaError("feed rejected; " + "; ".join(problems))
    return feed


def check_audit_columns(feed: DataFrame) -> DataFrame:
    """History rows copy the feed's own audit values; fail naming any that
    are missing before anything is written."""
    missing = [c for c in ["member_id", "sub_client", *FEED_AUDIT_COLUMNS] if c not in feed.columns]
    if missing:
        raise FeedSchemaError("feed lacks column(s) needed for history rows: " + ", ".join(missing))
    return feed
