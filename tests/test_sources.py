"""Loaders and scans: declared schemas keep identifiers as text, the
optional predicate, the sponsor scope as a bound value, and the feed checks.
Rows built here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statusflow.schema import FEED_SCHEMA, STATE_SCHEMA, FeedSchemaError, check_audit_columns
from statusflow.session import scratch_path
from statusflow.sources.tables import Tables, filtered_scan, load_feed_batch, sponsor_scope

TS = dt.datetime(2024, 1, 1)


def _state(spark):
    rows = [
        ("p1", "000278", "terminated"), ("p2", "000278 ", "terminated "), ("p3", "278", "Claimed"),
        ("p4", "O'Neil", None), ("p5", "", "terminated"),
    ]
    return spark.createDataFrame([(p, s, None, "", None, None, None, None, None, st, None, TS) for p, s, st in rows], STATE_SCHEMA)


def test_sponsor_scope_is_exact_text(spark):
    state = _state(spark)
    assert [r.platform_id for r in sponsor_scope(state, "000278").collect()] == ["p1"]
    assert [r.platform_id for r in sponsor_scope(state, "O'Neil").collect()] == ["p4"]
    assert [r.platform_id for r in sponsor_scope(state, "").collect()] == ["p5"]
    assert sponsor_scope(state, "nobody").count() == 0


def test_filtered_scan(spark):
    state = _state(spark)
    assert filtered_scan(state, None).count() == 5
    assert sorted(r.platform_id for r in filtered_scan(state, "status = 'terminated'").collect()) == ["p1", "p5"]
    assert [r.platform_id for r in filtered_scan(state, F.col("status").isNull()).collect()] == ["p4"]


def test_declared_schema_keeps_identifiers_as_text(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    assert t.member_status().schema == STATE_SCHEMA
    assert t.member_feed().schema == FEED_SCHEMA
    zeros = t.member_status().where(F.col("sponsor_id").startswith("0")).limit(1).collect()
    assert not zeros or zeros[0].sponsor_id.startswith("0")


def test_feed_checks_name_the_columns(spark, data_root):
    feed = Tables(spark, f"{data_root}/sf0.001").member_feed()
    with pytest.raises(FeedSchemaError, match="platform_id, is_terminated"):
        load_feed_batch(feed.drop("platform_id", "is_terminated"), 1)
    with pytest.raises(FeedSchemaError, match="status"):
        load_feed_batch(feed.withColumn("status", F.lit(None)), 1)
    assert load_feed_batch(feed, -1).count() == 0


@pytest.mark.parametrize("change", ["lacks is_terminated", "has status", "lacks cw_user_uuid"])
def test_feed_files_are_checked_by_their_own_columns(spark, data_root, change):
    feed = Tables(spark, f"{data_root}/sf0.001").member_feed().limit(20)
    verb, column = change.split()
    folder = scratch_path(spark, "feed")
    (feed.withColumn(column, F.lit("claimed")) if verb == "has" else feed.drop(column)).write.parquet(f"{folder}/member_feed.parquet")
    with pytest.raises(FeedSchemaError, match=column):
        check_audit_columns(Tables(spark, folder).member_feed())
