"""How the landing log is cut into micro-batches makes no difference to what is
reported, and a silence is reported before the sponsor sends again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statusflow.schema import FEED_LANDINGS_SCHEMA
from statusflow.session import scratch_path
from statusflow.streaming.silence import silences, start_silence_watch

# Made-up arrivals, in hours: A every 10, then a long gap; B always; C inactive; D too few.
HOURS = {"A": [0, 10, 20, 30, 100, 100, 110], "B": range(0, 130, 5), "C": [0, 1, 2, 3], "D": [0, 1, 2]}


@pytest.mark.parametrize("cuts", [[200], [1, 25, 59, 66, 101, 200]])
def test_reports_do_not_depend_on_the_batches(spark, cuts):
    log = sorted((h, i, s) for s, hours in HOURS.items() for i, h in enumerate(hours))
    rows = spark.createDataFrame([(n, s, h * 3600) for n, (h, _, s) in enumerate(log)], "batch_id long, sponsor_id string, received_at long")
    rows = rows.withColumns({"received_at": F.timestamp_seconds("received_at"), "completed_at": F.lit(None).cast("timestamp")})
    sponsors = spark.createDataFrame([("A", True), ("B", True), ("C", False), ("D", True)], "sponsor_id string, active boolean")
    landing, folder, checkpoint = (scratch_path(spark, n) for n in ("log", "silences", "cp"))
    seen, low = [], -1
    for high in cuts:
        hour = F.unix_seconds("received_at") / 3600
        rows.where((hour > low) & (hour <= high)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEED_LANDINGS_SCHEMA).parquet(landing)
        start_silence_watch(stream, lambda: sponsors, folder, checkpoint).awaitTermination()
        seen.append([(r.sponsor_id, r.since, r.due) for r in silences(spark, folder).selectExpr(
            "sponsor_id", "unix_seconds(silent_since) / 3600 since", "unix_seconds(due_at) / 3600 due").collect()])
        low = high
    assert seen[-1] == [("A", 30, 60)]
    if len(cuts) > 1:
        assert seen[2] == [] and seen[3] == [("A", 30, 60)]
