"""A run on tables of a catalog gives the same state and history whatever their
format, and every text value comes back as it was written."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from statusflow.plans.run import reconcile
from statusflow.schema import FEED_SCHEMA, STATE_SCHEMA
from statusflow.session import scratch_path
from statusflow.sources.places import CatalogTable, MissingTableError
from statusflow.sources.stores import HistoryLog, StatusStore
from statusflow.sources.tables import RunParameters

from .oracle import spark_rows

TS = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)
RUN = RunParameters(1, "000278", "E1", 1_709_294_400_000_000)
ODD = [None, "", " ", " x ", "\r\n", "\r", "\r\nx\r\n", "a\r\nb", "a\rb", "\n", '"', '\\"', "\\", "\\N", ",", "é", "null", "\t", 'a""b', "'", "#c"]


def _table(spark, fmt, name, **kwargs):
    path = scratch_path(spark, f"{fmt}-{name}")
    return CatalogTable(spark, fmt, "default", f"{name}_{uuid.uuid4().hex}", {"path": path}, control_folder=f"{path}-control", **kwargs)


def _state(spark):
    rows = [(f"p{i}", ("000278", "", "S2")[i % 3], v, v, "i", "u", v, v, v, "claimed", v, TS) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _feed(spark):
    # made up for the test
    rows = [(1, i, p, "000278", v, v, f, v, v, v, v, v, v, TS, None, None)
            for i, (p, f, v) in enumerate([("p0", "true", "\r\n"), ("p3", None, ""), ("new", "false", None), ("p1", "true", '"')])]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def in_folders(spark):
    store = StatusStore(spark, scratch_path(spark, "s")).initialize(_state(spark))
    log = HistoryLog(spark, scratch_path(spark, "h")).initialize(_state(spark))
    reconcile(_feed(spark), store, log, RUN)
    return spark_rows(store.read()), spark_rows(log.read())


@pytest.mark.parametrize("fmt, whole", [("orc", False), ("json", False), ("csv", False), ("orc", True)])
def test_format_makes_no_difference(spark, in_folders, fmt, whole):
    store = StatusStore(spark, _table(spark, fmt, "state", replaces_partitions=not whole)).initialize(_state(spark))
    log = HistoryLog(spark, _table(spark, fmt, "history", replaces_partitions=not whole)).initialize(_state(spark))
    assert spark_rows(store.read()) == spark_rows(_state(spark))
    reconcile(_feed(spark), store, log, RUN)
    assert (spark_rows(store.read()), spark_rows(log.read())) == in_folders


def test_missing_state_table_fails_before_any_write(spark):
    history = _table(spark, "orc", "history")
    with pytest.raises(MissingTableError):
        reconcile(_feed(spark), StatusStore(spark, _table(spark, "orc", "state")), HistoryLog(spark, history), RUN)
    assert not history.exists()
