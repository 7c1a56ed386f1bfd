"""Successive monitor cycles against a store, retries, and the stream."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows, tables_dir
from tidewatch.operators import rules
from tidewatch.plans import replay
from tidewatch.schemas import VIEW
from tidewatch.sources.store import ChangeStore
from tidewatch.sources.tables import Tables
from tidewatch.streaming.monitor_stream import run_monitor_stream

ETD = dt.datetime(2026, 3, 1, 8, 0, 0)


def view(spark, pairs):
    """A 17-column view with one row per ``key:vessel`` pair."""
    cols = VIEW.fieldNames()
    rows = []
    for pair in pairs:
        key, vessel = pair.split(":")
        row = {c: None for c in cols}
        row.update({"shipment_ref": key, "vessel": vessel, "etd": ETD, "carrier": "Carrier"})
        rows.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(rows, VIEW)


def visible(store):
    return sorted((r.shipment_ref, r.old_value, r.new_value) for r in store.visible_log().collect())


@pytest.fixture()
def store(spark):
    return ChangeStore(spark, tempfile.mkdtemp(prefix="store-", dir=tempfile.gettempdir()))


@pytest.fixture()
def no_departures(spark):
    return spark.createDataFrame([], "shipment_ref string, departed_at timestamp_ntz")


def _notice(spark, folder, cycles):
    """One notice file per finished snapshot."""
    for c in cycles:
        spark.createDataFrame([(c,)], "cycle_id bigint").coalesce(1).write.parquet(f"{folder}/notice-{c:06d}")


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_stream_equals_replay_across_a_restart(spark, store, files_per_batch):
    t = Tables(spark, tables_dir("sf0.001"))
    history = t.shipment_snapshots
    cycles = sorted(r[0] for r in history.select("cycle_id").distinct().collect())[:8]
    history = history.where(F.col("cycle_id") <= cycles[-1])
    work = tempfile.mkdtemp(prefix="stream-")
    # Every snapshot lands as several files, some of them before the notice of an earlier one.
    for part in history.repartition(3).randomSplit([0.5, 0.5], 1):
        part.write.mode("append").parquet(f"{work}/snapshots")
    run = lambda: run_monitor_stream(
        spark, f"{work}/notices", f"{work}/snapshots", store, f"{work}/checkpoint",
        lambda: rules.departure_lookup(t.movements), files_per_batch=files_per_batch,
    )
    _notice(spark, f"{work}/notices", cycles[:5])
    run()
    assert store.latest_cycle() == cycles[4]
    _notice(spark, f"{work}/notices", cycles[5:])
    log = run()
    assert store.latest_cycle() == cycles[-1]
    assert spark_rows(log) == spark_rows(replay.history_replay(history, t.movements))
