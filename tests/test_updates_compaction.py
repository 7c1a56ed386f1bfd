"""The keyed update stream across restarts, and the laws of compaction."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, spark_rows, tables_dir
from tidewatch.operators import rules
from tidewatch.sources.store import ChangeStore
from tidewatch.sources.tables import Tables
from tidewatch.sql import reference_sql
from tidewatch.streaming.monitor_stream import process_snapshots
from tidewatch.streaming.updates import UPDATE_LOG, current_events, start_update_stream


def test_updates_in_any_order_and_across_restarts(spark, tmp_path):
    folder = tables_dir("odd")
    history = Tables(spark, folder).shipment_snapshots
    # Late, early and repeated rows in each of three runs.
    for i, part in enumerate(history.union(history.limit(200)).repartition(6).randomSplit([0.4, 0.4, 0.2], 3)):
        part.write.mode("append").parquet(f"{tmp_path}/updates")
        start_update_stream(spark, f"{tmp_path}/updates", f"{tmp_path}/log", f"{tmp_path}/checkpoint", files_per_batch=3).awaitTermination()
    log = spark.read.schema(UPDATE_LOG).parquet(f"{tmp_path}/log")
    assert log.where("NOT holds").count() > 0
    assert log.groupBy("shipment_ref", "cycle_id", "event", "revision").count().where("count > 1").isEmpty()
    assert spark_rows(current_events(log)) == duck_rows(duck(folder), reference_sql()["keyed_update_stream"])[1]


@pytest.fixture()
def polled(spark, tmp_path):
    """A store after every stored cycle, and the tables it came from."""
    tables = Tables(spark, tables_dir("sf0.001"))
    store = ChangeStore(spark, f"{tmp_path}/store")
    process_snapshots(store, tables.shipment_snapshots, rules.departure_lookup(tables.movements))
    return store, tables


def files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_a_stopped_compaction_changes_nothing(spark, polled, monkeypatch):
    store, _ = polled
    log = spark_rows(store.visible_log())
    monkeypatch.setattr(spark, "range", lambda *_: 1 / 0)  # stops it before it publishes
    with pytest.raises(ZeroDivisionError):
        store.compact()
    monkeypatch.undo()
    for reader in (store, ChangeStore(spark, store.root)):
        assert spark_rows(reader.visible_log()) == log


def test_a_store_of_an_earlier_run_keeps_its_replaced_files(spark, polled):
    store, _ = polled
    later = ChangeStore(spark, store.root)
    replaced = later.compact()
    assert replaced == os.path.join(store.root, "generation-0") and files(replaced)


def test_rendered_times_do_not_depend_on_the_session_time_zone(spark):
    from tidewatch.functions.report import report_subject
    from tidewatch.functions.text import render_timestamp

    # 02:30 on this day does not exist in New York.
    times = spark.sql("SELECT explode(array('2024-03-10 02:30:00', '2024-03-10 02:30:00.12')) t").select(F.col("t").cast("timestamp_ntz").alias("t"))
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = [tuple(r) for r in times.select(render_timestamp(F.col("t")), report_subject("At ", F.col("t"))).collect()]
            assert found == [("2024-03-10 02:30:00", "At 2024-03-10 02:30:00"), ("2024-03-10 02:30:00.120000", "At 2024-03-10 02:30:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
