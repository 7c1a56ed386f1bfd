"""Schema validation of sources, and the jobs on an empty snapshot history."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tidewatch import jobs
from tidewatch.schemas import SNAPSHOT_HISTORY
from tidewatch.sources.tables import SchemaMismatch, Tables


def linked_folder(source, replace=None):
    """A folder linking every table of ``source`` except those in ``replace``."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for f in os.listdir(source):
        name = f[: -len(".parquet")]
        if replace and name in replace:
            continue
        os.symlink(os.path.join(source, f), os.path.join(folder, f))
    return folder


def test_a_wrong_type_fails_the_scan(spark):
    folder = linked_folder(tables_dir("sf0.001"), replace={"movements"})
    movements = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "movements.parquet"))
    movements.withColumn("vessel_id", F.col("vessel_id").cast("string")).write.parquet(
        os.path.join(folder, "movements.parquet")
    )
    with pytest.raises(SchemaMismatch, match="vessel_id"):
        jobs.source_scan(spark, folder)


def test_a_missing_or_unknown_column_fails_the_scan(spark):
    folder = linked_folder(tables_dir("sf0.001"), replace={"legs"})
    legs = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "legs.parquet"))
    legs.drop("etd").withColumn("extra", F.lit(1)).write.parquet(os.path.join(folder, "legs.parquet"))
    with pytest.raises(SchemaMismatch, match="missing columns \\['etd'\\].*unknown columns \\['extra'\\]"):
        Tables(spark, folder).legs


@pytest.fixture(scope="module")
def empty_history(spark):
    folder = linked_folder(tables_dir("sf0.001"), replace={"shipment_snapshots"})
    spark.createDataFrame([], SNAPSHOT_HISTORY).write.parquet(os.path.join(folder, "shipment_snapshots.parquet"))
    return folder


def test_snapshot_load_bootstraps_from_the_view(spark, empty_history):
    loaded = jobs.snapshot_load(spark, empty_history)
    view = jobs.open_shipments(spark, empty_history)
    assert loaded.count() == view.count() > 0
    assert {r.cycle_id for r in loaded.select("cycle_id").distinct().collect()} == {0}


def test_snapshot_replace_starts_at_cycle_zero(spark, empty_history):
    stored = jobs.snapshot_replace(spark, empty_history)
    assert stored.count() == jobs.keyed_view(spark, empty_history).count()
    assert {r.cycle_id for r in stored.select("cycle_id").distinct().collect()} == {0}


def test_first_poll_logs_nothing(spark, empty_history):
    assert jobs.monitor_cycle(spark, empty_history).count() == 0
    assert jobs.history_replay(spark, empty_history).count() == 0
    assert jobs.change_report(spark, empty_history).count() == 0
