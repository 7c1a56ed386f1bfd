"""Plan checks: no Python evaluation, no nested-loop or cartesian joins, the
replay shuffles the history by key, and the export filter reaches the scan."""

import pytest

from tests.compare import tables_dir
from tidewatch import jobs
from tidewatch.operators import names
from tidewatch.plans import routes, sailings
from tidewatch.sources.tables import Tables
from tidewatch.streaming.updates import follow_updates

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["open_shipments", "keyed_view", "history_replay", "change_report", "diff_json", "dangling_references"],
)
def test_no_python_or_nested_loops(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan


def test_replay_keeps_the_top_row_before_shuffling(spark):
    plan = plan_text(jobs.history_replay(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "hashpartitioning(shipment_ref" in plan


def test_export_filter_is_pushed_to_the_scan(spark):
    plan = plan_text(jobs.open_shipments(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [Or(Or(Or(StringStartsWith(shipment_ref" in plan


@pytest.mark.parametrize("name", ["history_replay", "snapshot_diff", "diff_summary"])
def test_single_partition_steps_only_see_one_row_per_cycle(spark, name):
    """The only single-partition step orders the distinct cycle ids."""
    lines = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001"))).split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[cycle_id" in lines[i + 1]


def test_name_parts_are_never_broadcast(spark):
    """Names have a row for each character, which Spark does not count when it plans."""
    parties = spark.createDataFrame([(1, "elan sea"), (2, "elan sean")], "party_id long, name string")
    assert "BroadcastHashJoin" not in plan_text(names.similar_names(parties, "party_id", "name"))


def test_hops_are_found_in_one_pass(spark):
    """A frame up to the last row is read anew for each row."""
    t = Tables(spark, tables_dir("sf0.001"))
    plan = plan_text(routes.hops(routes.stops(t.movements, t.legs)))
    assert "Window" in plan and "unboundedfollowing" not in plan


def test_next_sailings_are_found_in_one_pass(spark):
    """A frame up to the last row is read anew for each row."""
    plan = plan_text(sailings.next_sailing(Tables(spark, tables_dir("sf0.001")).shipment_snapshots))
    assert "Window" in plan and "unboundedfollowing" not in plan and "Union" not in plan


def test_an_update_reaches_its_state_as_one_column(spark):
    """Each column costs time for each shipment."""
    history = Tables(spark, tables_dir("sf0.001")).shipment_snapshots
    rows = follow_updates(history)._jdf.queryExecution().analyzed().children().head()
    assert rows.output().size() <= 3


def test_forecast_reads_the_delays_once_for_all_profiles(spark):
    assert "Union" not in plan_text(jobs.departure_forecast(spark, tables_dir("sf0.001")))
