"""Diff and gate cases built by hand: one key per situation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import rules
from tidewatch.operators.diff import cycle_links, field_changes, key_history, snapshot_diff
from tidewatch.schemas import SNAPSHOT_COLUMNS, STORED_SNAPSHOT
from tidewatch.spec import SHIPMENTS, SHIPMENTS_WITH_REASON

T1 = dt.datetime(2026, 3, 20, 10, 0, 0)
T2 = dt.datetime(2026, 3, 25, 10, 0, 0, 120000)


def snap_row(cycle, ref, **values):
    row = {c: None for c in SNAPSHOT_COLUMNS}
    row.update({"shipment_ref": ref, "vessel": "A", "etd": T1, "voyage": "V1", "carrier": "C"})
    row.update(values)
    return tuple([cycle] + [row[c] for c in SNAPSHOT_COLUMNS])


# (key, old values, new values, new reason, departed)
CASES = [
    ("K01", {}, {}, None, False),
    ("K02", {}, {"vessel": "B"}, None, False),
    ("K03", {"vessel": None}, {"voyage": None}, None, False),
    ("K04", {}, {"etd": T2}, "Congestion", False),
    ("K05", {}, {"vessel": "B", "etd": T2}, "Congestion", False),
    ("K06", {}, {"vessel": "B", "etd": T2}, "\t", False),
    ("K07", {}, {"transship_vessels": "X / Y"}, None, False),
    ("K08", {}, {"transship_vessels": "X / Y"}, None, True),
    ("K09", {}, {"vessel": "B", "transship_vessels": "X"}, None, False),
    ("K10", {}, {"transship_etd": T2, "voyage": "V2"}, "Congestion", False),
    (
        "K11",
        {},
        {"vessel": "B", "etd": T2, "transship_vessels": "X", "transship_etd": T2, "voyage": "V2"},
        "Congestion",
        True,
    ),
    ("K12", {}, {"client": "Other"}, None, False),
]

EXPECTED_DEFAULT = {
    "K02": ["vessel"],
    "K03": ["vessel", "voyage"],
    "K08": ["transship_vessels"],
    "K09": ["vessel"],
}
EXPECTED_WITH_REASON = {
    "K02": ["vessel"],
    "K03": ["vessel", "voyage"],
    "K04": ["etd"],
    "K05": ["vessel", "etd"],
    "K08": ["transship_vessels"],
    "K09": ["vessel"],
    "K10": ["voyage"],
    "K11": ["vessel", "etd", "transship_vessels", "transship_etd", "voyage"],
}


@pytest.fixture(scope="module")
def two_cycles(spark):
    rows = []
    departed = []
    for key, old, new, reason, dep in CASES:
        rows.append(snap_row(0, key, **old))
        rows.append(snap_row(1, key, transfer_reason=reason, **new))
        if dep:
            departed.append((key, T1))
    rows.append(snap_row(1, "K13"))  # only in new
    rows.append(snap_row(0, "K14"))  # only in old
    history = spark.createDataFrame(rows, STORED_SNAPSHOT)
    departures = spark.createDataFrame(departed, "shipment_ref string, departed_at timestamp_ntz")
    return history, departures


def logged(spark, history, departures, spec):
    hist = key_history(history, cycle_links(history), spec)
    out = {}
    for r in rules.log_rows(hist, departures, spec).collect():
        out.setdefault(r.shipment_ref, []).append(r.field)
    order = {f: i for i, f in enumerate(SHIPMENTS.tracked)}
    return {k: sorted(v, key=order.get) for k, v in out.items()}


def test_statuses(spark, two_cycles):
    history, _ = two_cycles
    hist = key_history(history, cycle_links(history), SHIPMENTS)
    status = {r.shipment_ref: r.status for r in snapshot_diff(hist, SHIPMENTS).collect()}
    assert status["K13"] == "added"
    assert status["K14"] == "removed"
    assert "K01" not in status and "K12" not in status
    assert all(status[k] == "changed" for k in ["K02", "K03", "K04", "K05", "K06", "K07", "K11"])


def test_default_mode_drops_every_key_with_a_date_change(spark, two_cycles):
    history, departures = two_cycles
    assert logged(spark, history, departures, SHIPMENTS) == EXPECTED_DEFAULT


def test_reason_mode_needs_a_visible_reason(spark, two_cycles):
    history, departures = two_cycles
    assert logged(spark, history, departures, SHIPMENTS_WITH_REASON) == EXPECTED_WITH_REASON


def test_values_are_rendered_after_a_typed_comparison(spark, two_cycles):
    history, _ = two_cycles
    hist = key_history(history, cycle_links(history), SHIPMENTS)
    changes = {r.shipment_ref: r.changes for r in field_changes(hist, SHIPMENTS).collect()}
    etd = [c for c in changes["K04"] if c.field == "etd"][0]
    assert (etd.old_value, etd.new_value) == ("2026-03-20 10:00:00", "2026-03-25 10:00:00.120000")
    k03 = {c.field: (c.old_value, c.new_value) for c in changes["K03"]}
    assert k03 == {"vessel": (None, "A"), "voyage": ("V1", None)}


def test_missing_cycles_are_skipped(spark):
    rows = [snap_row(0, "X"), snap_row(5, "X", vessel="B"), snap_row(9, "X", vessel="C")]
    history = spark.createDataFrame(rows, STORED_SNAPSHOT)
    hist = key_history(history, cycle_links(history), SHIPMENTS)
    got = sorted((r.cycle_id, r.prev_cycle_id) for r in snapshot_diff(hist, SHIPMENTS).collect())
    assert got == [(5, 0), (9, 5)]


def test_a_key_that_returns_is_added_again(spark):
    rows = [snap_row(0, "X"), snap_row(0, "Y"), snap_row(1, "X"), snap_row(2, "X"), snap_row(2, "Y")]
    history = spark.createDataFrame(rows, STORED_SNAPSHOT)
    hist = key_history(history, cycle_links(history), SHIPMENTS)
    got = sorted((r.cycle_id, r.shipment_ref, r.status) for r in snapshot_diff(hist, SHIPMENTS).collect())
    assert got == [(1, "Y", "removed"), (2, "Y", "added")]


def test_diff_with_itself_is_empty(spark, two_cycles):
    history, _ = two_cycles
    same = history.where("cycle_id = 0").unionByName(
        history.where("cycle_id = 0").withColumn("cycle_id", F.lit(1).cast("bigint"))
    )
    hist = key_history(same, cycle_links(same), SHIPMENTS)
    assert snapshot_diff(hist, SHIPMENTS).count() == 0


def test_swapping_sides_swaps_added_and_removed(spark, two_cycles):
    history, _ = two_cycles
    swapped = history.withColumn("cycle_id", 1 - F.col("cycle_id"))

    def statuses(h):
        hist = key_history(h, cycle_links(h), SHIPMENTS)
        return {r.shipment_ref: r.status for r in snapshot_diff(hist, SHIPMENTS).collect()}

    a, b = statuses(history), statuses(swapped)
    flip = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {k: flip[v] for k, v in a.items()} == b
