"""Hand-computed cases of the planners' analyses."""

import datetime as dt

from tidewatch.plans import analytics
from tidewatch.schemas import SOURCE_TABLES

HOUR = 3_600_000_000


def test_delay_profile_is_exact_for_even_odd_and_null_groups(spark):
    rows = [("A", "X", h * HOUR) for h in range(1, 11)]  # median between two hours
    rows += [(None, "X", d) for d in (-HOUR, 60, 61)]  # two delays within one hour
    rows += [("B", None, 2 * HOUR)] * 20
    found = analytics.delay_profile(spark.createDataFrame(rows, "carrier string, load_port string, delay long"))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        ("A", "X"): (10, 5.5, 5.5, 9.0),
        (None, "X"): (3, (121 - HOUR) / 3 / HOUR, 60 / HOUR, 61 / HOUR),
        ("B", None): (20, 2.0, 2.0, 2.0),
    }


def history(spark, rows):
    """Stored snapshots of (cycle, reference, vessel, voyage); other columns are null."""
    schema, day = SOURCE_TABLES["shipment_snapshots"], dt.datetime(2024, 1, 1)
    given = [dict(cycle_id=c, taken_at=day, shipment_ref=r, etd=day, vessel=v, voyage=y) for c, r, v, y in rows]
    return spark.createDataFrame([tuple(g.get(f) for f in schema.fieldNames()) for g in given], schema)


def test_versions_skip_missing_cycles_and_end_at_absences(spark):
    rows = [(0, "EM1", "A", "1"), (2, "EM1", "A", "1"), (3, "EM1", "B", "1"), (4, "EM1", "A", "1")]
    rows += [(0, "EM2", None, None), (3, "EM2", None, None), (4, "EM2", None, None)]
    found = analytics.shipment_versions(history(spark, rows)).select(
        "shipment_ref", "version", "first_cycle_id", "last_cycle_id", "is_current"
    )
    assert sorted(map(tuple, found.collect())) == [
        ("EM1", 1, 0, 2, False), ("EM1", 2, 3, 3, False), ("EM1", 3, 4, 4, True),
        ("EM2", 1, 0, 0, False), ("EM2", 2, 3, 4, True),
    ]


def test_rolls_need_a_sailing_in_both_neighbouring_cycles(spark):
    rows = [(0, "EM1", "A", "1"), (1, "EM1", "B", "1"), (2, "EM1", "A", "1")]
    rows += [(0, "EM2", "A", "1"), (1, "EM2", "A", None), (2, "EM2", "B", "1")]
    found = analytics.sailing_rolls(history(spark, rows))
    assert sorted(map(tuple, found.collect())) == [("A", "1", 2, 1, 1, 1), ("B", "1", 2, 1, 1, 1)]
