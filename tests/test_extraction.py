"""Hand-written movements and what the open-shipment view makes of them."""

import datetime as dt

import pytest

from tidewatch.operators.diff import dedupe_by_key
from tidewatch.plans.shipments import open_shipments
from tidewatch.schemas import SOURCE_TABLES
from tidewatch.sources.tables import Tables
from tidewatch.spec import SHIPMENTS

DAY = dt.datetime(2026, 3, 1)
REFS = ["EM001", "EM002", "em003", "EM004", "EM005", "IM006", None, "EM007", "EM008", "EM009", "EM010", "EM011"]


@pytest.fixture(scope="module")
def view(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    movements = [{"movement_id": i, "shipment_ref": ref, "etd": DAY, "vessel_id": 99 if ref == "em003" else 1} for i, ref in enumerate(REFS, 1)]
    by_ref = {m["shipment_ref"]: m for m in movements}
    by_ref["EM007"]["etd"], by_ref["EM008"]["departed_at"], by_ref["EM009"]["closed_at"] = None, DAY, DAY
    march = lambda day: dt.datetime(2026, 3, day)
    rows = {
        "movements": movements,
        "movement_services": [{"movement_id": i, "service_code": 2 if i == 11 else 1, "supplier_id": 1} for i in range(1, 12)]
        + [{"movement_id": 5, "service_code": 1, "supplier_id": 2}],
        "equipment_units": [{"movement_id": 1, "type_id": t} for t in [1] * 2 + [2] * 10 + [3] * 3 + [9]] + [{"movement_id": 4, "type_id": 9}],
        "legs": [
            {"movement_id": 2, "location_id": 1, "vessel_id": 2, "etd": march(20)},
            {"movement_id": 2, "location_id": 2, "vessel_id": 3, "etd": march(25)},
            {"movement_id": 2, "location_id": 1, "vessel_id": 2},
            {"movement_id": 4, "location_id": 9, "vessel_id": 9, "etd": march(21)},
        ],
        "parties": [{"party_id": 1, "name": "Carrier A"}, {"party_id": 2, "name": "Carrier B"}],
        "ports": [{"location_id": 1, "name": "Singapore"}, {"location_id": 2, "name": "Algeciras"}],
        "vessels": [{"vessel_id": i, "name": n} for i, n in enumerate(("Alpha", "Beta", "Gamma"), 1)],
        "equipment_types": [{"type_id": i, "name": n} for i, n in enumerate(("40HC", "20DV", "45RF"), 1)],
    }
    for name, schema in SOURCE_TABLES.items():
        table = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    return open_shipments(Tables(spark, folder)).persist()


def test_containers_are_counted_and_listed_by_type(view):
    found = {r.shipment_ref: r.containers for r in view.collect()}
    assert found["EM001"] == "10 X 20DV / 2 X 40HC / 3 X 45RF"
    assert found["em003"] is found["EM004"] is None


def test_legs_give_sorted_names_and_the_earliest_departure(view):
    found = {r.shipment_ref: (r.transship_ports, r.transship_vessels, r.transship_etd) for r in view.collect()}
    assert found["EM002"] == ("Algeciras / Singapore", "Beta / Gamma", dt.datetime(2026, 3, 20))
    assert found["em003"] == (None, None, None) and found["EM004"] == (None, None, dt.datetime(2026, 3, 21))


def test_only_open_export_movements_with_ocean_freight_stay(view):
    found = sorted((r.shipment_ref, r.carrier, r.vessel) for r in view.collect())
    assert found == [("EM001", "Carrier A", "Alpha"), ("EM002", "Carrier A", "Alpha"), ("EM004", "Carrier A", "Alpha"),
                     ("EM005", "Carrier A", "Alpha"), ("EM005", "Carrier B", "Alpha"), ("em003", "Carrier A", None)]
    keyed = {r.shipment_ref: r.carrier for r in dedupe_by_key(view, SHIPMENTS).collect()}
    assert keyed["EM005"] == "Carrier B" and len(keyed) == 5
