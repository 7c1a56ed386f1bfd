"""Report invariants on random change logs: outline numbering, counts, bands
and the global sort position."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewatch.operators import report
from tidewatch.schemas import CHANGE_LOG

FIELDS = ["vessel", "etd", "transship_vessels", "transship_etd", "voyage", "other"]

entry = st.tuples(st.sampled_from(["S1", "S2", "s1", "S3 ", "S4"]), st.integers(0, 9), st.sampled_from(FIELDS))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.sets(entry, min_size=1, max_size=40), parts=st.integers(1, 4))
def test_report_invariants(spark, entries, parts):
    cols = CHANGE_LOG.fieldNames()
    rows = []
    for ref, cycle, field in entries:
        row = {c: None for c in cols}
        row.update({"shipment_ref": ref, "cycle_id": cycle, "field": field})
        rows.append(tuple(row[c] for c in cols))
    log = spark.createDataFrame(rows, CHANGE_LOG).repartition(parts)
    rep = report.change_report(log)
    got = rep.collect()
    by_ref = {}
    for r in got:
        by_ref.setdefault(r.shipment_ref, []).append(r)
    order = {f: i for i, f in enumerate(FIELDS)}
    for ref, rs in by_ref.items():
        n = len(rs)
        assert sorted(r.row_in_group for r in rs) == list(range(1, n + 1))
        assert all(r.change_count == n for r in rs)
        assert all(r.is_detail == (r.row_in_group > 1) for r in rs)
        band = "high" if n >= 4 else "medium" if n == 3 else "low"
        assert all(r.severity == band for r in rs)
        outline = [(r.cycle_id, order[r.field]) for r in sorted(rs, key=lambda r: r.row_in_group)]
        assert outline == sorted(outline)
    positions = sorted(report.report_sort(rep).collect(), key=lambda r: r.position)
    assert [r.position for r in positions] == list(range(1, len(got) + 1))
    keys = [(r.shipment_ref, r.row_in_group) for r in positions]
    assert keys == sorted(keys)
