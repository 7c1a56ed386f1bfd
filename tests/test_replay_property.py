"""The replayed log equals a brute-force replay that polls cycle by cycle in
plain Python, on random histories, however the rows are partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewatch.plans import replay
from tidewatch.schemas import MOVEMENTS, SNAPSHOT_COLUMNS, SNAPSHOT_HISTORY
from tidewatch.spec import SHIPMENTS

KEYS = ["EM1", "EM2", "em1", "EM3"]
T0 = dt.datetime(2026, 3, 1)
ETDS = [T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, microseconds=120000)]

row = st.fixed_dictionaries(
    {
        "cycle_id": st.integers(0, 6),
        "shipment_ref": st.sampled_from(KEYS),
        "vessel": st.sampled_from(["A", "B", None]),
        "etd": st.sampled_from(ETDS),
        "transship_vessels": st.sampled_from(["X", "X / Y", None]),
        "voyage": st.sampled_from(["V1", "V2"]),
        "carrier": st.sampled_from(["C1", "C2", None]),
    }
)


def brute_force(rows, departed):
    """Poll the cycles one after another, as the monitor does."""
    others = [c for c in SNAPSHOT_COLUMNS if c not in ("shipment_ref", "carrier")]

    def tie_break(rs):
        """Greatest carrier first (NULL lowest), then smallest other columns,
        NULLs last: two stable sorts, the minor key first."""
        rs = sorted(rs, key=lambda r: [(False, r[c]) if r.get(c) is not None else (True,) for c in others])
        with_carrier = sorted((r for r in rs if r.get("carrier") is not None), key=lambda r: r["carrier"], reverse=True)
        return with_carrier + [r for r in rs if r.get("carrier") is None]

    by_cycle = {}
    for r in rows:
        by_cycle.setdefault(r["cycle_id"], []).append(r)
    keyed = {}
    for c, rs in by_cycle.items():
        best = {}
        for r in tie_break(rs):
            best.setdefault(r["shipment_ref"], r)
        keyed[c] = best
    log = []
    cycles = sorted(keyed)

    def render(v):
        if isinstance(v, dt.datetime):
            text = v.strftime("%Y-%m-%d %H:%M:%S")
            return text + (f".{v.microsecond:06d}" if v.microsecond else "")
        return v

    for p, c in zip(cycles, cycles[1:]):
        old, new = keyed[p], keyed[c]
        for k in set(old) - set(new):
            log = [e for e in log if e[0] != k]
        for k in sorted(set(old) & set(new)):
            diffs = [f for f in SHIPMENTS.tracked if old[k].get(f) != new[k].get(f)]
            if any(f in SHIPMENTS.date_fields for f in diffs):
                continue
            for f in diffs:
                if "transship" in f and k not in departed:
                    continue
                log.append((k, f, render(old[k].get(f)), render(new[k].get(f)), c))
    return sorted(log, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), departed=st.sets(st.sampled_from(KEYS)), parts=st.integers(1, 5))
def test_replay_matches_brute_force(spark, rows, departed, parts):
    full = []
    for r in rows:
        d = {c: None for c in SNAPSHOT_HISTORY.fieldNames()}
        d.update(r)
        d["taken_at"] = T0
        full.append(tuple(d[c] for c in SNAPSHOT_HISTORY.fieldNames()))
    history = spark.createDataFrame(full, SNAPSHOT_HISTORY).repartition(parts)
    movement_rows = []
    for i, k in enumerate(sorted(departed)):
        m = {c: None for c in MOVEMENTS.fieldNames()}
        m.update({"movement_id": i, "shipment_ref": k, "departed_at": T0})
        movement_rows.append(tuple(m[c] for c in MOVEMENTS.fieldNames()))
    movements = spark.createDataFrame(movement_rows, MOVEMENTS)
    got = replay.history_replay(history, movements, SHIPMENTS)
    got_rows = sorted(
        ((r.shipment_ref, r.field, r.old_value, r.new_value, r.cycle_id) for r in got.collect()), key=repr
    )
    assert got_rows == brute_force(rows, departed)
