"""Planning analyses against brute-force searches over the same tables."""

import datetime as dt
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.test_analytics import history
from tidewatch import jobs
from tidewatch.operators import names
from tidewatch.plans import forecasts, routes, sailings

DAY = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


def brute_arrivals(calls, as_of):
    """Best (arrival, hops) per pair of ports by trying every hop until nothing improves."""
    trips, found = defaultdict(set), {}
    for movement, port, time in calls:
        trips[movement].add((time, port))
    hops = [(a, b) for trip in trips.values() for a in trip for b in trip if a[0] < b[0] and a[1] != b[1]]
    for source in {a[1] for a, _ in hops}:
        best = {source: (as_of, 0)}
        changed = True
        while changed:
            changed = False
            for (leaves, port), (arrives, to) in hops:
                if port in best and best[port][0] <= leaves:
                    option = (arrives, best[port][1] + 1)
                    if to != source and (to not in best or option < best[to]):
                        best[to], changed = option, True
        found |= {(source, to): b for to, b in best.items() if to != source}
    return found


def test_earliest_arrivals_match_brute_force(spark):
    random_ = random.Random(5)
    moves = [(i, random_.randrange(8), DAY + dt.timedelta(hours=random_.randrange(400))) for i in range(60)]
    legs = [(random_.randrange(70), random_.randrange(8), DAY + dt.timedelta(hours=random_.randrange(600))) for _ in range(90)]
    legs += [(3, None, DAY), (4, 5, None), legs[0]]
    movements = spark.createDataFrame(moves, "movement_id long, origin_id long, etd timestamp_ntz")
    stops = spark.createDataFrame(legs, "movement_id long, location_id long, etd timestamp_ntz")
    as_of = DAY + dt.timedelta(hours=50)
    found = {(r.from_port_id, r.to_port_id): (r.arrival, r.hops) for r in routes.earliest_arrival(movements, stops, as_of).collect()}
    calls = [x for x in moves + legs if x[1] is not None and x[2] is not None]
    # Fewer hops may reach the same arrival over a port that was first reached later.
    expected = brute_arrivals(calls, as_of)
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(found[k][1] <= expected[k][1] for k in found) and max(h for _, h in found.values()) > 2
    assert routes.earliest_arrival(movements.limit(0), stops.limit(0), None).count() == 0


def test_fewest_hops_of_the_earliest_arrival(spark):
    at = lambda h: DAY + dt.timedelta(hours=h)
    # 1 to 2 to 3 to 4 arrives at 4 when 1 to 5 to 4 does; both leave the last port in time.
    trips = [[(1, 0), (2, 1)], [(2, 1), (3, 2)], [(3, 2), (4, 9)], [(1, 0), (5, 8)], [(5, 8), (4, 9)]]
    movements = spark.createDataFrame([(i, t[0][0], at(t[0][1])) for i, t in enumerate(trips)], "movement_id long, origin_id long, etd timestamp_ntz")
    legs = spark.createDataFrame([(i, t[1][0], at(t[1][1])) for i, t in enumerate(trips)], "movement_id long, location_id long, etd timestamp_ntz")
    found = {(r.from_port_id, r.to_port_id): (r.arrival, r.hops) for r in routes.earliest_arrival(movements, legs, DAY).collect()}
    assert found[1, 4] == (at(9), 2) and found[1, 3] == (at(2), 2) and (4, 1) not in found


def test_change_patterns_match_brute_force(spark, folder):
    keyed = defaultdict(dict)
    for r in jobs.dedupe_by_key(spark, folder).collect():
        keyed[r.shipment_ref][r.cycle_id] = r
    cycles = sorted({c for rows in keyed.values() for c in rows})
    expected = set()
    for ref, rows in keyed.items():
        slip = roll = before = None
        for last, now in zip([None, *cycles], cycles):
            if now not in rows or last not in rows:
                slip = roll = None
                continue
            late, moved = rows[now].etd > rows[last].etd, rows[now].vessel != rows[last].vessel
            if slip is None:
                if late:
                    slip, before, roll = now, rows[last].etd, now if moved else None
                continue
            roll = now if roll is None and moved else roll
            if late and roll is not None:
                expected.add((ref, slip, roll, now, before, rows[now].etd, rows[now].carrier, rows[now].owner_email))
                slip = roll = None
    assert {tuple(r) for r in jobs.change_patterns(spark, folder).collect()} == expected


def test_a_pattern_starts_anew_and_ends_with_the_presence(spark):
    steps = [(0, "A", 0), (1, "B", 1), (2, "B", 2), (3, "C", 3), (5, "C", 4)]  # slip and roll at once
    steps += [(7, "D", 5), (8, "D", 6)]
    rows = [(c, "EM1", v, "1", d) for c, v, d in steps] + [(c, "EM2", "A", "1", 0) for c in (0, 1, 2, 3, 5, 6, 7, 8)]
    table = history(spark, [r[:4] for r in rows]).drop("etd").join(
        spark.createDataFrame([(r[0], r[1], DAY + dt.timedelta(days=r[4])) for r in rows], "cycle_id long, shipment_ref string, etd timestamp_ntz"),
        ["cycle_id", "shipment_ref"],
    )
    found = sailings.change_patterns(table.select(history(spark, []).columns)).collect()
    assert sorted(tuple(r)[1:4] for r in found) == [(1, 1, 2), (3, 3, 5)]


def test_similar_names_match_brute_force(spark, folder):
    def form(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
        return " ".join(plain.split())

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    extra = [(-1, "Élan  Sea"), (-2, " elan sea"), (-3, "elan se"), (-4, "elans sea"), (-5, "felan sea"), (-6, " "), (-7, None), (-8, "b"), (-9, "ç"), (-10, "bb")]
    parties = spark.read.parquet(f"{folder}/parties.parquet").select("party_id", "name").union(spark.createDataFrame(extra, "party_id long, name string"))
    counts = defaultdict(int)
    for r in parties.collect():
        if r.name is not None and form(r.name):
            counts[form(r.name)] += 1
    expected = {(a, b, 1, counts[a], counts[b]) for a in counts for b in counts if a < b and near(a, b)}
    expected |= {(a, a, 0, n, n) for a, n in counts.items() if n > 1}
    assert {tuple(r) for r in names.similar_names(parties, "party_id", "name").collect()} == expected


def test_next_sailing_skips_the_one_left_and_looks_into_later_weeks(spark):
    def row(cycle, ref, vessel, day, port="P"):
        return (cycle, ref, vessel, "1", DAY + dt.timedelta(days=day), port)

    rows = [row(0, "EM1", "A", 0), row(1, "EM1", "Z", 90), row(1, "EM2", "A", 1), row(1, "EM3", "A", 40), row(1, "EM4", "B", 60)]
    rows += [row(1, "EM5", "A", 60), row(1, "EM6", "B", 2, "Q"), row(0, "EM7", "A", 0, None), row(1, "EM7", "C", 0, None)]
    cols = ["cycle_id", "shipment_ref", "vessel", "voyage", "etd", "load_port"]
    empty = history(spark, [])
    table = spark.createDataFrame([tuple(dict(zip(cols, r)).get(c, DAY if c == "taken_at" else None) for c in empty.columns) for r in rows], empty.schema)
    found = {r.shipment_ref: (r.next_vessel, r.next_etd) for r in sailings.next_sailing(table).collect()}
    assert found == {"EM1": ("B", DAY + dt.timedelta(days=60)), "EM7": (None, None)}


def test_forecast_without_past_departures(spark, tmp_path):
    from tidewatch.schemas import SOURCE_TABLES
    from tidewatch.sources.tables import Tables

    for name in SOURCE_TABLES:
        table = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet")
        if name == "movements":
            table = table.where(F.col("departed_at").isNull())
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = forecasts.departure_forecast(Tables(spark, str(tmp_path))).collect()
    assert rows and {(r.basis, r.movements, r.median_delay, r.expected_departure) for r in rows} == {("all", 0, None, None)}
    assert forecasts.punctuality_shifts(Tables(spark, str(tmp_path))).count() == 0
