"""Analyses for planners: how punctual departures are, which sailings lose their
cargo, which open shipments cannot go as planned, and what each shipment looked
like over time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import timestamp_literal
from tidewatch.operators import extract
from tidewatch.operators.diff import NEXT, PREV, cycle_links, dedupe_by_key, history_of
from tidewatch.plans.replay import EXCLUDE
from tidewatch.schemas import SNAPSHOT_COLUMNS
from tidewatch.sources.tables import Tables
from tidewatch.spec import SHIPMENTS, ChangeSpec

HOUR = 3_600_000_000  # microseconds


def departure_delays(tables: Tables) -> DataFrame:
    """``movement_id, carrier, load_port, etd, delay, leads``: microseconds between estimated
    and real departure of export shipments, once for each carrier name among a movement's
    ocean-freight services. ``leads`` marks one row of each movement."""
    sailed = extract.filter_ref_prefix(tables.movements).where("etd IS NOT NULL AND departed_at IS NOT NULL")
    delays = sailed.select(
        "movement_id", "origin_id", "etd", F.timestamp_diff("MICROSECOND", F.col("etd"), F.col("departed_at")).alias("delay")
    )
    paired = extract.join_service(delays, tables.movement_services)
    carried = extract.lookup(paired, tables.parties, "supplier_id", "party_id", "name", "carrier")
    by_name = Window.partitionBy("movement_id").orderBy("carrier")
    leads, last = F.row_number().over(by_name) == 1, F.lag("carrier").over(by_name)
    once = carried.withColumns({"leads": leads, "last": last}).where(F.col("leads") | ~F.col("last").eqNullSafe(F.col("carrier"))).drop("last")
    return extract.lookup(once, tables.ports, "origin_id", "location_id", "name", "load_port")


def departure_punctuality(tables: Tables) -> DataFrame:
    """Per carrier and load port, the hours between estimated and real departure
    of export shipments: count, mean, median and 90th percentile."""
    return delay_profile(departure_delays(tables))


def delay_profile(rows: DataFrame, group: Sequence[str] = ("carrier", "load_port")) -> DataFrame:
    """Exact mean, median and 90th percentile of ``delay`` in hours per group.

    Delays are counted per hour first. The counts tell which hours hold the wanted
    ranks, and only in those hours are delays told apart and ordered. So a carrier with a
    large share of the rows is never gathered in one task, and no task holds all delays.
    """
    delay, n = F.col("delay"), F.col("n")
    rows = rows.select(*group, F.floor(delay / HOUR).alias("hour"), "delay")
    whole = Window.partitionBy(*group)
    hours = rows.groupBy(*group, "hour").agg(F.count(F.lit(1)).alias("n"), F.sum(delay.cast("decimal(20,0)")).alias("total")).select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "hour")],
        "n",
        F.sum("n").over(whole.orderBy("hour")).alias("up_to"),
        F.sum("n").over(whole).alias("movements"),
        (F.sum("total").over(whole).cast("double") / F.sum("n").over(whole) / HOUR).alias("mean_delay"),
    )
    ranks = [F.expr(r) for r in ("(movements + 1) div 2", "movements div 2 + 1", "(9 * movements + 9) div 10")]

    def holds(rank: Column) -> Column:
        return (F.col("up_to") - n < rank) & (rank <= F.col("up_to"))

    wanted = hours.where(holds(ranks[0]) | holds(ranks[1]) | holds(ranks[2]))
    wanted = wanted.withColumn("before", F.col("up_to") - n).drop("n", "up_to")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "hour")]
    inside = Window.partitionBy(*group, "hour").orderBy("delay")
    values = rows.join(wanted, same).groupBy(*group, "hour", "delay").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("before", "movements", "mean_delay")]
    )
    placed = values.withColumn("up_to", F.col("before") + F.sum("n").over(inside))
    low, high, late = (F.max(F.when(holds(rank), delay)) for rank in ranks)
    return placed.groupBy(*group).agg(
        F.max("movements").alias("movements"),
        F.max("mean_delay").alias("mean_delay"),
        ((low + high) / (2 * HOUR)).alias("median_delay"),
        (late / HOUR).alias("p90_delay"),
    )


def sailing_rolls(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Per sailing (vessel and voyage): shipments ever on it, how often one was
    rolled off it or onto it from one stored cycle to the next, and how many are
    on it in the last cycle.

    Rows without a vessel or voyage are on no sailing. Counts are combined per
    shipment first, so a large sailing is spread over many tasks.
    """
    hist = history_of(history, spec, exclude=EXCLUDE)
    now, old = ("vessel", "voyage"), ("old_vessel", "old_voyage")
    sails, sailed = (F.col(v).isNotNull() & F.col(y).isNotNull() for v, y in (now, old))
    moved = (F.col("vessel") != F.col("old_vessel")) | (F.col("voyage") != F.col("old_voyage"))
    rolled = F.col("compared") & sails & sailed & moved

    def seen(names: tuple[str, str], off: Column, on: Column, last: Column) -> Column:
        return F.struct(
            F.col(names[0]).alias("vessel"), F.col(names[1]).alias("voyage"),
            off.cast("int").alias("off"), on.cast("int").alias("on"), last.cast("int").alias("last"),
        )

    no, yes = F.lit(False), F.lit(True)
    events = F.array_compact(F.array(
        F.when(sails, seen(now, no, F.coalesce(rolled, no), F.col(NEXT).isNull())),
        F.when(rolled, seen(old, yes, no, no)),
    ))
    per_shipment = hist.select(spec.key, F.inline(events)).groupBy("vessel", "voyage", spec.key).agg(
        F.sum("off").alias("off"), F.sum("on").alias("on"), F.max("last").alias("last")
    )
    return per_shipment.groupBy("vessel", "voyage").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("off").alias("rolled_off"),
        F.sum("on").alias("rolled_on"),
        F.sum("last").alias("remaining"),
    )


def schedule_conflicts(view: DataFrame, as_of: datetime | None) -> DataFrame:
    """Open shipments whose plan cannot hold: ``overdue`` if the estimated departure
    is before ``as_of``, ``connection_broken`` if a transshipment leaves before the
    shipment does. ``view`` has one row per shipment; without ``as_of`` none is overdue."""
    overdue = F.lit(False) if as_of is None else F.coalesce(F.col("etd") < timestamp_literal(as_of), F.lit(False))
    broken = F.coalesce(F.col("transship_etd") < F.col("etd"), F.lit(False))
    flagged = view.select(
        "shipment_ref", overdue.alias("overdue"), broken.alias("connection_broken"), "etd", "transship_etd",
        "carrier", "client", "load_port", "vessel", "voyage", "transship_ports", "transship_vessels",
        "owner_email", "booking_email", "cs_email",
    )
    return flagged.where("overdue OR connection_broken")


def shipment_versions(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The stored snapshots as a version history: one row per shipment and run of
    successive stored cycles in which none of its columns changed.

    Every deduped snapshot can be rebuilt from it. Rows are dealt by shipment once,
    which serves the dedupe, the numbering and the final grouping.
    """
    k, c = spec.key, spec.cycle_col
    others = [name for name in SNAPSHOT_COLUMNS if name != k]
    keyed = dedupe_by_key(history.repartition(F.col(k)), spec, by=(c,), exclude=EXCLUDE)
    by_key, state = Window.partitionBy(k).orderBy(c), F.struct(*others)
    goes_on = F.lag(c).over(by_key).eqNullSafe(F.col(PREV)) & F.lag(state).over(by_key).eqNullSafe(state)
    starts = keyed.join(cycle_links(history, c), c).withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("starts").over(by_key))
    return numbered.groupBy(k, "version", *others).agg(
        F.min(c).alias("first_cycle_id"), F.max(c).alias("last_cycle_id"), F.max(F.col(NEXT).isNull()).alias("is_current")
    ).select(k, "version", "first_cycle_id", "last_cycle_id", "is_current", *others)
