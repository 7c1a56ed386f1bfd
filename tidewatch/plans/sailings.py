"""Analyses of the stored snapshots that follow sailings and repeated trouble."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.diff import history_of
from tidewatch.plans.replay import EXCLUDE
from tidewatch.spec import SHIPMENTS, ChangeSpec

#: Sailings of one port are searched in spans of so many days, each by its own task.
SPAN_DAYS = 7


def rolled() -> Column:
    """Whether a shipment of an annotated history left its sailing for another one. A
    sailing is a vessel and a voyage; without either there is none."""
    known = F.forall(F.array("vessel", "voyage", "old_vessel", "old_voyage"), lambda v: v.isNotNull())
    moved = (F.col("vessel") != F.col("old_vessel")) | (F.col("voyage") != F.col("old_voyage"))
    return F.col("compared") & known & moved


def following(rows: DataFrame, place: list[str], at: str) -> DataFrame:
    """For each row the first ``sailing`` of its place that comes later by ``at``, and the
    first one after it that is another: ``found`` and ``instead`` in a struct.

    Rows with a ``roll`` ask and have no sailing. ``earliest`` marks a place's first sailing,
    and ``instead`` is what follows a row's own. Rows are read from the last to the first,
    which takes one pass; at one time rolls come first, so what a roll has behind it is later.
    """
    back = Window.partitionBy(*place).orderBy(F.desc(at), F.col("roll").isNull(), F.desc("sailing"))
    before = F.expr("lead(sailing) IGNORE NULLS").over(back)
    rows = rows.withColumn("before", before)
    change = F.when(other("sailing", F.col("before.vessel"), F.col("before.voyage")), F.col("sailing"))
    behind = back.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("change", change).withColumn("instead", F.last("change", ignorenulls=True).over(behind))
    seen = F.when(F.col("sailing").isNotNull(), F.struct(F.col("sailing"), F.col("instead")))
    return rows.withColumn("found", F.last(seen, ignorenulls=True).over(behind)).withColumn("earliest", F.col("before").isNull())


def other(sailing: str, vessel: Column, voyage: Column) -> Column:
    """Whether ``sailing`` is another one than that of ``vessel`` and ``voyage``."""
    return (F.col(f"{sailing}.vessel") != vessel) | (F.col(f"{sailing}.voyage") != voyage)


def next_sailing(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """For each rolled shipment the first later sailing from its load port in that cycle,
    beside the one that it left and the one that it got.

    A port's sailings are dealt by cycle and week. Each roll looks ahead in its own week
    first. A week is summed up by its first sailing and its first other one, which is all
    that a roll of an earlier week can need.
    """
    hist = history_of(history, spec, exclude=EXCLUDE)
    port = ["cycle_id", "load_port"]
    sides = [(f"{old}{c}", f"{side}_{c}") for old, side in (("old_", "from"), ("", "to")) for c in ("vessel", "voyage", "etd")]
    sailing, roll = F.struct("etd", "vessel", "voyage"), F.struct(F.col(spec.key), *[F.col(c).alias(name) for c, name in sides])
    offered = F.col("vessel").isNotNull() & F.col("voyage").isNotNull() & F.col("load_port").isNotNull()
    # One pass over the history gives both the sailings and the rolls.
    events = F.array_compact(F.array(
        F.when(offered, F.struct(F.col("etd").alias("time"), sailing.alias("sailing"), F.when(F.lit(False), roll).alias("roll"))),
        F.when(rolled(), F.struct(F.col("old_etd").alias("time"), F.when(F.lit(False), sailing).alias("sailing"), roll.alias("roll"))),
    ))
    events = hist.select(*port, F.inline(events)).withColumn("span", F.floor(F.unix_date(F.to_date("time")) / SPAN_DAYS))

    def choice() -> Column:
        left = F.col("roll.from_vessel"), F.col("roll.from_voyage")
        return F.when(other("found.sailing", *left), F.col("found.sailing")).otherwise(F.col("found.instead"))

    near = following(events, [*port, "span"], "time").where("roll IS NOT NULL OR earliest").withColumn("next", choice())
    asked = F.when(F.col("roll").isNotNull(), F.array("sailing")).otherwise(F.array_compact(F.array("sailing", "instead")))
    weeks = near.select(*port, "span", "roll", "next", F.explode(asked).alias("sailing"))
    far = following(weeks, port, "span").where("roll IS NOT NULL").withColumn("next", F.coalesce("next", choice()))
    return far.select(
        f"roll.{spec.key}", *port, *[f"roll.{name}" for _, name in sides],
        *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("vessel", "voyage", "etd")],
    )


def change_patterns(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Shipments whose departure slips, whose vessel changes, and whose departure slips again.

    Only cycles with a slip or a vessel change are gathered, in order, for each unbroken
    presence of a shipment; a small automaton then runs over them. After a find the
    search starts anew.
    """
    k, c = spec.key, spec.cycle_col
    presence = F.sum(F.when(F.col("compared"), 0).otherwise(1)).over(Window.partitionBy(k).orderBy(c))
    hist = history_of(history, spec, exclude=EXCLUDE).withColumn("presence", presence)
    slips = F.col("compared") & (F.col("etd") > F.col("old_etd"))
    rolls = F.col("compared") & ~F.col("vessel").eqNullSafe(F.col("old_vessel"))
    steps = hist.select(
        k, "presence", F.struct(c, slips.alias("slips"), rolls.alias("rolls"), "old_etd", "etd", "carrier", "owner_email").alias("step")
    ).where("step.slips OR step.rolls")
    runs = steps.groupBy(k, "presence").agg(F.array_sort(F.collect_list("step")).alias("steps"))

    # State: the first slip, the vessel change after it, and what was found so far.
    find = "struct<first_slip_cycle:bigint,roll_cycle:bigint,second_slip_cycle:bigint,etd_before:timestamp_ntz,etd_after:timestamp_ntz,carrier:string,owner_email:string>"
    state = f"struct<slip:bigint,before:timestamp_ntz,roll:bigint,found:array<{find}>>"

    def as_state(slip, before, roll, found) -> Column:
        return F.struct(slip.alias("slip"), before.alias("before"), roll.alias("roll"), found.alias("found")).cast(state)

    def follow(now: Column, step: Column) -> Column:
        roll = F.coalesce(now["roll"], F.when(step["rolls"], step[c]))
        complete = F.struct(now["slip"], roll, step[c], now["before"], step["etd"], step["carrier"], step["owner_email"])
        nothing = F.lit(None)
        return (
            F.when(now["slip"].isNull() & ~step["slips"], now)
            .when(now["slip"].isNull(), as_state(step[c], step["old_etd"], roll, now["found"]))
            .when(step["slips"] & roll.isNotNull(), as_state(nothing, nothing, nothing, F.concat(now["found"], F.array(complete.cast(find)))))
            .otherwise(as_state(now["slip"], now["before"], roll, now["found"]))
        )

    start = as_state(F.lit(None), F.lit(None), F.lit(None), F.array().cast(f"array<{find}>"))
    return runs.select(k, F.inline(F.aggregate("steps", start, follow)["found"]))
