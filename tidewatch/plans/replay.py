"""The change log that polling every stored snapshot cycle in order would leave,
computed at once from the stored history.

One plan: dedupe each cycle (shuffle by cycle and key, with a map-side top-1),
annotate every keyed row with its key's history (shuffle by key), unpivot the
gated changes and attach departures by key (the departure aggregate is
shuffled by key; the log side keeps its key partitioning). Nothing is
collected or looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators import rules
from tidewatch.operators.diff import history_of, visible, with_removals
from tidewatch.spec import SHIPMENTS, ChangeSpec

EXCLUDE = ("taken_at",)


def annotated_history(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The stored history deduped per cycle and annotated by
    :func:`tidewatch.operators.diff.key_history`, with removal windows."""
    return with_removals(history_of(history, spec, exclude=EXCLUDE), spec)


def gated_rows(history: DataFrame, movements: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Every candidate field change with both gate verdicts and removal info."""
    hist = annotated_history(history, spec)
    departures = rules.departure_lookup(movements, spec.key)
    return rules.with_departures(rules.candidate_rows(hist, spec), departures, spec)


def appended_log(history: DataFrame, movements: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """All rows the monitor appends over the history, before any purge."""
    rows = gated_rows(history, movements, spec)
    return rules.to_log(rows.where("reason_kept AND departure_kept"), spec)


def history_replay(history: DataFrame, movements: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The visible change log after the last cycle: appended rows whose key was
    not removed at a later cycle (so only keys present in the last cycle, and
    only rows logged after their latest arrival)."""
    rows = gated_rows(history, movements, spec)
    kept = rows.where("reason_kept AND departure_kept").where(
        visible(F.col("last_removal"), F.col(spec.cycle_col))
    )
    return rules.to_log(kept, spec)


def change_history_by_field(
    history: DataFrame, movements: DataFrame, spec: ChangeSpec = SHIPMENTS
) -> DataFrame:
    """Appended log rows per (cycle, field), before any purge."""
    return (
        appended_log(history, movements, spec)
        .groupBy(spec.cycle_col, "field")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def gated_changes(history: DataFrame, movements: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The field changes the gates drop over the history, with the dropping gate."""
    hist = history_of(history, spec, exclude=EXCLUDE)
    return rules.gated_changes(hist, rules.departure_lookup(movements, spec.key), spec)


def carrier_roll_rate(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Per carrier: shipments tracked in the stored history, shipments with a
    logged vessel change (a rolled booking), the number of such changes and the
    rolled share. Counts come from the appended log, before purges; a shipment
    that changed carrier counts under each carrier it had.

    The history is annotated once. Counts are combined per carrier and shipment
    first, so a carrier holding most shipments is still spread over many tasks.
    The departure gate concerns transshipment fields only, so vessel changes need
    no departures.
    """
    hist = history_of(history, spec, exclude=EXCLUDE)
    logged = F.col("changed") & rules.reason_keeps(spec) & ~F.col("old_vessel").eqNullSafe(F.col("vessel"))
    per_shipment = hist.groupBy("carrier", spec.key).agg(F.count_if(logged).alias("changes"))
    rolled = F.count_if(F.col("changes") > 0)
    return per_shipment.groupBy("carrier").agg(
        F.count(spec.key).alias("shipments"),
        rolled.alias("rolled_shipments"),
        F.sum("changes").alias("vessel_changes"),
        (rolled / F.count(spec.key)).alias("roll_share"),
    )


def shipment_presence_runs(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Per shipment, each unbroken run of consecutive present cycles in which it
    was in the view: first and last cycle, number of cycles, and whether the
    run reaches the last present cycle (the shipment is still open).

    A run starts at a row its key did not have in the previous present cycle;
    a running count of starts numbers the runs within the key partition of the
    annotated history, so the grouping needs no further shuffle.
    """
    k, c = spec.key, spec.cycle_col
    hist = history_of(history, spec, exclude=EXCLUDE)
    starts = F.when(F.col("compared"), 0).otherwise(1)
    w = Window.partitionBy(k).orderBy(c).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = hist.withColumn("__run", F.sum(starts).over(w))
    return runs.groupBy(k, "__run").agg(
        F.min(c).alias("first_cycle_id"),
        F.max(c).alias("last_cycle_id"),
        F.count(F.lit(1)).cast("bigint").alias("cycles"),
        F.max(F.col("next_cycle_id").isNull()).alias("open_at_end"),
    ).drop("__run")


def departure_slippage(history: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Per carrier (of the new row): how often the departure estimate moved
    between consecutive present cycles of a shipment, how often later or
    earlier, the mean shift and the largest delay in hours. Only shifts between
    two known estimates count; no gate applies, since this measures the data,
    not the log.

    The mean is the exact sum of microseconds divided once by the count, so it
    does not depend on how the rows are partitioned.
    """
    hist = history_of(history, spec, exclude=EXCLUDE)
    old, new = F.col("old_etd"), F.col("etd")
    shifts = hist.where(F.col("compared") & old.isNotNull() & new.isNotNull() & (old != new)).select(
        "carrier", F.timestamp_diff("MICROSECOND", old, new).alias("shift")
    )
    hours = 3_600_000_000.0
    return shifts.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("etd_changes"),
        F.count(F.when(F.col("shift") > 0, 1)).cast("bigint").alias("later"),
        F.count(F.when(F.col("shift") < 0, 1)).cast("bigint").alias("earlier"),
        (F.sum(F.col("shift").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / hours).alias("mean_shift_hours"),
        (F.max(F.when(F.col("shift") > 0, F.col("shift"))).cast("double") / hours).alias("max_delay_hours"),
    )
