"""Business rules applied to a diff, and the change-log rows they let through.

Two gates work at different grains and in a fixed order:

1. the **reason gate** judges a whole key: if a date field changed, the key's
   changes survive only when the new row's transfer reason is non-blank (or,
   in the default mode, never); a key that fails loses all its changes;
2. the **departure gate** judges single fields after the unpivot: a field whose
   name contains the departure marker survives only when the shipment's
   departure is confirmed.

Swapping them would hide a date change of a transshipment field from the reason
gate and let the key's other changes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import non_blank
from tidewatch.operators.diff import diff_events
from tidewatch.spec import ChangeSpec


def reason_keeps(spec: ChangeSpec) -> Column:
    """Whether a changed key survives the reason gate under ``spec``."""
    if spec.reason_col is None:
        return ~F.col("date_changed")
    return ~F.col("date_changed") | non_blank(F.col(spec.reason_col))


def reason_gate(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per changed key: ``date_changed``, ``keep_default`` (the reason
    counts as blank) and ``keep_with_reason`` (the new row's reason must be
    non-blank when a date changed)."""
    reason = spec.reason_col or "transfer_reason"
    return hist.where("changed").select(
        spec.cycle_col,
        spec.key,
        "date_changed",
        (~F.col("date_changed")).alias("keep_default"),
        (~F.col("date_changed") | non_blank(F.col(reason))).alias("keep_with_reason"),
    )


def departure_lookup(movements: DataFrame, key: str = "shipment_ref") -> DataFrame:
    """Latest confirmed departure per exact reference, over all movements that
    have one.

    No prefix or status filter applies. The aggregate is combined map-side, so
    a reference shared by many movements costs one row per map task.
    """
    return (
        movements.where(F.col(key).isNotNull() & F.col("departed_at").isNotNull())
        .groupBy(key)
        .agg(F.max("departed_at").alias("departed_at"))
    )


def departure_keeps(spec: ChangeSpec) -> Column:
    """Whether a field change survives the departure gate."""
    return ~F.col("field").contains(spec.departure_marker) | F.col("departed_at").isNotNull()


def enrich_changes(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The new row's descriptive attributes for each changed key.

    Within one pass the attributes sit on the new row itself, so no join is
    needed; a key missing from the new side cannot be changed.
    """
    return hist.where("changed").select(spec.cycle_col, spec.key, *spec.enrich)


def candidate_rows(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Every differing tracked field of every changed key (before the gates),
    with the enrichment columns and whether the key passed the reason gate."""
    return hist.where("changed").select(
        spec.key,
        *spec.enrich,
        spec.cycle_col,
        reason_keeps(spec).alias("reason_kept"),
        F.inline("changes"),
        *(["last_removal"] if "last_removal" in hist.columns else []),
    )


def with_departures(rows: DataFrame, departures: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Attach ``departed_at`` by exact key and the departure-gate verdict."""
    return rows.join(departures, spec.key, "left").withColumn("departure_kept", departure_keeps(spec))


def to_log(rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Project gated rows to the change-log columns in stored order."""
    return rows.select(*spec.log_columns, spec.cycle_col)


def log_rows(hist: DataFrame, departures: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The change-log rows both gates let through, with the log columns."""
    rows = candidate_rows(hist, spec).where("reason_kept")
    return to_log(with_departures(rows, departures, spec).where("departure_kept"), spec)


def gated_changes(hist: DataFrame, departures: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The field changes the gates drop, each with the gate that dropped it.

    With the kept rows of :func:`log_rows`, every differing field appears once.
    """
    rows = with_departures(candidate_rows(hist, spec), departures, spec)
    return rows.where(~F.col("reason_kept") | ~F.col("departure_kept")).select(
        spec.cycle_col,
        spec.key,
        "field",
        "old_value",
        "new_value",
        F.when(~F.col("reason_kept"), F.lit("reason_gate"))
        .otherwise(F.lit("departure_gate"))
        .alias("dropped_by"),
    )


def diff_summary(hist: DataFrame, links: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Per pair of consecutive present cycles, the number of added, removed and
    changed keys, counting a changed key only if it survives the reason gate.
    Every status of every pair is present, zero included.

    The gate verdict rides on each diff event, so the annotated history is
    read once; the grid of statuses comes from exploding the three names on
    each cycle-link row (one row per cycle), and the counts are joined onto it.
    """
    c = spec.cycle_col
    events = diff_events(hist, spec, payload=reason_keeps(spec))
    counted = (
        events.where((F.col("status") != "changed") | F.col("payload"))
        .groupBy(c, "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    statuses = F.array(F.lit("added"), F.lit("removed"), F.lit("changed"))
    grid = links.where(F.col("prev_cycle_id").isNotNull()).select(c, F.explode(statuses).alias("status"))
    return grid.join(counted, [c, "status"], "left").select(
        c, "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
