"""Snapshot diffing: dedupe, cycle links and the per-key change history.

The central operator is :func:`key_history`. Given keyed snapshots of any number
of cycles, it makes one pass with windows partitioned by the key and ordered by
cycle. Each row of shipment ``k`` in cycle ``c`` learns the key's previous and
next cycles and its previous tracked values. From that row alone follow:

* ``added``: ``c`` has a previous present cycle ``p`` and ``k`` was not in ``p``;
* ``changed``: ``k`` was in ``p`` and a tracked field differs (NULL-safe);
* ``removed`` (at the next present cycle ``n``): ``k`` is not in ``n``.

The same pass serves a single poll (two cycles: the stored snapshot and the
current view), a replay of the whole stored history and each streamed batch,
so all three produce identical logs. It shuffles the keyed rows once, by key;
a key holds at most one row per cycle after :func:`dedupe_by_key`, so no task
holds more than a key's own history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import render_value
from tidewatch.spec import ChangeSpec

PREV = "prev_cycle_id"
NEXT = "next_cycle_id"
KEY_PREV = "key_prev_cycle"
KEY_NEXT = "key_next_cycle"


def old_name(field: str) -> str:
    """Column holding a tracked field's value in the previous cycle."""
    return f"old_{field}"


def dedupe_by_key(
    df: DataFrame,
    spec: ChangeSpec,
    by: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per ``(*by, key)`` with a fixed, total tie-break.

    The kept row has the greatest ``spec.tiebreak_desc`` (NULL lowest); remaining
    ties go to the row smallest in the other columns, compared in frame order
    with NULLs last. Rows still tied are identical, so the result is
    deterministic. Columns in ``exclude`` are neither compared nor returned.

    ``row_number() == 1`` lets Spark keep only the best row of each group in
    every map task before the shuffle, so a large group of repeated rows is
    reduced where it lies.
    """
    keep = [c for c in df.columns if c not in exclude]
    skip = {spec.key, spec.tiebreak_desc, *by}
    order: list[Column] = []
    if spec.tiebreak_desc is not None:
        order.append(F.col(spec.tiebreak_desc).desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in keep if c not in skip]
    w = Window.partitionBy(*by, spec.key).orderBy(*order)
    return (
        df.select(*keep)
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def cycle_links(history: DataFrame, cycle_col: str = "cycle_id") -> DataFrame:
    """One row per present cycle with the previous and next present cycles.

    Missing cycles are skipped. The window runs over the distinct cycle ids
    only (one row per cycle, after a map-side distinct), never over snapshot rows.
    """
    cycles = history.select(cycle_col).where(F.col(cycle_col).isNotNull()).distinct()
    w = Window.orderBy(cycle_col)
    return cycles.select(
        cycle_col,
        F.lag(cycle_col).over(w).alias(PREV),
        F.lead(cycle_col).over(w).alias(NEXT),
    )


def _differs(field: str) -> Column:
    return ~F.col(old_name(field)).eqNullSafe(F.col(field))


def key_history(keyed: DataFrame, links: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Annotate each keyed snapshot row with what happened to its key.

    ``keyed`` has at most one row per (cycle, key); ``links`` comes from
    :func:`cycle_links`. Added columns: ``prev_cycle_id`` and ``next_cycle_id``
    (neighbouring present cycles), ``key_prev_cycle`` and ``key_next_cycle``
    (the key's own neighbouring cycles), ``old_<field>`` for each tracked field,
    and the flags ``arrived``, ``compared``, ``leaves``, plus ``changes`` (the
    differing tracked fields as ``(field, old_value, new_value)`` with rendered
    values, in tracked order), ``changed``, ``date_changed`` and
    ``removal_cycle`` (the cycle at which the key is found gone, if it leaves).
    """
    k, c = spec.key, spec.cycle_col
    types = {f.name: f.dataType for f in keyed.schema.fields}
    w = Window.partitionBy(k).orderBy(c)
    windowed = keyed.join(links, c, "inner").select(
        *keyed.columns,
        PREV,
        NEXT,
        F.lag(c).over(w).alias(KEY_PREV),
        F.lead(c).over(w).alias(KEY_NEXT),
        *[F.lag(f).over(w).alias(old_name(f)) for f in spec.tracked],
    )
    prev, nxt = F.col(PREV), F.col(NEXT)
    key_prev, key_next = F.col(KEY_PREV), F.col(KEY_NEXT)
    arrived = prev.isNotNull() & (key_prev.isNull() | (key_prev != prev))
    compared = key_prev.isNotNull() & (key_prev == prev)
    leaves = nxt.isNotNull() & (key_next.isNull() | (key_next != nxt))
    changes = F.array_compact(
        F.array(
            *[
                F.when(
                    _differs(f),
                    F.struct(
                        F.lit(f).alias("field"),
                        render_value(F.col(old_name(f)), types[f]).alias("old_value"),
                        render_value(F.col(f), types[f]).alias("new_value"),
                    ),
                )
                for f in spec.tracked
            ]
        )
    )
    date_changed = F.lit(False)
    for f in spec.date_fields:
        date_changed = date_changed | _differs(f)
    return (
        windowed.withColumn("arrived", arrived)
        .withColumn("compared", compared)
        .withColumn("leaves", leaves)
        .withColumn("changes", F.when(compared, changes))
        .withColumn("changed", F.coalesce(F.size("changes") > 0, F.lit(False)))
        .withColumn("date_changed", F.col("changed") & date_changed)
        .withColumn("removal_cycle", F.when(leaves, nxt))
    )


def history_of(history: DataFrame, spec: ChangeSpec, exclude: Sequence[str] = ()) -> DataFrame:
    """Dedupe every cycle of a stored history and run :func:`key_history` on it.

    The cycle links come from a scan of the cycle column alone: deduping keeps
    at least one row per present cycle, so the present cycles are the same.
    Rows are dealt by key before the dedupe, which serves both of its windows.
    """
    keyed = dedupe_by_key(history.repartition(F.col(spec.key)), spec, by=(spec.cycle_col,), exclude=exclude)
    return key_history(keyed, cycle_links(history, spec.cycle_col), spec)


def diff_events(hist: DataFrame, spec: ChangeSpec, payload: Column | None = None) -> DataFrame:
    """Each annotated row emits its own event (added or changed) at its cycle
    and, if the key leaves, a ``removed`` event at the next present cycle, all
    in one pass. ``payload`` (a column of the row) rides along with the row's
    own event; the removed event carries NULL."""
    k, c = spec.key, spec.cycle_col
    own = F.when(F.col("arrived"), F.lit("added")).when(F.col("changed"), F.lit("changed"))
    carried = payload if payload is not None else F.lit(None)
    events = F.array_compact(
        F.array(
            F.when(
                own.isNotNull(),
                F.struct(
                    F.col(c).alias("e_cycle"),
                    F.col(PREV).alias("e_prev"),
                    own.alias("status"),
                    carried.alias("payload"),
                ),
            ),
            F.when(
                F.col("leaves"),
                F.struct(
                    F.col(NEXT).alias("e_cycle"),
                    F.col(c).alias("e_prev"),
                    F.lit("removed").alias("status"),
                    F.lit(None).cast(hist.select(carried).schema[0].dataType).alias("payload"),
                ),
            ),
        )
    )
    return hist.select(k, F.inline(events)).select(
        F.col("e_cycle").alias(c), F.col("e_prev").alias(PREV), k, "status", "payload"
    )


def snapshot_diff(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """``(cycle_id, prev_cycle_id, key, status)`` for every added, removed or
    changed key between consecutive present cycles; unchanged keys are absent."""
    return diff_events(hist, spec).drop("payload")


def removed_keys(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """``(key, cycle_id)`` for every key and cycle at which it is found gone."""
    return hist.where("leaves").select(spec.key, F.col("removal_cycle").alias(spec.cycle_col))


def key_sets(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """For consecutive present cycles ``p`` -> ``c``: the key sets ``union``,
    ``removed`` (in p only), ``added`` (in c only) and ``compared`` (in both),
    one row per (cycle_id = c, key, set)."""
    k, c = spec.key, spec.cycle_col
    here = F.when(F.col("arrived"), F.lit("added")).when(F.col("compared"), F.lit("compared"))
    sets = F.array_compact(
        F.array(
            F.when(here.isNotNull(), F.struct(F.col(c).alias("e_cycle"), here.alias("key_set"))),
            F.when(F.col(PREV).isNotNull(), F.struct(F.col(c).alias("e_cycle"), F.lit("union").alias("key_set"))),
            F.when(F.col("leaves"), F.struct(F.col(NEXT).alias("e_cycle"), F.lit("removed").alias("key_set"))),
            F.when(F.col("leaves"), F.struct(F.col(NEXT).alias("e_cycle"), F.lit("union").alias("key_set"))),
        )
    )
    return hist.select(k, F.inline(sets)).select(F.col("e_cycle").alias(c), k, "key_set")


def field_changes(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """``(cycle_id, key, changes)`` for every changed key."""
    return hist.where("changed").select(spec.cycle_col, spec.key, "changes")


def unpivot_changes(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per changed key and differing tracked field, before any gate."""
    return field_changes(hist, spec).select(spec.cycle_col, spec.key, F.inline("changes"))


def diff_json(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One JSON document per diff row: ``{key, status, changes: [{field, old,
    new}]}``, dates as text, NULLs written out; added and removed keys carry an
    empty change list."""
    k, c = spec.key, spec.cycle_col
    as_doc = F.transform(
        "changes",
        lambda x: F.struct(
            x["field"].alias("field"), x["old_value"].alias("old"), x["new_value"].alias("new")
        ),
    )
    empty = F.array().cast("array<struct<field:string,old:string,new:string>>")
    events = diff_events(hist, spec, payload=as_doc)
    doc = F.to_json(
        F.struct(
            F.col(k).alias("key"),
            F.col("status"),
            F.coalesce(F.col("payload"), empty).alias("changes"),
        ),
        {"ignoreNullFields": "false"},
    )
    return events.select(c, k, "status", doc.alias("doc"))


def with_removals(hist: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Add ``last_removal``, the key's latest removal cycle (NULL if never removed).

    A change logged at cycle ``c`` stays visible exactly when the key is not
    removed at any later cycle, i.e. when ``last_removal`` is NULL or below ``c``.
    The window reuses the key partitioning of :func:`key_history`.
    """
    return hist.withColumn("last_removal", F.max("removal_cycle").over(Window.partitionBy(spec.key)))


def visible(last_removal: Column, cycle: Column) -> Column:
    """A logged change stays visible when its key was not removed afterwards."""
    return last_removal.isNull() | (last_removal < cycle)
