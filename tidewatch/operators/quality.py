"""Data-quality checks on the operational tables and the snapshot history.

These reports explain what the monitor sees: ids that resolve to nothing,
references that give several view rows, and stored cycles that repeat rows or
hold conflicting rows for one key. All are aggregations combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.diff import NEXT, PREV, cycle_links
from tidewatch.schemas import SNAPSHOT_COLUMNS

# Lookup roles of a movement checked for dangling ids: (movement column,
# lookup table, lookup id column).
REFERENCE_ROLES = (
    ("origin_id", "ports", "location_id"),
    ("destination_id", "ports", "location_id"),
    ("vessel_id", "vessels", "vessel_id"),
    ("voyage_id", "voyages", "voyage_id"),
    ("client_id", "parties", "party_id"),
    ("reason_id", "transfer_reasons", "reason_id"),
    ("owner_id", "staff_users", "user_id"),
    ("booking_user_id", "staff_users", "user_id"),
    ("cs_user_id", "staff_users", "user_id"),
)


def dangling_references(movements: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per lookup role: movement rows with a NULL id, rows whose id has no
    lookup row, and the number of distinct such ids. Repeated rows count.

    Rows are counted per role and id first, so each distinct id is looked up
    once and a client with many movements costs no more than any other. Every
    role is returned, also for a table without movements.
    """
    roles = [fk for fk, _, _ in REFERENCE_ROLES]
    counted = movements.unpivot([], roles, "role", "id").groupBy("role", "id").agg(F.count(F.lit(1)).alias("n"))
    known = [
        lookups[table].select(F.lit(fk).alias("role"), F.col(key).alias("id"), F.lit(True).alias("found"))
        for fk, table, key in REFERENCE_ROLES
    ]
    looked_up = counted.join(reduce(DataFrame.unionByName, known), ["role", "id"], "left")
    rows = []
    for fk in roles:
        null = (F.col("role") == fk) & F.col("id").isNull()
        dangling = (F.col("role") == fk) & F.col("id").isNotNull() & F.col("found").isNull()
        rows.append(
            F.struct(
                F.lit(fk).alias("role"),
                F.coalesce(F.sum(F.when(null, F.col("n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).alias("dangling_rows"),
                F.count_if(dangling).alias("dangling_ids"),
            )
        )
    return looked_up.agg(F.array(*rows).alias("roles")).select(F.inline("roles"))


def duplicate_keys(view: DataFrame, key: str = "shipment_ref") -> DataFrame:
    """Keys with more than one view row: the row count, the distinct movements
    and the distinct non-NULL carriers behind them. ``view`` must carry
    ``movement_id``."""
    return (
        view.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("view_rows"),
            F.count_distinct("movement_id").alias("movements"),
            F.count_distinct("carrier").alias("carriers"),
        )
        .where(F.col("view_rows") > 1)
        .select(
            key,
            F.col("view_rows").cast("bigint"),
            F.col("movements").cast("bigint"),
            F.col("carriers").cast("bigint"),
        )
    )


def snapshot_history_quality(history: DataFrame, key: str = "shipment_ref") -> DataFrame:
    """Per present cycle: rows repeating another row in all snapshot columns
    (``taken_at`` ignored), keys with two or more different rows, and the number
    of absent cycle ids just before it.

    Exact copies collapse in the first, map-side-combined aggregate.
    """
    distinct_rows = history.groupBy("cycle_id", *SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy("cycle_id", key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum(F.col("n") - 1).alias("repeats")
    )
    per_cycle = per_key.groupBy("cycle_id").agg(
        F.sum("repeats").cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("variants") >= 2, 1)).cast("bigint").alias("conflicting_refs"),
    )
    links = cycle_links(history)
    missing = F.coalesce(F.col("cycle_id") - F.col(PREV) - 1, F.lit(0)).cast("bigint")
    return per_cycle.join(links, "cycle_id").select(
        "cycle_id", "repeated_rows", "conflicting_refs", missing.alias("missing_before")
    )


def cycle_manifest(history: DataFrame, key: str = "shipment_ref") -> DataFrame:
    """One row per present cycle: row and key counts, keys with several rows,
    arrival span and the previous present cycle, so cycles can be processed in
    order."""
    per_key = history.groupBy("cycle_id", key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("taken_at").alias("first"),
        F.max("taken_at").alias("last"),
    )
    per_cycle = per_key.groupBy("cycle_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("refs"),
        F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("multi_row_refs"),
        F.min("first").alias("first_taken_at"),
        F.max("last").alias("last_taken_at"),
    )
    return per_cycle.join(cycle_links(history).drop(NEXT), "cycle_id").select(
        "cycle_id", "rows", "refs", "multi_row_refs", "first_taken_at", "last_taken_at", PREV
    )
