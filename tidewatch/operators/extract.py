"""Operators that flatten the operational tables into the open-shipment view.

Every function is ``DataFrame(s) -> DataFrame`` and lazy. Lookups are plain
left equi-joins; Spark broadcasts a lookup table when its measured size is under
the broadcast threshold (checked again at run time by adaptive execution) and
falls back to a sort-merge join otherwise, so a lookup table that grows is never
forced into memory. Children are aggregated per movement before they are
joined, so they never multiply movement rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import quantity_label, sorted_text_list, starts_with_ignore_case

EXPORT_PREFIX = "EM"
OCEAN_FREIGHT = 1

# Lookup roles of a movement: (output column, movement column, lookup table,
# lookup id column, lookup value column).
MOVEMENT_ROLES = (
    ("client", "client_id", "parties", "party_id", "name"),
    ("owner_email", "owner_id", "staff_users", "user_id", "email"),
    ("booking_email", "booking_user_id", "staff_users", "user_id", "email"),
    ("cs_email", "cs_user_id", "staff_users", "user_id", "email"),
    ("load_port", "origin_id", "ports", "location_id", "name"),
    ("destination_port", "destination_id", "ports", "location_id", "name"),
    ("vessel", "vessel_id", "vessels", "vessel_id", "name"),
    ("transfer_reason", "reason_id", "transfer_reasons", "reason_id", "name"),
    ("voyage", "voyage_id", "voyages", "voyage_id", "name"),
)


def filter_ref_prefix(movements: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Keep movements whose reference begins with ``prefix`` in any letter case.

    A NULL reference, or one with a leading blank, is dropped.
    """
    return movements.where(starts_with_ignore_case(F.col("shipment_ref"), prefix))


def filter_open(movements: DataFrame) -> DataFrame:
    """Keep movements with an estimated departure that are neither departed nor closed."""
    return movements.where(
        F.col("etd").isNotNull() & F.col("departed_at").isNull() & F.col("closed_at").isNull()
    )


def filter_service(services: DataFrame, code: int = OCEAN_FREIGHT) -> DataFrame:
    """Keep services of the given code (ocean freight, whose supplier is the carrier)."""
    return services.where(F.col("service_code") == code)


def join_service(movements: DataFrame, services: DataFrame, code: int = OCEAN_FREIGHT) -> DataFrame:
    """Pair each movement with each of its services of ``code`` (inner).

    A movement with two freight services gives two rows; one with none is gone.
    """
    freight = filter_service(services, code).select("movement_id", "supplier_id")
    return movements.join(freight, "movement_id", "inner")


def lookup(
    df: DataFrame,
    table: DataFrame,
    fk: str,
    table_key: str,
    table_value: str,
    as_name: str,
) -> DataFrame:
    """Left-join ``table`` on ``df[fk] == table[table_key]`` and add its
    ``table_value`` as ``as_name``. A NULL or dangling id gives NULL."""
    key_alias = f"__{as_name}_key"
    named = table.select(F.col(table_key).alias(key_alias), F.col(table_value).alias(as_name))
    return df.join(named, df[fk] == named[key_alias], "left").drop(key_alias)


def dimension_lookups(
    movement_services: DataFrame,
    lookups: dict[str, DataFrame],
    with_carrier: bool = True,
) -> DataFrame:
    """Resolve the lookup roles of movement (x freight service) rows to names.

    ``lookups`` maps table name to table: parties, staff_users, ports, vessels,
    transfer_reasons, voyages. ``carrier`` is the party of the row's
    ``supplier_id`` (when ``with_carrier``); the other roles come from
    :data:`MOVEMENT_ROLES`.
    """
    out = movement_services
    if with_carrier:
        out = lookup(out, lookups["parties"], "supplier_id", "party_id", "name", "carrier")
    for role, fk, table, key, value in MOVEMENT_ROLES:
        out = lookup(out, lookups[table], fk, key, value, role)
    return out


def equipment_with_types(equipment: DataFrame, equipment_types: DataFrame) -> DataFrame:
    """Container rows with their type name (NULL for NULL, dangling or unnamed types)."""
    return lookup(equipment, equipment_types, "type_id", "type_id", "name", "type_name")


def legs_with_names(legs: DataFrame, ports: DataFrame, vessels: DataFrame) -> DataFrame:
    """Leg rows with port and vessel names (NULL for NULL or dangling ids)."""
    named = lookup(legs, ports, "location_id", "location_id", "name", "port")
    return lookup(named, vessels, "vessel_id", "vessel_id", "name", "vessel")


def child_lookups(
    equipment: DataFrame,
    equipment_types: DataFrame,
    legs: DataFrame,
    ports: DataFrame,
    vessels: DataFrame,
) -> DataFrame:
    """Container and leg rows with their names, told apart by ``kind``."""
    null_str = F.lit(None).cast("string")
    eq = equipment_with_types(equipment, equipment_types).select(
        F.lit("equipment").alias("kind"),
        "movement_id",
        F.col("type_name").alias("name"),
        null_str.alias("port"),
        null_str.alias("vessel"),
        F.lit(None).cast("timestamp_ntz").alias("etd"),
    )
    lg = legs_with_names(legs, ports, vessels).select(
        F.lit("leg").alias("kind"),
        "movement_id",
        null_str.alias("name"),
        "port",
        "vessel",
        "etd",
    )
    return eq.unionByName(lg)


def equipment_counts(equipment: DataFrame, equipment_types: DataFrame) -> DataFrame:
    """Containers per movement and type name; unknown types form one NULL group.

    Identical container rows each count. The count is combined map-side before
    the shuffle, so a movement with very many containers costs little.
    """
    return (
        equipment_with_types(equipment, equipment_types)
        .groupBy("movement_id", "type_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def quantity_labels(counts: DataFrame) -> DataFrame:
    """Add ``label = '<n> X <type_name>'`` (NULL for the unknown-type group)."""
    return counts.withColumn("label", quantity_label(F.col("n"), F.col("type_name")))


def container_summary(equipment: DataFrame, equipment_types: DataFrame) -> DataFrame:
    """One row per movement with containers: labels joined by ``' / '`` in
    code-point order of the type name; NULL when every type is unknown.

    The second grouping collects at most one label per distinct type name.
    """
    labels = quantity_labels(equipment_counts(equipment, equipment_types))
    named = F.when(F.col("type_name").isNotNull(), F.struct("type_name", "label"))
    collected = F.array_sort(F.collect_list(named))
    return labels.groupBy("movement_id").agg(
        F.when(
            F.size(collected) > 0,
            F.array_join(F.transform(collected, lambda x: x["label"]), " / "),
        ).alias("containers")
    )


def leg_summary(legs: DataFrame, ports: DataFrame, vessels: DataFrame) -> DataFrame:
    """Per movement with legs, in one pass: distinct port and vessel names,
    sorted by code point and joined by ``' / '`` (NULL when none), and the
    earliest leg departure."""
    return (
        legs_with_names(legs, ports, vessels)
        .groupBy("movement_id")
        .agg(
            sorted_text_list(F.col("port")).alias("transship_ports"),
            sorted_text_list(F.col("vessel")).alias("transship_vessels"),
            F.min("etd").alias("transship_etd"),
        )
    )


def distinct_leg_lists(legs: DataFrame, ports: DataFrame, vessels: DataFrame) -> DataFrame:
    """Per movement with legs: the sorted distinct port and vessel name lists."""
    return leg_summary(legs, ports, vessels).select(
        "movement_id", "transship_ports", "transship_vessels"
    )


def earliest_leg_etd(legs: DataFrame) -> DataFrame:
    """Per movement with legs: the smallest non-NULL leg departure."""
    return legs.groupBy("movement_id").agg(F.min("etd").alias("transship_etd"))


def join_child_summaries(
    movements: DataFrame, containers: DataFrame, leg_summaries: DataFrame
) -> DataFrame:
    """Attach the per-movement container and leg summaries with left joins.

    Both summaries have one row per movement_id, so movement rows never multiply;
    a movement without children gets NULLs.
    """
    return movements.join(containers, "movement_id", "left").join(
        leg_summaries, "movement_id", "left"
    )
