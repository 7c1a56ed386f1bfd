"""The open-shipment view: eleven operational tables flattened into one row per
(open export movement, ocean-freight service).

Plan shape: the movement fact is filtered first (export prefix, open status),
paired with its freight services and joined to the per-movement container and
leg summaries (aggregated before the join, so they never multiply rows); all
three are keyed by movement_id and share one partitioning. The name lookups
come last. Catalyst pushes the null tests and
the prefix into the movement scan and prunes every unused column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import extract
from tidewatch.operators.diff import dedupe_by_key
from tidewatch.schemas import SNAPSHOT_COLUMNS, VIEW
from tidewatch.sources.tables import Tables
from tidewatch.spec import SHIPMENTS, ChangeSpec

VIEW_COLUMNS = VIEW.fieldNames()

# The eleven source tables of the view.
VIEW_SOURCES = (
    "movements",
    "movement_services",
    "parties",
    "staff_users",
    "ports",
    "vessels",
    "voyages",
    "transfer_reasons",
    "equipment_types",
    "equipment_units",
    "legs",
)


def lookup_tables(tables: Tables) -> dict[str, DataFrame]:
    """The lookup tables the view resolves names from."""
    names = ("parties", "staff_users", "ports", "vessels", "transfer_reasons", "voyages")
    return {n: tables.get(n) for n in names}


def export_movements(movements: DataFrame) -> DataFrame:
    """Open export movements: the export prefix plus the open-status filter."""
    return extract.filter_open(extract.filter_ref_prefix(movements))


def open_shipments(tables: Tables, with_movement_id: bool = False) -> DataFrame:
    """The 17-column view of open export shipments, one row per movement and
    freight service (repeated rows repeat). Nothing is trimmed or case-folded.
    ``with_movement_id`` keeps the movement id as a first column."""
    tables.preload(VIEW_SOURCES)
    movements = export_movements(tables.movements)
    paired = extract.join_service(movements, tables.movement_services)
    # Only children of open export movements are summarised: the semi join
    # drops the rest before the aggregation shuffles them.
    wanted = movements.select("movement_id")
    equipment = tables.equipment_units.join(wanted, "movement_id", "left_semi")
    legs_of_open = tables.legs.join(wanted, "movement_id", "left_semi")
    containers = extract.container_summary(equipment, tables.equipment_types)
    legs = extract.leg_summary(legs_of_open, tables.ports, tables.vessels)
    # The service pairing and both summaries are keyed by movement_id, so they
    # share one partitioning; the name lookups come after them.
    summarised = extract.join_child_summaries(paired, containers, legs)
    named = extract.dimension_lookups(summarised, lookup_tables(tables))
    head = ["movement_id"] if with_movement_id else []
    return named.select(*head, *VIEW_COLUMNS)


def keyed_view(view: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The view reduced to one row per key by the fixed tie-break, comparing
    the other columns in view order. Keys are compared exactly."""
    return dedupe_by_key(view, spec)


def project_snapshot(view: DataFrame) -> DataFrame:
    """The 16 stored snapshot columns, in snapshot order (``destination_port`` dropped)."""
    return view.select(*SNAPSHOT_COLUMNS)


def as_snapshot(view: DataFrame, cycle_id: int) -> DataFrame:
    """A keyed view as a stored snapshot of ``cycle_id``."""
    return project_snapshot(view).select(F.lit(cycle_id).cast("bigint").alias("cycle_id"), "*")
