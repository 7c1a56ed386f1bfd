"""Declared schemas of the source, state and report tables.

Readers use these to validate what they load: a missing column, an unknown
column or a different type fails instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidewatch.spec import SHIPMENT_TRACKED

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
}


def schema_of(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type, ..."``; all nullable."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Operational source tables.
MOVEMENTS = schema_of(
    "movement_id bigint, shipment_ref string, booking string, etd timestamp, "
    "departed_at timestamp, closed_at timestamp, origin_id bigint, "
    "destination_id bigint, vessel_id bigint, voyage_id bigint, client_id bigint, "
    "reason_id bigint, owner_id bigint, booking_user_id bigint, cs_user_id bigint"
)
MOVEMENT_SERVICES = schema_of("movement_id bigint, service_code bigint, supplier_id bigint")
EQUIPMENT_UNITS = schema_of("movement_id bigint, type_id bigint")
LEGS = schema_of("movement_id bigint, location_id bigint, vessel_id bigint, etd timestamp")

# Lookup tables, each (id, name).
PARTIES = schema_of("party_id bigint, name string")
STAFF_USERS = schema_of("user_id bigint, email string")
PORTS = schema_of("location_id bigint, name string")
VESSELS = schema_of("vessel_id bigint, name string")
VOYAGES = schema_of("voyage_id bigint, name string")
TRANSFER_REASONS = schema_of("reason_id bigint, name string")
EQUIPMENT_TYPES = schema_of("type_id bigint, name string")

# The open-shipment view, in view order.
VIEW = schema_of(
    "shipment_ref string, etd timestamp, load_port string, destination_port string, "
    "vessel string, transship_etd timestamp, transship_ports string, "
    "transship_vessels string, owner_email string, booking_email string, "
    "cs_email string, carrier string, client string, transfer_reason string, "
    "voyage string, booking string, containers string"
)

# The stored snapshot columns, in snapshot order.
SNAPSHOT = schema_of(
    "shipment_ref string, load_port string, vessel string, etd timestamp, "
    "transship_etd timestamp, transship_ports string, transship_vessels string, "
    "owner_email string, booking_email string, cs_email string, carrier string, "
    "client string, transfer_reason string, voyage string, booking string, "
    "containers string"
)
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()

# A stored snapshot cycle: cycle_id, then the snapshot columns.
STORED_SNAPSHOT = StructType([StructField("cycle_id", LongType(), True), *SNAPSHOT.fields])

# The snapshot history as it lands: cycle_id, arrival time, snapshot columns.
SNAPSHOT_HISTORY = StructType(
    [
        StructField("cycle_id", LongType(), True),
        StructField("taken_at", TimestampNTZType(), True),
        *SNAPSHOT.fields,
    ]
)

# One change-log row: a changed field of a shipment in one cycle.
CHANGE_LOG = schema_of(
    "shipment_ref string, carrier string, client string, field string, "
    "old_value string, new_value string, owner_email string, booking_email string, "
    "cs_email string, transfer_reason string, booking string, containers string, "
    "load_port string, cycle_id bigint"
)

# Keys that left the open view, per cycle.
REMOVALS = schema_of("shipment_ref string, cycle_id bigint")

# Finished cycles of a change store.
COMMITS = schema_of("cycle_id bigint, committed_at timestamp")

# Published states of a change store; the last one counts.
GENERATIONS = schema_of("generation string, published_at timestamp")

# The old/new column pairs of the report, in report order.
REPORT_PAIRS = (
    ("vessel_old", "voyage_old", "vessel_new", "voyage_new")
    + ("etd_old", "etd_new", "transship_vessels_old", "transship_vessels_new")
    + ("transship_etd_old", "transship_etd_new")
)

# The 22 report columns the export shows, in report order.
REPORT_COLUMNS = (
    ["shipment_ref", "carrier", "client", "change_count", "field"]
    + list(REPORT_PAIRS)
    + ["booking", "containers", "load_port", "owner_email", "booking_email"]
    + ["cs_email", "transfer_reason"]
)

REPORT = StructType(
    [
        StructField(c, LongType() if c == "change_count" else StringType(), True)
        for c in REPORT_COLUMNS
    ]
    + [
        StructField("cycle_id", LongType(), True),
        StructField("severity", StringType(), True),
        StructField("fill_color", StringType(), True),
        StructField("row_in_group", LongType(), True),
        StructField("is_detail", BooleanType(), True),
    ]
)

# One changed field with rendered values.
FIELD_CHANGE = StructType(
    [
        StructField("field", StringType(), True),
        StructField("old_value", StringType(), True),
        StructField("new_value", StringType(), True),
    ]
)
FIELD_CHANGES = ArrayType(FIELD_CHANGE, True)

# Messages and attachments of a mailbox export, and the report outbox.
MESSAGES = schema_of(
    "message_id bigint, received_at timestamp, subject string, is_read boolean, "
    "has_attachments boolean"
)
ATTACHMENTS = schema_of("message_id bigint, attachment_id bigint, name string, content binary")
OUTBOX = schema_of("to_address string, subject string, body string, attachment string")
MAILING_CONTROL = schema_of("user_id bigint, recipient string, last_sent timestamp")

SOURCE_TABLES: dict[str, StructType] = {
    "movements": MOVEMENTS,
    "movement_services": MOVEMENT_SERVICES,
    "equipment_units": EQUIPMENT_UNITS,
    "legs": LEGS,
    "parties": PARTIES,
    "staff_users": STAFF_USERS,
    "ports": PORTS,
    "vessels": VESSELS,
    "voyages": VOYAGES,
    "transfer_reasons": TRANSFER_REASONS,
    "equipment_types": EQUIPMENT_TYPES,
    "shipment_snapshots": SNAPSHOT_HISTORY,
}

assert set(SHIPMENT_TRACKED) <= set(SNAPSHOT_COLUMNS)
