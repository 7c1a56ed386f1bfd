"""What a change monitor watches: its key, tracked fields and business rules.

One :class:`ChangeSpec` drives the diff, the gates, the change log and the
report, so the list of tracked fields is written exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChangeSpec:
    """Configuration of a snapshot change monitor.

    key: business key of a snapshot row.
    tracked: fields compared between snapshots, in log and report order.
    enrich: descriptive columns copied from the new snapshot row onto each
        logged change.
    date_fields: tracked fields whose change needs a transfer reason
        (the reason gate).
    reason_col: column holding the transfer reason of the new row.  ``None``
        means the reason always counts as blank, so a key with a date change
        logs nothing.
    departure_marker: a tracked field whose name contains this text is logged
        only when the shipment's departure is confirmed (the departure gate).
    tiebreak_desc: when a key has several rows, keep the one with the greatest
        value of this column (NULL lowest); remaining ties go to the row that is
        smallest in the other columns, compared in frame order, NULLs last.
    cycle_col: column numbering the monitoring cycles.
    """

    key: str
    tracked: tuple[str, ...]
    enrich: tuple[str, ...]
    date_fields: tuple[str, ...]
    reason_col: str | None = None
    departure_marker: str = "transship"
    tiebreak_desc: str | None = None
    cycle_col: str = "cycle_id"

    def with_reason(self, reason_col: str | None) -> "ChangeSpec":
        """The same spec with another reason column (``None`` for always blank)."""
        return ChangeSpec(
            key=self.key,
            tracked=self.tracked,
            enrich=self.enrich,
            date_fields=self.date_fields,
            reason_col=reason_col,
            departure_marker=self.departure_marker,
            tiebreak_desc=self.tiebreak_desc,
            cycle_col=self.cycle_col,
        )

    @property
    def log_columns(self) -> list[str]:
        """Columns of a change-log row, in stored order (before ``cycle_id``)."""
        head = [self.key, *self.enrich[:2], "field", "old_value", "new_value"]
        return head + list(self.enrich[2:])


# Tracked fields of the shipment monitor, in log and report order.
SHIPMENT_TRACKED = ("vessel", "etd", "transship_vessels", "transship_etd", "voyage")

# Attributes of the new snapshot row copied onto each logged change, in the
# order the change log stores them: the first two follow the key, the rest
# follow the old and new values.
SHIPMENT_ENRICH = (
    "carrier",
    "client",
    "owner_email",
    "booking_email",
    "cs_email",
    "transfer_reason",
    "booking",
    "containers",
    "load_port",
)

SHIPMENTS = ChangeSpec(
    key="shipment_ref",
    tracked=SHIPMENT_TRACKED,
    enrich=SHIPMENT_ENRICH,
    date_fields=("etd", "transship_etd"),
    reason_col=None,
    departure_marker="transship",
    tiebreak_desc="carrier",
)

# The same monitor when date changes are admitted with a filled transfer reason.
SHIPMENTS_WITH_REASON = SHIPMENTS.with_reason("transfer_reason")
