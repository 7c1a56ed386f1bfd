"""Ready-made jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; ``tables_dir``
holds one Parquet table per name (``movements.parquet``, ...,
``shipment_snapshots.parquet``). Jobs that keep state write to a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they read back.

Groups:

* extraction: the filters, joins and summaries that build the open-shipment
  view, and the view itself;
* diff: consecutive stored snapshots compared key by key;
* monitor: one poll, the replayed log, the streamed monitor and the stored log;
* report: the wide old/new report and what is derived from it;
* analyses: punctuality, rolled sailings, schedule conflicts, version history;
* quality: dangling ids, duplicate references, history health.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.report import DEFAULT_SUBJECT_TITLE, report_subject as subject_of
from tidewatch.functions.text import non_blank as non_blank_expr
from tidewatch.functions.text import render_timestamp, timestamp_literal
from tidewatch.operators import diff, extract, names, quality, report, rules
from tidewatch.plans import analytics, forecasts, monitor, replay, reporting, routes, sailings, shipments
from tidewatch.schemas import OUTBOX, REPORT, SNAPSHOT_COLUMNS, STORED_SNAPSHOT
from tidewatch.sources.store import ChangeStore, ensure_checkpoint_dir, fresh_folder
from tidewatch.sources.tables import Tables
from tidewatch.spec import SHIPMENTS, SHIPMENTS_WITH_REASON
from tidewatch.streaming.monitor_stream import process_snapshots, run_monitor_stream
from tidewatch.streaming.updates import UPDATE_LOG, current_events, start_update_stream


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff.history_of(_t(spark, tables_dir).shipment_snapshots, SHIPMENTS, exclude=("taken_at",))


# -- extraction ---------------------------------------------------------------


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements read under the declared schema; any mismatch fails."""
    return _t(spark, tables_dir).movements


def filter_ref_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements whose reference marks an export file (``EM`` in any case)."""
    return extract.filter_ref_prefix(_t(spark, tables_dir).movements)


def filter_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements with a departure estimate, neither departed nor closed."""
    return extract.filter_open(_t(spark, tables_dir).movements).select("movement_id", "shipment_ref", "etd")


def filter_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ocean-freight services (code 1)."""
    return extract.filter_service(_t(spark, tables_dir).movement_services)


def join_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement paired with each of its ocean-freight services."""
    t = _t(spark, tables_dir)
    return extract.join_service(t.movements, t.movement_services).select(
        "movement_id", "shipment_ref", "supplier_id"
    )


def dimension_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lookup roles of each movement x freight-service row, as names."""
    t = _t(spark, tables_dir)
    paired = extract.join_service(t.movements, t.movement_services)
    named = extract.dimension_lookups(paired, shipments.lookup_tables(t))
    return named.select(
        "movement_id",
        "carrier",
        "client",
        "owner_email",
        "booking_email",
        "cs_email",
        "load_port",
        "destination_port",
        "vessel",
        "transfer_reason",
        "voyage",
    )


def child_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container rows with type names and leg rows with port and vessel names."""
    t = _t(spark, tables_dir)
    return extract.child_lookups(t.equipment_units, t.equipment_types, t.legs, t.ports, t.vessels)


def equipment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers per movement and type name."""
    t = _t(spark, tables_dir)
    return extract.equipment_counts(t.equipment_units, t.equipment_types)


def quantity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``'n X type'`` per movement and type name."""
    t = _t(spark, tables_dir)
    counts = extract.equipment_counts(t.equipment_units, t.equipment_types)
    return extract.quantity_labels(counts).select("movement_id", "type_name", "label")


def container_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement's containers as one text such as ``'10 X 20DV / 2 X 40HC'``."""
    t = _t(spark, tables_dir)
    return extract.container_summary(t.equipment_units, t.equipment_types)


def distinct_leg_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement's distinct leg ports and vessels, sorted and joined."""
    t = _t(spark, tables_dir)
    return extract.distinct_leg_lists(t.legs, t.ports, t.vessels)


def earliest_leg_etd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movement's earliest leg departure."""
    return extract.earliest_leg_etd(_t(spark, tables_dir).legs)


def leg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leg ports, vessels and earliest departure per movement, in one pass."""
    t = _t(spark, tables_dir)
    return extract.leg_summary(t.legs, t.ports, t.vessels)


def join_child_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement row with its container and leg summaries."""
    t = _t(spark, tables_dir)
    containers = extract.container_summary(t.equipment_units, t.equipment_types)
    legs = extract.leg_summary(t.legs, t.ports, t.vessels)
    joined = extract.join_child_summaries(t.movements.select("movement_id"), containers, legs)
    return joined.select("movement_id", "containers", "transship_ports", "transship_vessels", "transship_etd")


def open_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open-shipment view, one row per movement and freight service."""
    return shipments.open_shipments(_t(spark, tables_dir))


def keyed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open-shipment view with one row per shipment reference."""
    return shipments.keyed_view(shipments.open_shipments(_t(spark, tables_dir)))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view projected to the 16 stored snapshot columns."""
    return shipments.project_snapshot(shipments.open_shipments(_t(spark, tables_dir)))


def non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each transfer reason has a non-blank name."""
    reasons = _t(spark, tables_dir).transfer_reasons
    return reasons.select("reason_id", "name", non_blank_expr(F.col("name")).alias("non_blank"))


def render_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct departure estimate rendered as change-log text."""
    etds = _t(spark, tables_dir).shipment_snapshots.select("etd").where(F.col("etd").isNotNull()).distinct()
    return etds.select("etd", render_timestamp(F.col("etd")).alias("text"))


# -- diff between consecutive stored snapshots ---------------------------------


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored cycle reduced to one row per shipment reference."""
    history = _t(spark, tables_dir).shipment_snapshots
    keyed = diff.dedupe_by_key(history, SHIPMENTS, by=("cycle_id",), exclude=("taken_at",))
    return keyed.select("cycle_id", *SNAPSHOT_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and changed shipments between consecutive cycles."""
    return diff.snapshot_diff(_hist(spark, tables_dir), SHIPMENTS)


def key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union, differences and intersection of consecutive key sets."""
    return diff.key_sets(_hist(spark, tables_dir), SHIPMENTS)


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The differing tracked fields of each changed shipment."""
    return diff.field_changes(_hist(spark, tables_dir), SHIPMENTS)


def unpivot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per changed shipment and differing field, before the gates."""
    return diff.unpivot_changes(_hist(spark, tables_dir), SHIPMENTS)


def reason_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each changed shipment survives the transfer-reason rule."""
    return rules.reason_gate(_hist(spark, tables_dir), SHIPMENTS)


def enrich_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive attributes of the new row of each changed shipment."""
    return rules.enrich_changes(_hist(spark, tables_dir), SHIPMENTS)


def departure_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confirmed departure of each stored reference, over all movements."""
    t = _t(spark, tables_dir)
    refs = t.shipment_snapshots.select("shipment_ref").distinct()
    return refs.join(rules.departure_lookup(t.movements), "shipment_ref", "left")


def departure_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each field change survives the confirmed-departure rule."""
    t = _t(spark, tables_dir)
    changes = diff.unpivot_changes(_hist(spark, tables_dir), SHIPMENTS)
    gated = rules.with_departures(changes, rules.departure_lookup(t.movements), SHIPMENTS)
    return gated.select("cycle_id", "shipment_ref", "field", "departed_at", F.col("departure_kept").alias("kept"))


def diff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and reason-gated changed shipments per cycle, zeros kept."""
    history = _t(spark, tables_dir).shipment_snapshots
    hist = diff.history_of(history, SHIPMENTS, exclude=("taken_at",))
    return rules.diff_summary(hist, diff.cycle_links(history), SHIPMENTS)


def diff_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's diff as one JSON document."""
    return diff.diff_json(_hist(spark, tables_dir), SHIPMENTS)


# -- monitor -------------------------------------------------------------------


def history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible change log after polling every stored cycle in order."""
    t = _t(spark, tables_dir)
    return replay.history_replay(t.shipment_snapshots, t.movements, SHIPMENTS)


def history_replay_with_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replayed log when date changes need a filled transfer reason."""
    t = _t(spark, tables_dir)
    return replay.history_replay(t.shipment_snapshots, t.movements, SHIPMENTS_WITH_REASON)


def gated_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The field changes the gates drop, written as a side table and read back."""
    t = _t(spark, tables_dir)
    dropped = replay.gated_changes(t.shipment_snapshots, t.movements, SHIPMENTS)
    path = fresh_folder(spark, "gated-changes")
    dropped.hint("rebalance", "cycle_id").write.mode("errorifexists").partitionBy("cycle_id").parquet(path)
    return spark.read.schema(dropped.schema).parquet(path).select(*dropped.columns)


def change_history_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows appended per cycle and field, before any purge."""
    t = _t(spark, tables_dir)
    return replay.change_history_by_field(t.shipment_snapshots, t.movements, SHIPMENTS)


def carrier_roll_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: tracked shipments, rolled shipments (a logged vessel change)
    and the rolled share over the stored history."""
    return replay.carrier_roll_rate(_t(spark, tables_dir).shipment_snapshots, SHIPMENTS)


def shipment_presence_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipment, the unbroken runs of cycles it spent in the open view."""
    return replay.shipment_presence_runs(_t(spark, tables_dir).shipment_snapshots, SHIPMENTS)


def departure_slippage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: departure-estimate shifts between consecutive snapshots."""
    return replay.departure_slippage(_t(spark, tables_dir).shipment_snapshots, SHIPMENTS)


def _replayed_store(spark: SparkSession, tables_dir: str) -> ChangeStore:
    """A fresh store filled by running the monitor over the whole stored history."""
    t = _t(spark, tables_dir)
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    process_snapshots(store, t.shipment_snapshots, rules.departure_lookup(t.movements), SHIPMENTS)
    return store


def changelog_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log holding every appended row, no purge applied."""
    return _replayed_store(spark, tables_dir).appended()


def changelog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible stored log: rows of finished cycles not purged later."""
    return _replayed_store(spark, tables_dir).visible_log()


def changelog_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored log rows hidden by a later removal, with the removing cycle."""
    return _replayed_store(spark, tables_dir).purged()


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store shrunk to the latest snapshot and the visible log: each shipment of that
    snapshot with its logged changes in order."""
    store = _replayed_store(spark, tables_dir)
    store.compact()
    latest = diff.dedupe_by_key(store.snapshot(store.latest_cycle() or 0), SHIPMENTS, by=("cycle_id",))
    place = F.array_position(F.array(*map(F.lit, SHIPMENTS.tracked)), F.col("field"))
    row = F.struct("cycle_id", place.alias("place"), "field", "old_value", "new_value")
    log = store.visible_log().groupBy("shipment_ref").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    shown = F.transform("rows", lambda r: F.struct(r["cycle_id"].alias("cycle_id"), *(r[c].alias(c) for c in ("field", "old_value", "new_value"))))
    changes = log.select("shipment_ref", shown.alias("changes"))
    empty = F.array().cast(changes.schema["changes"].dataType)
    joined = latest.join(changes, "shipment_ref", "left")
    return joined.select("cycle_id", *SNAPSHOT_COLUMNS, F.coalesce("changes", empty).alias("changes"))


def monitor_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One poll of the current view against the latest stored snapshot; returns
    the log rows the poll appended, read back from a fresh store."""
    t = _t(spark, tables_dir)
    history = t.shipment_snapshots
    latest = history.agg(F.max("cycle_id")).first()[0]
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    previous = None
    if latest is not None:
        old = diff.dedupe_by_key(
            history.where(F.col("cycle_id") == latest), SHIPMENTS, by=("cycle_id",), exclude=("taken_at",)
        )
        previous = (old.select(*SNAPSHOT_COLUMNS), latest)
    view = shipments.open_shipments(t)
    result = monitor.run_cycle(store, view, rules.departure_lookup(t.movements), previous=previous)
    if result.cycle_id is None or result.bootstrapped:
        return spark.createDataFrame([], store.read("changes").schema)
    return store.read("changes").where(F.col("cycle_id") == result.cycle_id)


def monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor run as a stream over the stored snapshots; the visible log."""
    t = _t(spark, tables_dir)
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    notices = fresh_folder(spark, "snapshot-notices")
    t.shipment_snapshots.select("cycle_id").distinct().coalesce(1).write.parquet(notices)
    return run_monitor_stream(
        spark,
        notices,
        t.path("shipment_snapshots"),
        store,
        fresh_folder(spark, "monitor-stream-checkpoint"),
        lambda: rules.departure_lookup(_t(spark, tables_dir).movements),
    )


def keyed_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot rows followed as a stream of single updates: every field change
    of a shipment, and each time it falls silent."""
    log = fresh_folder(spark, "update-log")
    source = _t(spark, tables_dir).path("shipment_snapshots")
    source = f"{source[:-1]}[{source[-1]}]"  # streams read a single file only through a pattern
    query = start_update_stream(spark, source, log, fresh_folder(spark, "update-stream-checkpoint"))
    query.awaitTermination()
    return current_events(spark.read.schema(UPDATE_LOG).parquet(log))


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored snapshot, or the current view stored as a bootstrap."""
    t = _t(spark, tables_dir)
    history = t.shipment_snapshots
    latest = history.agg(F.max("cycle_id")).first()[0]
    if latest is not None:
        return history.where(F.col("cycle_id") == latest).select("cycle_id", *SNAPSHOT_COLUMNS)
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    view = shipments.open_shipments(t)
    store.store_snapshot(shipments.as_snapshot(view, 0))
    return store.snapshot(0)


def snapshot_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed view stored as the cycle after the latest stored one (the old
    snapshot stays when the view is empty)."""
    t = _t(spark, tables_dir)
    history = t.shipment_snapshots
    latest = history.agg(F.max("cycle_id")).first()[0]
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    previous = None
    if latest is not None:
        rows = history.where(F.col("cycle_id") == latest).select("cycle_id", *SNAPSHOT_COLUMNS)
        previous = (rows, latest)
    return monitor.snapshot_replace(store, shipments.open_shipments(t), previous=previous)


def snapshot_clear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty snapshot written as the newest state, after the latest stored
    cycle; the stored cycles themselves are not rewritten."""
    history = _t(spark, tables_dir).shipment_snapshots
    latest = history.agg(F.max("cycle_id")).first()[0]
    store = ChangeStore(spark, fresh_folder(spark, "change-store"))
    return store.clear_snapshot(after=latest).select(*STORED_SNAPSHOT.fieldNames())


# -- report --------------------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_replay(spark, tables_dir)


def spread_old_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row with an old and a new column per tracked field."""
    spread = report.spread_old_new(_log(spark, tables_dir))
    return spread.select("shipment_ref", "cycle_id", "field", *[c for c in REPORT.fieldNames() if c.endswith(("_old", "_new"))])


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per shipment."""
    return report.change_counts(_log(spark, tables_dir)).select(
        "shipment_ref", F.col("change_count").cast("bigint")
    )


def severity_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's severity band and fill colour."""
    return report.severity_band(change_counts(spark, tables_dir))


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments per severity band."""
    return report.severity_counts(severity_band(spark, tables_dir))


def report_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline position of each shipment's report rows."""
    return report.report_outline(_log(spark, tables_dir)).select(
        "shipment_ref", "cycle_id", "field", "row_in_group", "is_detail"
    )


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.change_report(_log(spark, tables_dir))


def _sent(spark: SparkSession, tables_dir: str, log: DataFrame) -> DataFrame:
    """The report of ``log`` after it was exported, put into the outbox for the staff and
    stamped as sent to them, read back from the export."""
    as_of = _as_of(spark, tables_dir)
    if as_of is None:  # no snapshot yet, so there is nothing to send
        return report.change_report(log)
    staff = _t(spark, tables_dir).staff_users
    control = staff.select("user_id", F.col("email").alias("recipient"), F.lit(None).cast("timestamp_ntz").alias("last_sent"))
    folder = fresh_folder(spark, "report-send")
    paths = reporting.send_report(log, staff.select(F.col("email").alias("to_address")), folder, as_of, control=control)
    return reporting.read_report(spark, paths["report"])


def change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide old/new report of the visible change log, exported and sent."""
    return _sent(spark, tables_dir, _log(spark, tables_dir))


def change_report_with_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the log that admits date changes with a transfer reason, so
    those changes reach the reader; exported and sent."""
    return _sent(spark, tables_dir, history_replay_with_reason(spark, tables_dir))


def report_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows numbered by shipment reference and outline position."""
    ensure_checkpoint_dir(spark)
    return report.report_sort(_report(spark, tables_dir))


def column_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display width of each report column."""
    return report.column_widths(_report(spark, tables_dir))


def _as_of(spark: SparkSession, tables_dir: str):
    return _t(spark, tables_dir).shipment_snapshots.agg(F.max("taken_at")).first()[0]


def report_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's mail subject at the time of the latest stored snapshot."""
    as_of = _as_of(spark, tables_dir)
    stamp = timestamp_literal(as_of)
    return spark.range(1).select(stamp.alias("as_of"), subject_of(DEFAULT_SUBJECT_TITLE, stamp).alias("subject"))


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written to a fresh folder with a header row, read back."""
    folder = fresh_folder(spark, "report-export")
    return reporting.export_report(_report(spark, tables_dir), folder)


def send_report(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Export the report and write one outbox message per staff address, at the
    time of the latest stored snapshot. Returns the outbox folder and the
    outbox read back."""
    staff = _t(spark, tables_dir).staff_users.select(F.col("email").alias("to_address"))
    paths = reporting.send_report(
        _log(spark, tables_dir), staff, fresh_folder(spark, "report-send"), _as_of(spark, tables_dir)
    )
    return paths["outbox"], spark.read.schema(OUTBOX).parquet(paths["outbox"])


def owner_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per shipment owner, attaching only that owner's report rows."""
    box = reporting.owner_outbox(
        _report(spark, tables_dir), fresh_folder(spark, "report-send"), _as_of(spark, tables_dir)
    )
    path = fresh_folder(spark, "owner-outbox")
    box.write.mode("errorifexists").parquet(path)
    return spark.read.schema(box.schema).parquet(path)


def report_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outgoing message per staff address carrying the exported report."""
    return send_report(spark, tables_dir)[1]


# -- analyses ------------------------------------------------------------------


def departure_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between estimated and real departure, per carrier and load port."""
    return analytics.departure_punctuality(_t(spark, tables_dir))


def sailing_rolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sailing, the shipments rolled off it and onto it over the stored history."""
    return analytics.sailing_rolls(_t(spark, tables_dir).shipment_snapshots)


def schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open shipments that are overdue or miss their transshipment, at the time of
    the latest stored snapshot."""
    return analytics.schedule_conflicts(keyed_view(spark, tables_dir), _as_of(spark, tables_dir))


def shipment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshots as one row per shipment and unchanged span of cycles."""
    return analytics.shipment_versions(_t(spark, tables_dir).shipment_snapshots)


def next_sailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rolled shipment the first later sailing from its load port."""
    return sailings.next_sailing(_t(spark, tables_dir).shipment_snapshots)


def change_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose departure slips, whose vessel changes and that slip again."""
    return sailings.change_patterns(_t(spark, tables_dir).shipment_snapshots)


def departure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The departure to expect for each open shipment."""
    return forecasts.departure_forecast(_t(spark, tables_dir))


def punctuality_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier the month in which its punctuality changed most."""
    return forecasts.punctuality_shifts(_t(spark, tables_dir))


def earliest_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest arrival from any port at any other, leaving after the latest stored
    snapshot."""
    t = _t(spark, tables_dir)
    return routes.earliest_arrival(t.movements, t.legs, _as_of(spark, tables_dir))


def similar_party_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties whose names are equal or one character apart."""
    found = names.similar_names(_t(spark, tables_dir).parties, "party_id", "name")
    return found.withColumnsRenamed({"n_a": "parties_a", "n_b": "parties_b"})


# -- quality -------------------------------------------------------------------


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and dangling ids per lookup role of the movements."""
    t = _t(spark, tables_dir)
    return quality.dangling_references(t.movements, shipments.lookup_tables(t))


def duplicate_shipment_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with several open-shipment view rows, and why."""
    return quality.duplicate_keys(shipments.open_shipments(_t(spark, tables_dir), with_movement_id=True))


def snapshot_history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, conflicting keys and gaps per stored cycle."""
    return quality.snapshot_history_quality(_t(spark, tables_dir).shipment_snapshots)


def cycle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cycles with their size, arrival span and predecessor."""
    return quality.cycle_manifest(_t(spark, tables_dir).shipment_snapshots)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "os")]
