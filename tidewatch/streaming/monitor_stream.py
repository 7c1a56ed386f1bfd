"""The monitor as a Structured Streaming query over finished snapshots.

A snapshot may land as many files over time, so the stream does not follow its
files but notices: the writer adds a row with the ``cycle_id`` to the notice
folder once the whole snapshot is in the snapshot table. For every notice the
stream reads that cycle whole, runs the monitor on it and commits it before the
next one, in cycle order within a micro-batch. How files and notices are split
over batches therefore never changes the result.

Confirmed departures are looked up afresh for every micro-batch. A cycle that is not
newer than the store's latest finished one is skipped, so a micro-batch repeated
after a crash resumes after the last committed cycle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators import rules
from tidewatch.operators.diff import cycle_links, dedupe_by_key, key_history, removed_keys
from tidewatch.plans.monitor import store_cycle
from tidewatch.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_HISTORY
from tidewatch.sources.store import ChangeStore
from tidewatch.spec import SHIPMENTS, ChangeSpec


def process_snapshots(
    store: ChangeStore,
    batch: DataFrame,
    departures: DataFrame,
    spec: ChangeSpec = SHIPMENTS,
) -> list[int]:
    """Run the monitor over the cycles of ``batch`` newer than the store.

    Returns the ids of the cycles written (empty when nothing was new).
    """
    store.begin()
    latest = store.latest_cycle()
    fresh = batch if latest is None else batch.where(F.col(spec.cycle_col) > latest)
    cols = ["cycle_id", *SNAPSHOT_COLUMNS]
    # A micro-batch re-reads the same files and the dedupe is total, so a lost
    # cached block is recomputed to the same rows: persisting is enough here.
    keyed = dedupe_by_key(fresh, spec, by=("cycle_id",), exclude=("taken_at",)).select(*cols).persist()
    try:
        cycles = [r[0] for r in keyed.select("cycle_id").distinct().orderBy("cycle_id").collect()]
        if not cycles:
            return []
        old = None
        if latest is not None:
            old = store.snapshot(latest)
            old = None if old.isEmpty() else old
            old = None if old is None else dedupe_by_key(old, spec, by=("cycle_id",))
        history = keyed if old is None else old.select(*cols).unionByName(keyed)
        hist = key_history(history, cycle_links(history), spec).persist()
        try:
            store.write("changes", rules.log_rows(hist, departures, spec))
            store.write("removals", removed_keys(hist, spec))
            store.keep_empty_cycles(cycles)
        finally:
            hist.unpersist()
        store.write("snapshots", keyed)
        store.commit(keyed)
    finally:
        keyed.unpersist()
    return cycles


def follow_snapshots(
    store: ChangeStore, table: DataFrame, cycles: list[int], departures: DataFrame, spec: ChangeSpec = SHIPMENTS
) -> None:
    """Run the monitor on one cycle of ``table`` after the other, each committed before
    the next. A snapshot just stored is the next cycle's old side as it is, so it is not
    read back."""
    done = store.latest_cycle()
    old = None if done is None else store.snapshot(done)
    if old is not None and old.isEmpty():
        old = None
    held = None
    for cycle in cycles:
        if done is not None and cycle <= done:
            continue
        rows = table.where(F.col("cycle_id") == cycle)
        new = dedupe_by_key(rows, spec, by=("cycle_id",), exclude=("taken_at",)).select("cycle_id", *SNAPSHOT_COLUMNS).persist()
        if not new.isEmpty():
            store.begin()
            store_cycle(store, old, new, done, cycle, departures, spec)
            old, done, new, held = new, cycle, held, new
        if new is not None:
            new.unpersist()
    if held is not None:
        held.unpersist()


def start_monitor_stream(
    spark: SparkSession,
    notices: str,
    snapshots: str,
    store: ChangeStore,
    checkpoint: str,
    departures: Callable[[], DataFrame],
    spec: ChangeSpec = SHIPMENTS,
    available_now: bool = True,
    interval: str = "10 minutes",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the streaming monitor.

    ``notices`` is the folder of notice files (Parquet, at least ``cycle_id``,
    e.g. rows of :func:`tidewatch.operators.quality.cycle_manifest`),
    ``snapshots`` the snapshot table and ``checkpoint`` the stream's checkpoint
    folder. ``departures`` is called for every micro-batch and returns the confirmed
    departures as they are then. With ``available_now`` the query processes what
    is there and stops; otherwise it looks for notices every ``interval``.
    """
    reader = spark.readStream.schema("cycle_id bigint").option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        noticed = batch.where("cycle_id is not null").select("cycle_id").distinct().collect()
        table, confirmed = spark.read.schema(SNAPSHOT_HISTORY).parquet(snapshots), departures().persist()
        try:
            follow_snapshots(store, table, sorted(r.cycle_id for r in noticed), confirmed, spec)
        finally:
            confirmed.unpersist()

    writer = reader.parquet(notices).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_monitor_stream(
    spark: SparkSession,
    notices: str,
    snapshots: str,
    store: ChangeStore,
    checkpoint: str,
    departures: Callable[[], DataFrame],
    spec: ChangeSpec = SHIPMENTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every notice that is there and return the visible log."""
    query = start_monitor_stream(
        spark, notices, snapshots, store, checkpoint, departures, spec, files_per_batch=files_per_batch
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.visible_log()
