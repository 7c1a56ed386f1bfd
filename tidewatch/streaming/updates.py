"""Following shipments from single-row updates.

The stream keeps state per shipment: one reduced row for each cycle that it has heard
of. Updates may come in any order and repeatedly. Each one is put at its cycle, and only
what follows from it and from the update after it is derived anew.

The log is append-only. A row that a late update makes wrong is withdrawn by a row with
``holds = false``; for each shipment, cycle and event the row with the highest
``revision`` counts. Spark's checkpoint covers the state and the files written, so a
restart neither loses nor repeats a row.

A shipment falls silent when no update of the next cycles mentions it. That is known
once the stream has reached the last of them, whichever shipment brought it there. So a
silence is logged at once under the cycle in which it will be one, and counts from
then on.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions.text import render_value
from tidewatch.schemas import SNAPSHOT_HISTORY, schema_of
from tidewatch.spec import SHIPMENTS, ChangeSpec

SILENT = "silent"
#: Cycles without an update after which a shipment is silent.
SILENT_CYCLES = 3

UPDATE_LOG = schema_of(
    "shipment_ref string, cycle_id bigint, event string, old_value string, new_value string, revision bigint, holds boolean"
)


def follow_updates(updates: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The log rows that a stream of snapshot rows gives, under :data:`UPDATE_LOG`."""
    columns = [c for c in updates.columns if c not in ("taken_at", spec.key, spec.cycle_col)]
    types = {f.name: f.dataType for f in updates.schema}
    tracked, best = [columns.index(c) for c in spec.tracked], columns.index(spec.tiebreak_desc)
    fields = spec.tracked

    def rank(row: tuple) -> tuple:
        """Columns to compare when carriers are equal: the smallest wins, NULLs last."""
        return tuple((v is None, v or "") for i, v in enumerate(row) if i != best)

    def wins(new: tuple, old: tuple) -> bool:
        a, b = (((r[best] is not None), r[best] or "") for r in (new, old))
        return a > b or (a == b and rank(new) < rank(old))

    def derived(rows: dict[int, tuple], order: list[int], at: int) -> dict[tuple, tuple]:
        """What follows from the update at position ``at`` of a shipment."""
        cycle, now, out = order[at], rows[order[at]], {}
        if at:
            old = rows[order[at - 1]]
            out = {(cycle, f): (old[i], now[i]) for f, i in zip(fields, tracked) if old[i] != now[i]}
        if at + 1 == len(order) or order[at + 1] > cycle + SILENT_CYCLES:
            out[cycle + SILENT_CYCLES, SILENT] = (None, None)
        return out

    def followed(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows, revision = pickle.loads(state.get[0]) if state.exists else ({}, 0)
        before, touched = dict(rows), set()
        for batch in batches:
            for cycle, *row in map(json.loads, batch["update"]):
                cycle, row = int(cycle), tuple(row)
                if cycle not in rows or wins(row, rows[cycle]):
                    rows[cycle] = row
                    touched.add(cycle)
        if not touched:
            return

        order = sorted(rows)
        places = [i for i, c in enumerate(order) if c in touched]
        near = {order[i + d] for i in places for d in (-1, 0, 1) if 0 <= i + d < len(order)}

        def around(rows: dict[int, tuple]) -> dict[tuple, tuple]:
            """What follows from the updates touched and their neighbours."""
            order = sorted(rows)
            found = (derived(rows, order, at) for at, cycle in enumerate(order) if cycle in near)
            return {k: v for one in found for k, v in one.items()}

        old, new = around(before), around(rows)
        revision += 1
        state.update((pickle.dumps((rows, revision)),))
        out = [(key[0], *k, *v, revision, True) for k, v in new.items() if old.get(k) != v]
        out += [(key[0], *k, None, None, revision, False) for k in old if k not in new]
        if out:
            yield pd.DataFrame(out, columns=UPDATE_LOG.fieldNames())

    # Spark hands each shipment's columns to pandas one by one, so an update travels as one text.
    shown = [render_value(F.col(c), types[c]) for c in columns]
    update = F.to_json(F.array(F.col(spec.cycle_col).cast("string"), *shown))
    keyed = updates.select(spec.key, update.alias("update"))
    return keyed.groupBy(spec.key).applyInPandasWithState(followed, UPDATE_LOG, "state binary", "append", "NoTimeout")


def start_update_stream(
    spark: SparkSession,
    updates: str,
    log: str,
    checkpoint: str,
    spec: ChangeSpec = SHIPMENTS,
    schema: StructType = SNAPSHOT_HISTORY,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Follow the snapshot rows that arrive under ``updates`` and append to ``log``.

    With ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = follow_updates(reader.parquet(updates), spec).writeStream.format("parquet")
    writer = writer.option("path", log).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_events(log: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The changes and silences that hold after everything in ``log``.

    The last update of the whole stream has a silence ahead of it, which tells the
    cycle that the stream has reached.
    """
    last = Window.partitionBy(spec.key, "cycle_id", "event").orderBy(F.desc("revision"))
    valid = log.withColumn("place", F.row_number().over(last)).where("place = 1 AND holds")
    reached = log.where(F.col("event") == SILENT).agg((F.max("cycle_id") - SILENT_CYCLES).alias("reached"))
    due = valid.withColumn("one", F.lit(1)).join(F.broadcast(reached.withColumn("one", F.lit(1))), "one")
    return due.where((F.col("event") != SILENT) | (F.col("cycle_id") <= F.col("reached"))).select(
        spec.key, "cycle_id", "event", "old_value", "new_value"
    )
