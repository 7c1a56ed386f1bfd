"""Packing documents into training sequences of fixed length.

Best fit: a document goes to the fullest sequence that still has room for it. A
sequence never holds two documents of one source or of one duplicate cluster.
Sequences are kept by the room they have left and carry bitmaps of their sources
and clusters; the search starts at the smallest room that suffices and goes on
to the next larger one until a sequence without a conflict is found.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved

#: Tokens packed by one task: enough to fill sequences well, little enough to hold in memory.
CELL_TOKENS = 1 << 22


class BestFit:
    """Open sequences of one packing task."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        #: by room left, then by source bitmap: sequences, the last one first
        self.open: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, np.int32)
        #: by source, how many sequences of each room hold it
        self.holding: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(capacity + 1, np.int32))
        self.clusters: list[int] = []

    def _shift(self, room: int, sources: int, step: int) -> None:
        self.count[room] += step
        while sources:
            low = sources & -sources
            self.holding[low][room] += step
            sources ^= low

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document of ``size`` tokens into the tightest compatible sequence.

        ``source`` and ``cluster`` have one bit set, or none. Returns the
        sequence's number and the offset inside it.
        """
        free = self.count[size:] > self.holding[source][size:] if source else self.count[size:] > 0
        for room in (np.flatnonzero(free) + size).tolist():
            for sources, bins in self.open[room].items():
                if not sources & source:
                    for i in range(len(bins) - 1, -1, -1):
                        if not self.clusters[bins[i]] & cluster:
                            return self._put(bins.pop(i), room, sources, size, source, cluster)
        self.clusters.append(0)
        return self._put(len(self.clusters) - 1, self.capacity, None, size, source, cluster)

    def _put(self, number: int, room: int, sources: int | None, size: int, source: int, cluster: int):
        if sources is not None:
            self._shift(room, sources, -1)
            if not self.open[room][sources]:
                del self.open[room][sources]
        left, sources = room - size, (sources or 0) | source
        self.clusters[number] |= cluster
        if left:
            self.open[left].setdefault(sources, []).append(number)
            self._shift(left, sources, 1)
        else:
            self.clusters[number] = 0
        return number, self.capacity - room


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign ``doc_id, n_tokens, source, cluster`` rows to sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, size, sequence, offset``.
    A document longer than a sequence is cut: all but its last piece fill a
    sequence each and the rest is packed like a short document, so no token is
    lost. Documents without tokens get no row. A null source or cluster
    conflicts with nothing. ``sequence`` is a text, unique over the result.

    Documents are dealt to tasks at random, so a source or cluster that holds
    much of the table is spread over all of them.
    """
    items = saved(items.where("n_tokens > 0").select("doc_id", "n_tokens", "source", "cluster"), "items")
    total = items.agg(F.sum("n_tokens")).first()[0] or 0
    cells = 1 + total // CELL_TOKENS
    pieces = items.select(
        "*",
        F.pmod(F.xxhash64("doc_id", "n_tokens", F.lit(7)), F.lit(cells)).alias("cell"),
        F.posexplode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))).alias("piece", "start"),
    ).withColumn("size", F.least(F.lit(capacity), F.col("n_tokens") - F.col("start")).cast("int"))

    def packed(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "piece"], ascending=[False, True, True])
        fit = BestFit(capacity)
        source = pd.factorize(rows["source"])[0]
        repeated = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
        cluster = pd.factorize(repeated)[0]
        found = [
            fit.place(size, 1 << s if s >= 0 else 0, 1 << c if c >= 0 else 0)
            for size, s, c in zip(rows["size"].tolist(), source.tolist(), cluster.tolist(), strict=True)
        ]
        rows["sequence"] = [f"{key[0]}-{n}" for n, _ in found]
        rows["offset"] = [at for _, at in found]
        return rows[["doc_id", "piece", "start", "size", "sequence", "offset"]]

    schema = "doc_id long, piece int, start long, size int, sequence string, offset int"
    return pieces.groupBy("cell").applyInPandas(packed, schema)
