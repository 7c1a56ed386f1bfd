"""Fingerprints of texts that differ by edits, from shared random walks.

A walk reads a text character by character and writes one symbol per step. Shared
random bits, one per step and character, decide whether it goes on to the next
character or writes the same one again. Two texts walk alike as long as they are
equal, and after an inserted or deleted character their walks soon meet again. So
texts with a small edit distance give walks that differ in few places (a small
Hamming distance). Walks start anew after a stretch of characters, which lets the
parts of long texts walk side by side.

A fingerprint holds one byte for each of 64 places of the walk. The places depend on
the text's length only, and hardly change with it. The share of equal bytes tells how
alike two texts are. Near duplicates are found by bands of a few places each and
verified by all places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.tables import extended, merge_sets, saved, whole_groups

PLACES = 64
#: Characters after which a walk starts anew, and the steps it takes for them.
STRETCH = 1024
STEPS = 2 * STRETCH
#: Successive symbols that make up one byte of a fingerprint.
WINDOW = 4
#: Characters of text that walk together.
CHARACTERS = 1 << 21
#: Bands of a fingerprint and places in each. Texts with 80 % equal places share a band
#: with a probability above 99.6 %.
BANDS, BAND_PLACES = 8, 3
#: Buckets with more fingerprints than this are compared in blocks, by several tasks.
BUCKET_ROWS = 4096

_random = np.random.default_rng(12)
#: Whether a walk goes on, by step and character class. It stays at the end, class 0.
GOES_ON = _random.integers(0, 2, (STEPS + WINDOW, 256), np.uint8)
GOES_ON[:, 0] = 0
MIX = _random.integers(1, 1 << 32, WINDOW, np.uint32) | np.uint32(1)
#: The places of each band.
BAND = _random.permutation(PLACES)[: BANDS * BAND_PLACES].reshape(BANDS, BAND_PLACES)


def _ladder() -> np.ndarray:
    """For each place, the steps it takes as texts grow: the last one inside a walk is the
    place's step. The 64 steps are always spread evenly: while a walk doubles, every
    second one moves on to the new half."""
    rows, size, half = [[0] for _ in range(PLACES)], 1, PLACES // 2
    while size < 1 << 40:
        leaving = sorted(range(PLACES), key=lambda i: (rows[i][-1], i))[1::2]
        for i, new in zip(_random.permutation(leaving).tolist(), range(half), strict=True):
            rows[i].append(int(size + (new + _random.random()) * size / half))
        size *= 2
    width = max(map(len, rows))
    return np.array([r + [1 << 62] * (width - len(r)) for r in rows])


LADDER = _ladder()


def fingerprints_of(texts: list[str | None]) -> np.ndarray:
    """One row of 64 bytes per text; all zero for a null or empty one."""
    out = np.zeros((len(texts), PLACES), np.uint8)
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end] or "") <= CHARACTERS):
            size += len(texts[end] or "")
            end += 1
        if size:
            _walk([t or "" for t in texts[at:end]], out[at:end])
        at = end
    return out


def _walk(texts: list[str], out: np.ndarray) -> None:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    # Each stretch is followed by the end class, which stops its walk.
    stretches = -(-sizes // STRETCH)
    first = np.cumsum(stretches) - stretches
    inside = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    classes = np.zeros(int(stretches.sum()) * (STRETCH + 1), np.uint8)
    classes[np.repeat(first * (STRETCH + 1), sizes) + inside + inside // STRETCH] = 1 + (points * np.uint32(0x9E3779B1) >> 16) % 255

    some = np.flatnonzero(sizes)
    places = np.stack([row[np.searchsorted(row, 2 * sizes[some]) - 1] for row in LADDER], axis=1)
    walks, row = np.unique(first[some, None] + places // STEPS, return_inverse=True)
    row, step = row.reshape(places.shape), places % STEPS
    at, symbols = walks * (STRETCH + 1), np.zeros((int(step.max()) + WINDOW, len(walks)), np.uint8)
    for now, goes_on in zip(symbols, GOES_ON):
        np.take(classes, at, out=now)
        at += goes_on[now]
    mixed = sum(symbols[step + k, row] * MIX[k] for k in range(WINDOW))
    out[some] = (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B) >> 24


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column in ``columns`` (text column to new
    column) as 128 hexadecimal digits.

    Equal texts have equal fingerprints; a null text counts as an empty one. Columns
    with the new names are replaced.
    """
    docs = docs.drop(*columns.values())
    schema = extended(docs, **dict.fromkeys(columns.values(), "string"))
    places = [docs.columns.index(c) for c in columns]

    def walked(batches):
        for batch in batches:
            found = (fingerprints_of(batch.column(i).to_pylist()) for i in places)
            digits = [pa.array([row.tobytes().hex() for row in rows], pa.string()) for rows in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, *digits], schema.names)

    return docs.mapInArrow(walked, schema)


def _digits(fingerprint: Column | str, place) -> Column:
    return F.substring(fingerprint, 2 * place + 1, 2)


def likeness(a: str, b: str) -> Column:
    """Share of equal places of two fingerprint columns, from 0 to 1."""
    return F.expr(
        f"size(filter(sequence(1, {2 * PLACES - 1}, 2), i -> substring({a}, i, 2) = substring({b}, i, 2))) / {PLACES}D"
    )


def near_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``fingerprint, component_id`` for every distinct fingerprint of ``doc_id, fingerprint``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that share a
    band and are equal in at least ``least`` of all places. Rows without a ``doc_id``
    take part by their text only; a fingerprint that only such rows have gets null.
    """
    points = saved(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points")
    known = points.where("node is not null")
    bands = [F.xxhash64(F.lit(i), *(_digits("fingerprint", int(p)) for p in band)) for i, band in enumerate(BAND)]
    cells = saved(known.select("node", F.explode(F.array(*bands)).alias("bucket")), "cells")
    shared = cells.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    met = (
        cells.join(shared, "bucket")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node")
        .join(known.select("node", F.unhex("fingerprint").alias("print")), "node")
    )
    keys = ["bucket", "x", "y"]

    def linked(batches):
        for rows in whole_groups(batches, keys):
            prints = np.frombuffer(b"".join(rows["print"]), np.uint8).reshape(-1, PLACES)
            a, b = _spanning(np.stack([rows[k].astype(np.int64) for k in keys]), prints, least)
            yield pa.RecordBatch.from_arrays([pa.array(rows["node"][a]), pa.array(rows["node"][b])], ["a", "b"])

    met = met.select(*keys, "node", "print").repartition(*keys).sortWithinPartitions(*keys)
    groups = connected_components(met.mapInArrow(linked, "a long, b long").distinct())
    return points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))


def _spanning(keys: np.ndarray, prints: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that join all rows of equal keys linked by alike fingerprints."""
    root = np.arange(len(prints))
    run = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
    first, apart = np.arange(len(prints)), 1
    while len(first := first[first + apart < len(prints)]):
        first = first[run[first] == run[first + apart]]
        open_ = first[root[first] != root[first + apart]]
        near = open_[(prints[open_] == prints[open_ + apart]).sum(axis=1) >= least * PLACES]
        if len(near):
            root = merge_sets(root, near, near + apart)
        apart += 1
    joined = np.flatnonzero(root != np.arange(len(prints)))
    return joined, root[joined]
