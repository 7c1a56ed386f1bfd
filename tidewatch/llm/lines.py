"""Removal of line runs that were already seen in an earlier place.

A text is a sequence of line IDs. Prefix doubling names every suffix by its
first 1, 2, 4, ... lines: the name of a doubled prefix is built from the names
of its two halves. The names are 128-bit hashes rather than ranks, so a document
computes its own and no round needs a shuffle. Two overlapping names identify a
prefix of any length. Sorting suffixes by these names then places those that
share a long enough prefix side by side, as a suffix array does: each group of
equal names is one longest-common-prefix interval. Every member but the first in
document order is a later copy, and consecutive copies make up the maximal
repeated run, which is deleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import extended, saved, with_row_key

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each pair of names; rows 0 and 1 are independent hashes."""
    out = np.empty_like(left)
    for k, factor in enumerate(MIX):
        x = (left[k] ^ (left[k] >> np.uint64(29))) * factor + (right[k] ^ (right[k] >> np.uint64(31)))
        x = (x ^ (x >> np.uint64(32))) * MIX[1 - k]
        out[k] = x ^ (x >> np.uint64(29))
    return out


def prefix_names(lines: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Names of the runs ``lines[first : first + length]``, equal only for equal runs.

    ``lines`` holds one 128-bit line ID per column.
    """
    names = np.zeros((2, len(first)), np.uint64)
    level, size = lines, 1
    while len(first) and size <= length.max():
        now = (length >= size) & (length < 2 * size)
        names[:, now] = _mixed(level[:, first[now]], level[:, first[now] + length[now] - size])
        level = _mixed(level[:, :-size], level[:, size:]) if level.shape[1] > size else level[:, :0]
        size *= 2
    return names


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and lengths of the runs that reach ``min_words`` words and would
    not without their last or without their first line."""
    total = np.concatenate([[0], np.cumsum(words)])
    first = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words)
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    forward = np.stack([first, end - first])[:, end <= len(words)]
    backward = np.stack([start, first + 1 - start])[:, start >= 0]
    runs = np.unique(np.concatenate([forward, backward], axis=1), axis=1)
    return runs[0], runs[1]


def repeated_runs(docs: DataFrame, min_words: int = 50, key: str = "doc_id") -> DataFrame:
    """``key, first_line, n_lines`` of runs of at least ``min_words`` words that
    occur earlier, in order of ``doc_id`` (nulls last), ``key`` and line.

    A run that overlaps its own first occurrence is not a copy. Longer repeated
    runs come as overlapping pieces that cover them exactly. ``key`` names a column
    of longs that tells the rows apart. Rows with a null key or text have no runs.
    """

    def named(batches):
        for batch in batches:
            ids = (batch.column(i).to_pylist() for i in (0, 1))
            for doc, row, text in zip(*ids, batch.column(2).cast(pa.binary()), strict=True):
                parts = text.as_py().split(b"\n")
                words = np.fromiter((len(p.split()) for p in parts), np.int64, len(parts))
                if words.sum() < min_words:
                    continue
                lines = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, parts)), ">u8").reshape(-1, 2)
                first, length = shortest_runs(words, min_words)
                name = prefix_names(lines.T.astype(np.uint64), first, length).view(np.int64)
                columns = [np.full(len(first), doc), np.full(len(first), row), first, length, *name]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], SUFFIX_COLUMNS)

    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.where(F.col(key).isNotNull() & F.col("text").isNotNull())
    texts = texts.select(order.alias("doc_id"), F.col(key).cast("long").alias("row"), "text")
    suffixes = saved(texts.mapInArrow(_gathered(named), ", ".join(f"{c} long" for c in SUFFIX_COLUMNS)), "suffixes")
    interval = ["n_lines", "name_a", "name_b"]
    place = F.struct("doc_id", "row", "first_line")
    shared = suffixes.groupBy(*interval).agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    later = (F.col("row") != F.col("source.row")) | (
        F.col("first_line") >= F.col("source.first_line") + F.col("n_lines")
    )
    return suffixes.join(shared, interval).where(later).select(F.col("row").alias(key), "first_line", "n_lines")


SUFFIX_COLUMNS = ["doc_id", "row", "first_line", "n_lines", "name_a", "name_b"]


def _gathered(make, rows: int = 20_000):
    """Join the small batches that ``make`` yields into larger ones."""

    def run(batches):
        held, n = [], 0
        for batch in make(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated line runs cut from ``text``, and ``n_removed_lines``.

    Every row is returned. The first copy of a run stays; a text that consists of
    later copies becomes empty. Null texts stay null. Every row counts as a document
    of its own, also where ``doc_id`` is null or repeated. Other columns are
    unchanged; one named ``n_removed_lines`` is replaced.
    """
    docs = docs.drop("n_removed_lines")
    rows = with_row_key(docs)
    spans = repeated_runs(rows, min_words, "_row").groupBy("_row").agg(
        F.collect_set(F.struct("first_line", "n_lines")).alias("spans")
    )
    spans = spans.select(
        F.col("_row").alias("_of"),
        F.col("spans.first_line").alias("_first"),
        F.col("spans.n_lines").alias("_length"),
    )
    joined = rows.join(spans, rows["_row"] == spans["_of"], "left").drop("_row", "_of")
    schema = extended(docs, n_removed_lines="int")
    at = docs.columns.index("text")

    def cut(batches):
        for batch in batches:
            texts, removed = [], []
            for text, first, length in zip(batch.column(at), *batch.columns[-2:], strict=True):
                kept, n = text.as_py(), 0
                if kept is not None and first.is_valid:
                    parts = kept.split("\n")
                    edge = np.zeros(len(parts) + 1, np.int64)
                    first = np.minimum(first.values.to_numpy(), len(parts))
                    np.add.at(edge, first, 1)
                    np.add.at(edge, np.minimum(first + length.values.to_numpy(), len(parts)), -1)
                    inside = np.cumsum(edge[:-1]) > 0
                    kept, n = "\n".join(p for p, x in zip(parts, inside, strict=True) if not x), int(inside.sum())
                texts.append(kept)
                removed.append(n)
            columns = batch.columns[:-2]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], schema.names)

    return joined.mapInArrow(cut, schema)
