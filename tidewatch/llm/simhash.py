"""Near-duplicate documents by SimHash fingerprints.

A fingerprint summarises the word shingles of a text in 64 bits; texts that
share most shingles differ in few bits. Links are found through the embedding
of a fingerprint into its bit counts per two-bit segment: the Manhattan
distance of two such vectors never exceeds the number of differing bits. The
segments form ``max_bits + 3`` groups. Fingerprints that differ in at most
``max_bits`` bits agree in all counts of at least three groups, so they meet in
a grid cell that fixes the counts of some three groups. Inside a cell, pairs of a
greater Manhattan distance are left out, and the differing bits of the others are
counted exactly. No link is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.tables import merge_sets, saved, whole_groups

SEED = 42
#: Cells with more fingerprints than this are compared in blocks, by several tasks.
CELL_ROWS = 4096
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 100_000
#: The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of UTF-8 text, signed; 0 if it holds no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, SEED)).astype(np.int64))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    set_bits = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row: the fingerprint of its whole text as a long.

    Words are runs of non-blank bytes after lower-casing A-Z. A text with fewer
    words than a shingle hashes as one shingle; a null text or one without words
    has fingerprint 0.
    """

    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, bits long"
    )


def _cell_masks(max_bits: int) -> list[int]:
    """One mask per grid: the bits of three of the segment groups."""
    groups = max_bits + 3
    of = [0] * groups
    for segment in range(32):
        of[segment % groups] |= 3 << (2 * segment)
    masks = [a | b | c for a, b, c in combinations(of, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_counts(bits: np.ndarray) -> np.ndarray:
    """The number of bits in every two-bit segment, written as 00, 01 or 11. The Manhattan
    distance of two fingerprints' counts is then the number of bits in which these differ."""
    low, high = bits & np.uint64(LOW_BITS), bits >> np.uint64(1) & np.uint64(LOW_BITS)
    return low | high | (low & high) << np.uint64(1)


def fingerprint_links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the ``points`` (``node, bits``, distinct bits)
    exactly as all pairs within ``max_bits`` differing bits would.

    Only links that join two groups of a cell are returned, so their number
    follows the points and not the pairs, also within a large group of copies.
    """
    low, high = F.col("bits").bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(LOW_BITS))
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))  # as in bit_counts
    cells = points.select(
        "node", "bits", F.posexplode(F.array(*(counts.bitwiseAND(F.lit(m)) for m in _cell_masks(max_bits))))
    ).withColumnsRenamed({"pos": "grid", "col": "cell"})
    shared = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    met = (
        cells.join(shared, ["grid", "cell"])
        .withColumn("x", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("y", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("grid", "cell", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "node", "bits")
    )
    keys = ["grid", "cell", "x", "y"]

    def linked(batches):
        for rows in whole_groups(batches, keys):
            a, b = _spanning(np.stack([rows[k].astype(np.int64) for k in keys]), rows["bits"], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(rows["node"][a]), pa.array(rows["node"][b])], ["a", "b"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a long, b long").distinct()


def _spanning(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that join all rows of equal keys linked by near pairs."""
    bits = bits.view(np.uint64)
    root, counts = np.arange(len(bits)), bit_counts(bits)
    run = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
    first, distance = np.arange(len(bits)), 1
    while len(first := first[first + distance < len(bits)]):
        first = first[run[first] == run[first + distance]]
        apart = first[root[first] != root[first + distance]]
        close = apart[np.bitwise_count(counts[apart] ^ counts[apart + distance]) <= max_bits]
        near = close[np.bitwise_count(bits[close] ^ bits[close + distance]) <= max_bits]
        if len(near):
            root = merge_sets(root, near, near + distance)
        distance += 1
    joined = np.flatnonzero(root != np.arange(len(bits)))
    return joined, root[joined]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits, the row's own included. Texts without
    words share fingerprint 0 and link like any other. Groups depend on the texts only:
    rows may share a ``doc_id`` or have none, and a group without any has a null
    ``component_id``. An empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    points = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "points")
    of = connected_components(fingerprint_links(points.select(F.col("bits").alias("node"), "bits"), max_bits))
    grouped = points.join(of, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "group").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")
