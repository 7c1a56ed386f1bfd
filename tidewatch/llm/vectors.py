"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1 and projected on random Gaussian directions; the
quantised projections of a table make up its bucket. Vectors within a small
distance share a bucket of some table with high probability. Every pair that
meets in a bucket is then checked by its exact cosine, in double precision.

Equal vectors are compared once. Buckets are compared by matrix products, in
blocks, and only counts and one link per vector leave a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidewatch.llm.components import connected_components
from tidewatch.llm.tables import merge_sets, saved, whole_groups

WIDTH = 1.0
#: Projections that make up a bucket for up to so many vectors.
PROJECTIONS, VECTORS = 6, 50_000
#: The probability that vectors with a cosine of 0.95 share one quantised projection, and
#: that unrelated vectors do.
NEAR_SHARES, FAR_SHARES = 0.748, 0.271
#: Vectors of a bucket that one task compares with as many others.
BLOCK_ROWS = 2048
#: Projections use whole numbers, so every task computes the same buckets.
UNIT, STEP = 1 << 20, 1 << 12


def table_plan(vectors: int) -> tuple[int, int]:
    """Tables, and projections in each, for so many vectors.

    One projection more whenever the vectors multiply keeps the number of unrelated ones
    that a vector meets about even. More tables make up for it, so that near vectors
    still meet in some table with a probability of 99 %.
    """
    projections = PROJECTIONS + max(0, math.floor(math.log(max(1, vectors) / VECTORS, 1 / FAR_SHARES)))
    return math.ceil(math.log(0.01) / math.log(1 - NEAR_SHARES**projections)), projections


def _directions(size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` whole-numbered Gaussian directions and offsets for vectors of ``size`` components."""
    random = np.random.default_rng(size)
    directions = np.rint(random.standard_normal((size, n)) * STEP)
    return directions, np.rint(random.random(n) * WIDTH * UNIT * STEP)


def buckets(units: np.ndarray, plan: tuple[int, int]) -> np.ndarray:
    """The bucket of each unit vector in every table, as a hash of its quantised projections."""
    tables, projections = plan
    directions, offsets = _directions(units.shape[1], tables * projections)
    cells = np.floor((np.rint(units * UNIT) @ directions + offsets) / (WIDTH * UNIT * STEP)).astype(np.int64)
    cells = cells.reshape(len(units), tables, projections).astype(np.uint64)
    code = np.full(cells.shape[:2], units.shape[1], np.uint64)
    for i in range(projections):
        code = (code ^ cells[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return code.view(np.int64)


def _units(column) -> np.ndarray:
    return scaled(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1, first divided by their largest component against overflow."""
    rows = rows.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors found with a cosine of ``least_cosine``
    or more, ``component_id`` is the smallest ``vec_id`` reachable over such links
    and ``kept`` marks it. Vectors that are null, empty or zero, hold a null or
    non-finite component or have no ``vec_id`` link with nothing, and only vectors of one length are
    compared. Rows that repeat a ``vec_id`` count as vectors of their own.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(sound & F.exists(x, lambda v: v != 0), F.lit(False))
    sound = sound & F.col("vec_id").isNotNull()
    point = F.transform(x, lambda v: F.when(v == 0, F.abs(v)).otherwise(v))  # -0 and 0 are equal
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(sound, point).alias("point"))
    points = rows.where("point is not null").groupBy("point").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    points = saved(points.withColumn("length", F.size("point")), "points")
    found = saved(_bucket_links(points, least_cosine), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = points.join(links, "node", "left").join(components, "node", "left").select(
        "point",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    out = rows.join(named, "point", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _bucket_links(points: DataFrame, least_cosine: float) -> DataFrame:
    """``node, links, other``: links first met in one bucket, and a node of the same component."""
    plan = table_plan(points.count())

    def hashed(batches):
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                codes = buckets(_units(part.column(0)), plan)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*part.schema.names, "codes"]
                )

    points = points.select("point", "node", "copies", "length")
    schema = StructType([*points.schema.fields, StructField("codes", ArrayType(LongType()))])
    coded = saved(points.mapInArrow(hashed, schema), "codes")
    met = coded.select("*", F.posexplode("codes").alias("grid", "bucket")).drop("codes")
    keys = ["length", "grid", "bucket"]
    large = saved(met.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS), "large")
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_ROWS), F.lit(1)).cast("int")
    met = (
        met.join(large, keys, "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("y", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*keys, F.least("own", "y").alias("x"), F.greatest("own", "y").alias("y"), "own", "node", "copies", "point")
    )
    keys += ["x", "y"]

    def linked(batches):
        for batch in batches:
            for size in np.unique(batch.column(0).to_numpy()):
                yield batch.filter(pa.array(batch.column(0).to_numpy() == size))

    def compared(batches):
        for rows in whole_groups(linked(batches), keys):
            units = scaled(rows["point"])
            codes = buckets(units, plan)
            changed = np.zeros(len(units) - 1, bool)
            for k in keys:
                changed |= rows[k][1:] != rows[k][:-1]
            edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(units)]
            out = []
            for start, end in zip(edges, edges[1:]):
                if end - start > 1:
                    i, j = np.nonzero(np.triu(units[start:end] @ units[start:end].T >= least_cosine, 1))
                    i, j, grid = i + start, j + start, rows["grid"][start]
                    if rows["x"][start] != rows["y"][start]:
                        across = rows["own"][i] != rows["own"][j]
                        i, j = i[across], j[across]
                    new = ~(codes[i, :grid] == codes[j, :grid]).any(axis=1)
                    i, j = i[new], j[new]
                    if len(i):
                        root = merge_sets(np.arange(end - start), i - start, j - start)
                        links = np.bincount(i - start, rows["copies"][j], end - start)
                        links += np.bincount(j - start, rows["copies"][i], end - start)
                        here = np.flatnonzero(links)
                        node = rows["node"][start:end]
                        out.append(np.stack([node[here], links[here].astype(np.int64), node[root[here]]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["node", "links", "other"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "node long, links long, other long")
