"""Small helpers that the operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidewatch.sources.store import fresh_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that only Spark may be able to open."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with ``_row``, a long that no two rows share.

    IDs of documents may be null or repeated. The keys are written once, so every
    later step sees the same ones.
    """
    return saved(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def extended(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with more columns at the end, given as name=type."""
    types = {"string": StringType(), "double": DoubleType(), "int": IntegerType(), "long": LongType()}
    return StructType([*df.schema.fields, *(StructField(n, types[t]) for n, t in columns.items())])


def merge_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the disjoint sets of ``left[i]`` and ``right[i]`` for every ``i``.

    ``root[x]`` names the smallest member of the set of ``x``; the same holds
    for the returned array.
    """
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((above := root[root]) != root).any():
            root = above


def whole_groups(batches, keys: list[str]):
    """Regroup sorted Arrow batches so that no run of equal keys is cut.

    Yields dicts of numpy arrays; memory is bounded by one batch plus one run.
    List columns of equal length come out as two-dimensional arrays.
    """
    held: list[dict] = []

    def joined():
        return {k: np.concatenate([h[k] for h in held]) for k in held[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        now = {n: _plain(batch.column(i)) for i, n in enumerate(batch.schema.names)}
        if held and any(held[-1][k][-1] != now[k][0] for k in keys):
            yield joined()
            held = []
        last = np.ones(batch.num_rows, bool)
        for k in keys:
            last &= now[k] == now[k][-1]
        if cut := batch.num_rows - int(last.sum()):
            held.append({k: v[:cut] for k, v in now.items()})
            yield joined()
            held = []
        held.append({k: v[cut:] for k, v in now.items()})
    if held:
        yield joined()


def _plain(column) -> np.ndarray:
    if hasattr(column, "flatten") and hasattr(column.type, "value_type"):
        flat = column.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)
