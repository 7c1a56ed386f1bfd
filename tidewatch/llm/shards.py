"""Dealing documents to shards that are even in bytes, tokens and rows.

Vector bin packing over groups of equal texts. A group is a vector of bytes,
tokens and rows; it goes to the shard where the dot product of that vector with
the room left is highest, the largest groups first. All three sizes weigh the same. No task or driver sees all
groups: the driver places the few that make up a noticeable part of a shard, and
tasks of a bounded number of groups deal the rest, each giving every shard its part
of the room that is left. A group that alone exceeds a shard's share of any size is split
first, evenly over all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved

#: Tasks that deal groups: at least so many, and one for every so many groups.
CELLS, CELL_GROUPS = 64, 50_000
#: The driver places groups that are more than a task's part of a shard, or than this part.
NOTICEABLE = 1024
#: Ranges of a shard that are numbered side by side.
RANGES = 256
SIZES = ["size", "tokens", "rows"]
KEY = ["text_key", "text_crc32", "text_bytes"]


def place(item: np.ndarray, used: np.ndarray) -> int:
    """The bin where ``item`` has the highest dot product with the room left.

    All bins have the same capacity, so that is where it is lowest with ``used``.
    """
    return int((used @ item).argmin())


def deal(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    ``slot`` numbers the rows of a shard without gaps from 0. Equal texts share a
    shard unless they alone exceed an even share of it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(text).alias("text_key"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.octet_length(text).cast("long").alias("text_bytes"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    sums = [F.sum(c).alias(c) for c in SIZES]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # No more than 3 x shards groups can exceed a share in one of three sizes.
    shares = F.greatest(*(F.col(c) * shards / F.lit(max(1, total[c])) for c in SIZES))
    large = rows.groupBy(*KEY).agg(*sums).where(shares > 1).select(*KEY, F.lit(shards).alias("parts"))
    # Equal texts of each written block take turns, so parts are even and a task sees one block of a group.
    block = F.shiftright("row", 33)
    turn = F.row_number().over(Window.partitionBy(*KEY, block).orderBy("row")) + F.pmod(F.xxhash64(block), F.lit(shards))
    part = F.pmod(turn, F.coalesce("parts", F.lit(1))).cast("int")
    rows = rows.join(F.broadcast(large), KEY, "left").withColumn("part", part).drop("parts")
    group = [*KEY, "part"]
    groups = saved(rows.groupBy(*group).agg(*sums), "groups")
    scale = np.array([total["rows"] / max(1, total[c]) for c in SIZES])
    cells = max(CELLS, groups.count() // CELL_GROUPS)
    noticeable = F.greatest(*(F.col(c) * shards * min(cells, NOTICEABLE) / F.lit(max(1, total[c])) for c in SIZES)) > 1

    used, placed, free = np.zeros((shards, len(SIZES))), [], {}
    first = groups.where(noticeable).collect()  # at most 3 x shards x NOTICEABLE rows
    for g in sorted(first, key=lambda g: (-g["size"], *(g[c] for c in group))):
        item = np.array([g[c] for c in SIZES]) * scale
        others = free.setdefault(tuple(g[c] for c in KEY), list(range(shards)))  # without a part of this text
        shard = others.pop(place(item, used[others]))
        placed.append((*(g[c] for c in group), shard))
        used[shard] += item

    def packed(batches):
        level, now, order = np.zeros_like(used), None, np.arange(shards)
        for batch in batches:
            cell = batch.column(len(group)).to_pylist()
            items = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in SIZES], axis=1) * scale
            shard = np.empty(len(items), np.int32)
            for i, item in enumerate(items):
                if cell[i] != now:  # each cell makes up for its part of what the driver placed
                    level, now = level + used / cells, cell[i]
                    order = np.random.default_rng(now).permutation(shards)  # else ties always favour one shard
                shard[i] = order[place(item, level[order])]
                level[shard[i]] += item
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(group)], pa.array(shard)], [*group, "shard"])

    schema = "text_key long, text_crc32 long, text_bytes long, part int, shard int"
    rest = groups.where(~noticeable).withColumn("cell", F.pmod(F.xxhash64(*group, F.lit(11)), F.lit(cells)))
    rest = rest.repartition(cells, "cell").sortWithinPartitions("cell", F.desc("size"), *group)
    rest = rest.select(*group, "cell", *SIZES).mapInArrow(packed, schema)
    shard_of = rest.union(docs.sparkSession.createDataFrame(placed, schema))
    return numbered(rows.join(shard_of, group).select("doc_id", "size", "text_crc32", "shard"))


def numbered(dealt: DataFrame) -> DataFrame:
    """``dealt`` with ``slot``: a gapless number from 0 within each shard.

    A shard is numbered in ranges side by side, each shifted by the rows of the
    ranges before it.
    """
    dealt = saved(dealt.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(RANGES)).cast("int")), "dealt")
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "range").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place_in_range = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id"))
    numbers = dealt.withColumn("slot", place_in_range).join(F.broadcast(starts), ["shard", "range"])
    return numbers.withColumn("slot", F.col("slot") - 1 + F.col("first")).drop("range", "first")
