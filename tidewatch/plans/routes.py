"""Earliest arrivals over the known movements and their transshipment legs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import timestamp_literal
from tidewatch.sources.store import ensure_checkpoint_dir


def stops(movements: DataFrame, legs: DataFrame) -> DataFrame:
    """``movement_id, port, time``: where and when each movement calls, each call once."""
    origins = movements.select("movement_id", F.col("origin_id").alias("port"), F.col("etd").alias("time"))
    calls = origins.union(legs.select("movement_id", "location_id", "etd"))
    return calls.where("port IS NOT NULL AND time IS NOT NULL").distinct()


def hops(calls: DataFrame) -> DataFrame:
    """``from_port, leaves, to_port, arrives``: the hops worth taking.

    From each call a movement's first later call at every other port of it counts. Of all
    hops between two ports, those are left out that another one beats by leaving no
    earlier and arriving no later. What remains arrives later the later it leaves.
    """
    ports = calls.select("movement_id", F.col("port").alias("to_port")).distinct()
    asked = calls.join(ports, "movement_id").where("port <> to_port")
    both = asked.unionByName(calls.select("movement_id", F.col("port").alias("to_port"), "time", F.lit(True).alias("arrival")), True)
    # Read from the last time to the first, which takes one pass. At one time questions
    # come before calls, so what a question has behind it is later.
    back = Window.partitionBy("movement_id", "to_port").orderBy(F.desc("time"), F.col("arrival").isNotNull())
    arrives = F.last(F.when(F.col("arrival"), F.col("time")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("arrives", arrives).where("arrival IS NULL AND arrives IS NOT NULL")
    found = found.groupBy(F.col("port").alias("from_port"), "to_port", F.col("time").alias("leaves")).agg(F.min("arrives").alias("arrives"))
    later = Window.partitionBy("from_port", "to_port").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.min("arrives").over(later) <= F.col("arrives")
    return found.withColumn("beaten", beaten).where("NOT coalesce(beaten, false)").drop("beaten")


def earliest_arrival(movements: DataFrame, legs: DataFrame, as_of: datetime | None) -> DataFrame:
    """For every ordered pair of ports with a route from ``as_of`` on, the earliest
    arrival and the fewest hops that reach it. Without ``as_of`` any time will do.

    Round n finds the best routes of n hops from those of n - 1 that the last round
    improved, so the rounds end with the longest useful route. Their state holds one
    row per pair of ports.
    """
    ensure_checkpoint_dir(movements.sparkSession)
    calls = stops(movements, legs)
    if as_of is not None:  # what a hop reaches is later than what it leaves
        calls = calls.where(F.col("time") >= timestamp_literal(as_of))
    known = hops(calls).checkpoint()
    best = known.groupBy(F.col("from_port").alias("source"), F.col("to_port").alias("port")).agg(
        F.min("arrives").alias("arrival"), F.lit(1).cast("long").alias("hops")
    ).checkpoint()
    reached, n = best, 1
    links = known.select("from_port", "to_port").distinct().checkpoint()
    while not reached.isEmpty():
        n += 1
        asked = reached.join(links, F.col("port") == F.col("from_port")).where("source <> to_port")
        asked = asked.select("source", "from_port", "to_port", F.col("arrival").alias("leaves"))
        # From the last time to the first, and hops before questions: a hop may leave at the
        # moment of arrival.
        back = Window.partitionBy("from_port", "to_port").orderBy(F.desc("leaves"), F.col("source").isNotNull())
        onward = F.last("arrives", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
        found = asked.unionByName(known, True).withColumn("arrival", onward).where("source IS NOT NULL AND arrival IS NOT NULL")
        found = found.groupBy("source", F.col("to_port").alias("port")).agg(F.min("arrival").alias("arrival"))
        old = best.select("source", "port", F.col("arrival").alias("old"))
        reached = found.join(old, ["source", "port"], "left").where("old IS NULL OR arrival < old").drop("old")
        reached = reached.withColumn("hops", F.lit(n).cast("long")).checkpoint()
        best = best.join(reached, ["source", "port"], "left_anti").union(reached.select(best.columns)).checkpoint()
    return best.select(F.col("source").alias("from_port_id"), F.col("port").alias("to_port_id"), "arrival", "hops")
