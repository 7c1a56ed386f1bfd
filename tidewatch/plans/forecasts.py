"""What past departures tell: when open shipments will really leave, and since when a
carrier has been less or more punctual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.plans.analytics import HOUR, delay_profile, departure_delays
from tidewatch.plans.shipments import keyed_view, open_shipments
from tidewatch.sources.tables import Tables


def departure_forecast(tables: Tables, least: int = 30) -> DataFrame:
    """Each open shipment with the departure to expect from comparable past ones.

    Comparable are movements of the same carrier and load port if there are at least
    ``least``, else those of the carrier, else all. All three profiles are computed in
    one pass over the delays.
    """
    delays = departure_delays(tables)
    named = F.col("carrier").isNotNull()
    nothing = F.lit(None).cast("string")
    basis = F.array_compact(F.array(
        F.when(named & F.col("load_port").isNotNull(), F.struct(F.lit("carrier_port").alias("basis"), "carrier", "load_port")),
        F.when(named, F.struct(F.lit("carrier").alias("basis"), "carrier", nothing.alias("load_port"))),
        F.when(F.col("leads"), F.struct(F.lit("all").alias("basis"), nothing.alias("carrier"), nothing.alias("load_port"))),
    ))
    sets = delays.select("delay", F.inline(basis))
    profile = delay_profile(sets, ("basis", "carrier", "load_port")).drop("mean_delay")
    found = F.struct("basis", "movements", "median_delay", "p90_delay")
    enough = profile.where((F.col("movements") >= least) | (F.col("basis") == "all")).withColumn("found", found)
    by_port = enough.where("basis = 'carrier_port'").select("carrier", "load_port", F.col("found").alias("near"))
    by_carrier = enough.where("basis = 'carrier'").select("carrier", F.col("found").alias("wide"))
    overall = enough.where("basis = 'all'").select(F.lit("all").alias("any"), F.col("found").alias("all"))

    view = keyed_view(open_shipments(tables)).select("shipment_ref", "carrier", "load_port", "owner_email", "etd")
    view = view.join(by_port, ["carrier", "load_port"], "left").join(by_carrier, "carrier", "left")
    view = view.withColumn("any", F.lit("all")).join(F.broadcast(overall), "any", "left")  # one row
    chosen = view.withColumn("of", F.coalesce("near", "wide", "all"))
    seconds = F.round(F.round(F.col("of.median_delay") * 3600, 3)).cast("int")
    return chosen.select(
        "shipment_ref", "carrier", "load_port", "owner_email", "etd",
        F.coalesce("of.basis", F.lit("all")).alias("basis"),
        F.coalesce("of.movements", F.lit(0)).cast("long").alias("movements"),
        "of.median_delay", "of.p90_delay",
        F.timestamp_add("SECOND", seconds, F.col("etd")).alias("expected_departure"),
    )


def punctuality_shifts(tables: Tables, late_hours: float = 24, least: int = 30) -> DataFrame:
    """Per carrier the month in which its share of late departures changed most.

    Movements are counted per carrier and month first; a carrier then has one row per
    month. Strength is the share of the variation in being late that the split into
    before and after explains, times the number of movements.
    """
    delays = departure_delays(tables).where("carrier IS NOT NULL")
    months = delays.groupBy("carrier", F.trunc(F.to_date("etd"), "month").alias("month")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("delay") > late_hours * HOUR, 1)).alias("late")
    )
    whole = Window.partitionBy("carrier")
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "late")]
    sums += [F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "late")]
    split = months.select("carrier", "month", *sums).withColumns({"b": F.col("n_before"), "a": F.col("n_all") - F.col("n_before")})
    split = split.where((F.col("b") >= least) & (F.col("a") >= least) & (F.col("late_all") > 0) & (F.col("late_all") < F.col("n_all")))
    late_after = F.col("late_all") - F.col("late_before")
    # From whole numbers, so that equally strong months compare as equal.
    gap = (late_after * F.col("b") - F.col("late_before") * F.col("a")).cast("double")
    share = F.col("late_all") / F.col("n_all")
    ranked = split.withColumn("apart", gap * gap / (F.col("a") * F.col("b")).cast("double"))
    best = Window.partitionBy("carrier").orderBy(F.desc("apart"), "month")
    return ranked.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        "carrier",
        F.col("month").alias("shift_month"),
        F.col("b").alias("movements_before"),
        F.col("a").alias("movements_after"),
        (F.col("late_before") / F.col("b")).alias("late_share_before"),
        (late_after / F.col("a")).alias("late_share_after"),
        (F.col("apart") / (F.col("n_all") * share * (1 - share))).alias("strength"),
    )
