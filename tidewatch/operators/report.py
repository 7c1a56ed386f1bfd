"""Report operators: the wide old/new report built from the change log.

The report keeps one row per log row. Per-shipment values (change count, outline
position) are window functions partitioned by the key, so they share one
shuffle; when the log comes straight from the replay it is already partitioned
by key and the report adds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.report import SEVERITY_BANDS, fill_color, severity
from tidewatch.schemas import REPORT, REPORT_COLUMNS
from tidewatch.spec import SHIPMENTS, ChangeSpec

# Old/new column order of the report: (field, old column, new column).
SPREAD_FIELDS = ("vessel", "voyage", "etd", "transship_vessels", "transship_etd")


def spread_old_new(log: DataFrame, fields: tuple[str, ...] = SPREAD_FIELDS) -> DataFrame:
    """Add ``<f>_old`` and ``<f>_new`` for every field ``f``, filling only the
    pair of the row's own field; the row count is unchanged (not a pivot)."""
    cols = []
    for f in fields:
        own = F.col("field") == f
        cols.append(F.when(own, F.col("old_value")).alias(f"{f}_old"))
        cols.append(F.when(own, F.col("new_value")).alias(f"{f}_new"))
    return log.select("*", *cols)


def field_position(spec: ChangeSpec) -> Column:
    """1-based position of the row's field among the tracked fields; unknown
    fields sort after them."""
    expr = None
    for i, f in enumerate(spec.tracked, start=1):
        cond = F.col("field") == f
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.coalesce(expr, F.lit(len(spec.tracked) + 1))


def outline_order(spec: ChangeSpec) -> list[Column]:
    """Order of a shipment's rows: cycle, then tracked-field position, then name."""
    return [F.col(spec.cycle_col), field_position(spec), F.col("field")]


def change_counts(log: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Log rows per key (fields times cycles), combined map-side."""
    return log.groupBy(spec.key).agg(F.count(F.lit(1)).alias("change_count"))


def severity_band(counts: DataFrame) -> DataFrame:
    """Add the severity band and fill colour of each ``change_count``."""
    return counts.withColumn("severity", severity(F.col("change_count"))).withColumn(
        "fill_color", fill_color(F.col("change_count"))
    )


def severity_counts(bands: DataFrame) -> DataFrame:
    """Shipments per severity band, every band present (zero when empty).

    The band list is the fixed three-entry constant; each band is matched
    against the aggregated counts, so no row is joined to every band.
    """
    per_band = bands.groupBy("severity").agg(F.count(F.lit(1)).alias("shipments"))
    names = F.array(*[F.lit(b[0]) for b in SEVERITY_BANDS])
    all_bands = per_band.sparkSession.range(1).select(F.explode(names).alias("severity"))
    return all_bands.join(per_band, "severity", "left").select(
        "severity", F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments")
    )


def report_outline(log: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Number each key's rows from 1 in outline order; all but the first are detail."""
    w = Window.partitionBy(spec.key).orderBy(*outline_order(spec))
    return log.withColumn("row_in_group", F.row_number().over(w).cast("bigint")).withColumn(
        "is_detail", F.col("row_in_group") > 1
    )


def change_report(log: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """The wide report: one row per log row, with the change count of its key,
    the old/new spread, severity band, fill colour and outline position.

    An empty log gives an empty report with the full schema.
    """
    per_key = Window.partitionBy(spec.key)
    counted = log.withColumn("change_count", F.count(F.lit(1)).over(per_key).cast("bigint"))
    shaped = report_outline(spread_old_new(counted), spec)
    shaped = severity_band(shaped)
    return shaped.select(*[F.col(f.name).cast(f.dataType) for f in REPORT.fields])


def _position_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def report_sort(report: DataFrame, spec: ChangeSpec = SHIPMENTS) -> DataFrame:
    """Number all report rows from 1 by key (code-point order, NULL last), then
    outline position, as a ``position`` column.

    Distributed global numbering: the rows are range-partitioned and sorted on
    the order columns, each row takes its index inside its partition, and a
    per-partition row count (one row per partition) gives each partition's
    offset. The sorted rows are checkpointed first so both passes see the same
    partition boundaries.
    """
    spark = report.sparkSession
    order = [F.col(spec.key).asc_nulls_last(), F.col("row_in_group").asc()]
    base = report.select(spec.key, spec.cycle_col, "field", "row_in_group")
    ranged = (
        base.repartitionByRange(_position_partitions(spark), *order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__mono"),
        )
        .checkpoint(eager=True)
    )
    index = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    # One row per partition: a size bound fixed by the partition count.
    return ranged.join(F.broadcast(offsets), "__part").select(
        spec.key,
        spec.cycle_col,
        "field",
        "row_in_group",
        (F.col("__offset") + index + 1).cast("bigint").alias("position"),
    )


def column_widths(report: DataFrame, min_width: int = 10, max_width: int = 50) -> DataFrame:
    """Display width of each of the 22 report columns: the longest rendered
    value or header, skipping NULL, the empty text and the number 0, plus 2,
    clamped to ``[min_width, max_width]``. One map-side-combined aggregate."""
    aggs = []
    for name in REPORT_COLUMNS:
        dtype = dict(report.dtypes)[name]
        value = F.col(name).cast("string")
        if dtype in ("bigint", "int", "double"):
            value = F.when(F.col(name) != 0, value)
        else:
            value = F.when(value != "", value)
        aggs.append(F.max(F.length(value)).alias(name))
    longest = report.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).cast("bigint").alias("position"),
                F.lit(name).alias("column_name"),
                F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(len(name))).alias("longest"),
            )
            for i, name in enumerate(REPORT_COLUMNS, start=1)
        ]
    )
    widths = longest.select(F.inline(entries))
    width = F.least(F.greatest(F.col("longest") + 2, F.lit(min_width)), F.lit(max_width))
    return widths.select("position", "column_name", width.cast("bigint").alias("width"))
