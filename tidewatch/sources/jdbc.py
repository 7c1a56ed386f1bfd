"""Reading source tables from a relational database over JDBC.

The operational tables often live in a transactional database. A JDBC read is
split into ``num_partitions`` range queries on a numeric column (usually the
table's id), so executors read in parallel instead of one task pulling the
whole table; the result is validated against the declared schema like a
Parquet read. The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.schemas import SOURCE_TABLES
from tidewatch.sources.tables import check_schema

# Numeric column to split each source table's read on.
SPLIT_COLUMNS = {
    "movements": "movement_id",
    "movement_services": "movement_id",
    "equipment_units": "movement_id",
    "legs": "movement_id",
    "parties": "party_id",
    "staff_users": "user_id",
    "ports": "location_id",
    "vessels": "vessel_id",
    "voyages": "voyage_id",
    "transfer_reasons": "reason_id",
    "equipment_types": "type_id",
    "shipment_snapshots": "cycle_id",
}


@dataclass
class JdbcSource:
    """Connection settings and the database table name of each source."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10000


def read_jdbc(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    declared: StructType,
    split_column: str | None = None,
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``split_column`` and validate it.

    The bounds come from one ``min``/``max`` query on the split column; rows
    outside them still land in the first or last range, so none is dropped.
    Spark's JDBC reader is asked for the declared types (``customSchema``, and
    timestamps without time zone), so a database ``integer`` widens to
    ``bigint``; column names are matched case-insensitively, and a missing or
    unknown column still fails the read.
    """
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)
    options = {
        "url": source.url,
        "dbtable": table,
        "fetchsize": str(source.fetch_size),
        "customSchema": custom,
        "preferTimestampNTZ": "true",
        **source.properties,
    }
    reader = spark.read.format("jdbc").options(**options)
    if split_column is not None and source.num_partitions > 1:
        bounds_query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"
        bounds_options = {k: v for k, v in options.items() if k != "customSchema"}
        bounds = (
            spark.read.format("jdbc").options(**{**bounds_options, "dbtable": bounds_query}).load().first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = reader.options(
                partitionColumn=split_column,
                lowerBound=str(bounds[0]),
                upperBound=str(bounds[1]),
                numPartitions=str(source.num_partitions),
            )
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    renamed = df.select(
        *[F.col(by_lower.get(f.name.lower(), f.name)).alias(f.name) for f in declared.fields if f.name.lower() in by_lower],
        *[F.col(c) for c in df.columns if c.lower() not in {f.name.lower() for f in declared.fields}],
    )
    return check_schema(renamed, declared, table)


class JdbcTables:
    """The source tables read over JDBC, with the same interface as
    :class:`tidewatch.sources.tables.Tables`."""

    def __init__(self, spark: SparkSession, source: JdbcSource):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = self.source.table_names.get(name, name)
            self._cache[name] = read_jdbc(
                self.spark, self.source, table, SOURCE_TABLES[name], SPLIT_COLUMNS.get(name)
            )
        return self._cache[name]

    def preload(self, names) -> "JdbcTables":
        for n in names:
            self.get(n)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.get(name)
        raise AttributeError(name)
