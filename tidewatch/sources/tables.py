"""Reading source tables under their declared schemas.

A table is read as Parquet and the schema of every file is checked against the
declared one by name and type. A missing or unknown column, or a different
type, raises :class:`SchemaMismatch` instead of surfacing as NULLs. Spark tasks
read the footers. The read is lazy: only the columns and rows a query uses reach
the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.schemas import SOURCE_TABLES


#: Footers that one task reads when the files of a table are checked.
FOOTERS_PER_TASK = 200


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared schema."""


def check_schema(df: DataFrame, declared: StructType, what: str = "table") -> DataFrame:
    """Validate ``df`` against ``declared`` (names and types, not nullability)
    and return it with columns in declared order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in expected if n not in actual]
    unknown = [n for n in actual if n not in expected]
    wrong = [
        f"{n}: {actual[n].simpleString()} instead of {t.simpleString()}"
        for n, t in expected.items()
        if n in actual and actual[n] != t
    ]
    problems = []
    if missing:
        problems.append(f"missing columns {missing}")
    if unknown:
        problems.append(f"unknown columns {unknown}")
    if wrong:
        problems.append("wrong types " + "; ".join(wrong))
    if problems:
        raise SchemaMismatch(f"{what}: " + ", ".join(problems))
    return df.select(*declared.fieldNames())


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return err.getCondition() == "PATH_NOT_FOUND"


def read_files(spark: SparkSession, path: str, what: str, **options: str) -> DataFrame:
    """The Parquet data at ``path``, whose files must all hold the same columns.

    Merging the footers fails on types that differ and finds columns that only
    some files add, but reads a column that a file lacks as NULL. So each file of a table
    of several is also asked for its column names.
    """
    df = spark.read.options(mergeSchema="true", **options).parquet(path)
    files = df.inputFiles()
    if len(files) < 2:
        return df

    def columns(batches):
        for batch in batches:
            for file in batch["file"]:
                system, name = FileSystem.from_uri(file)
                with system.open_input_file(name) as opened:
                    names = pq.read_schema(opened).names
                yield pd.DataFrame({"file": [file], "names": [names]})

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files) // FOOTERS_PER_TASK + 1)
    stored = listed.mapInPandas(columns, "file string, names array<string>")
    # Partition columns are in no file, so the files are compared with each other.
    kinds = stored.selectExpr("file", "array_sort(names) names").groupBy("names").agg({"file": "min"}).take(2)
    if len(kinds) > 1:
        (one, a), (other, b) = kinds
        raise SchemaMismatch(f"{what}: {a} and {b} differ in columns {sorted(set(one) ^ set(other))}")
    return df


def read_table(
    spark: SparkSession, path: str, declared: StructType, what: str | None = None
) -> DataFrame:
    """Read the Parquet data at ``path`` and validate every file against ``declared``."""
    return check_schema(read_files(spark, path, what or path), declared, what or path)


class Tables:
    """Validated, lazily read source tables of one folder.

    ``Tables(spark, folder).movements`` reads ``folder/movements.parquet``, or
    ``folder/movements`` if there is none, under the declared movements schema.
    Spark looks the path up, so the folder may be on any storage it can read.
    Each table is read once per instance.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Where a table with a declared schema was found."""
        self.get(name)
        return self._paths[name]

    def _open(self, name: str, read) -> DataFrame:
        """``read`` applied to the table's path, with or without its extension."""
        path = f"{self.tables_dir}/{name}.parquet"
        try:
            df = read(path)
        except AnalysisException as err:
            if not is_missing(err):
                raise
            path = f"{self.tables_dir}/{name}"
            df = read(path)
        self._paths[name] = path
        return df

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def preload(self, names) -> "Tables":
        """Read several tables at once: listing files and checking footers is
        driver-side metadata work, so the reads run side by side."""
        todo = [n for n in names if n not in self._cache]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
                for name, df in zip(todo, pool.map(self._read, todo)):
                    self._cache[name] = df
        for n in todo:
            self.get(n)
        return self

    def _read(self, name: str) -> DataFrame:
        return self._open(name, lambda path: read_table(self.spark, path, SOURCE_TABLES[name], name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.get(name)
        raise AttributeError(name)

    def sql(self, query: str, names=None) -> DataFrame:
        """Run caller-supplied Spark SQL over the validated tables, each
        registered as a temporary view under its own name (all source tables,
        or only ``names``)."""
        wanted = list(names) if names is not None else list(SOURCE_TABLES)
        self.preload(wanted)
        for name in wanted:
            self.get(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def raw(self, name: str) -> DataFrame:
        """A table without a declared schema, read as stored."""
        return self._open(name, self.spark.read.parquet)
