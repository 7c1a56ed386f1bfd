"""A source table is refused if any one of its files departs from the declared schema."""

import pytest
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tidewatch.sources.tables import SchemaMismatch, Tables


@pytest.fixture(scope="module")
def ports(spark):
    return spark.read.parquet(f"{tables_dir('sf0.001')}/ports.parquet").limit(5).persist()


def table(spark, folder, *parts):
    """``ports`` with one file per part, in the given order of names."""
    stored = f"{folder}/ports"
    for n, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/made/{n}")
        (file,) = (folder / "made" / str(n)).glob("part-*.parquet")
        (folder / "ports").mkdir(exist_ok=True)
        (folder / "ports" / f"{n}.parquet").write_bytes(file.read_bytes())
    assert len(spark.read.parquet(stored).inputFiles()) == len(parts)
    return Tables(spark, str(folder))


def test_files_of_one_schema_are_read(spark, ports, tmp_path):
    names = ports.columns
    tables = table(spark, tmp_path, ports, ports.select(*reversed(names)))
    assert tables.ports.columns == names and tables.ports.count() == 10
    assert tables.path("ports") == f"{tmp_path}/ports"


@pytest.mark.parametrize("bad_first", [True, False])
@pytest.mark.parametrize("fault", ["missing", "unknown", "type"])
def test_one_bad_file_fails_in_either_order(spark, ports, tmp_path, fault, bad_first):
    name = ports.columns[-1]
    bad = {
        "missing": ports.drop(name),
        "unknown": ports.withColumn("surprise", F.lit(1)),
        "type": ports.withColumn(name, F.lit(1.5)),
    }[fault]
    parts = (bad, ports) if bad_first else (ports, bad)
    # Spark itself refuses to merge two types of one column.
    expected = {"expected_exception": Exception, "match": "CANNOT_MERGE_SCHEMAS"} if fault == "type" else {"expected_exception": SchemaMismatch}
    with pytest.raises(**expected):
        table(spark, tmp_path, *parts).ports
