"""Every job with reference SQL returns exactly what the SQL states, on the
small table set and on the set with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import assert_same, duck, tables_dir
from tidewatch import jobs
from tidewatch.sql import reference_sql

SETS = ["sf0.001", "odd"]
JSON_COLUMNS = ("doc",)


@pytest.fixture(scope="module", params=SETS)
def table_set(request):
    folder = tables_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, table_set, name):
    folder, con = table_set
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, reference_sql()[name], json_cols=JSON_COLUMNS)
