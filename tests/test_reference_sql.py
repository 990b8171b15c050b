"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from kassaflow import jobs
from kassaflow.plans.reference_sql import REFERENCE_SQL
from tests.compare import data_dir, diff, duck, duck_rows, spark_rows

# The summary refresh needs an earlier stored state; its check builds one elsewhere.
NAMES = sorted(n for n in REFERENCE_SQL if n != "order_summary_refresh")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, con, name):
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, folder))
    d_cols, d_rows = duck_rows(con, REFERENCE_SQL[name])
    assert s_cols == d_cols
    assert s_rows == d_rows, diff(s_rows, d_rows)
