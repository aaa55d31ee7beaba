"""Tests that job results exactly match the results of their SQL specifications."""

import re
from pathlib import Path

import pytest

import tillhouse
from tests.support import collect_rows, query_duckdb
from tillhouse.cli import find_jobs
from tillhouse.specifications import get_specification

JOBS = find_jobs()
JOBS_WITH_SQL_SPEC = sorted(
    JOBS.keys() & {path.stem for path in Path(tillhouse.__file__).parent.rglob("*.sql")}
)


@pytest.mark.parametrize(
    "name", ["revenue_monthly", "product_revenue_performance", "revenue_country"]
)
def test_mart_row_order_matches_sql_specification(
    spark, sample_data, either_size, name
):
    assert collect_rows(JOBS[name](spark, sample_data)) == collect_rows(
        query_duckdb(sample_data, get_specification(name))
    )
