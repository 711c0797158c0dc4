"""Check each plan that has a SQL equivalent against DuckDB's result on the same tables."""

import inspect
from pathlib import Path

import pytest

from fleetfolio.plans.registry import PLANS
from fleetfolio.plans.statements import render_sql
from tests.support import assert_rows_equal, query_duckdb

PLANS_WITH_SQL = [
    name
    for name, plan in PLANS.items()
    if Path(inspect.getfile(plan)).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    columns, expected = query_duckdb(data_dir, render_sql(name))
    result_df = PLANS[name](spark, data_dir)
    assert expected
    assert columns == result_df.columns or render_sql(name).startswith("-- Leaves out")
    assert_rows_equal(result_df.select(columns), expected)
