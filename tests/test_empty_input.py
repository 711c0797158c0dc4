"""Test that every plan runs on empty input tables."""

import pyarrow.parquet as pq
import pytest

from fleetfolio.plans.registry import PLANS
from fleetfolio.sources.inputs import SCHEMAS

FIXED_ROW_COUNTS = {
    "gold_star_build": 5,
    "serving_export": 5,
    "star_key_integrity": 4,
    "forms_search_stats": 9,
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, empty_dir, name):
    assert len(PLANS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)
