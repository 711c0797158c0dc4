"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from fleetfolio.operators.joins import lookup
from fleetfolio.operators.ordered import SLICE_COLUMN, plan_slices
from fleetfolio.plans.registry import PLANS
from fleetfolio.sources.inputs import read_input
from fleetfolio.telemetry import events, star

# Only these plans may use Python UDFs, and only on Arrow batches.
PLANS_USING_PYTHON = {
    *(
        "silver_dedup",
        "vehicle_driver_pools",
        "forms_sync",
        "forms_sync_preview",
        "forms_filter_listing",
        "forms_put",
    ),
    *(
        "forms_get_by_code",
        "forms_get_by_id",
        "forms_apply_requests",
        "forms_store_search",
        "forms_api_search",
    ),
    *(
        "forms_search_capped",
        "forms_attribute_census",
        "forms_decode_export",
        "forms_import_items",
        "forms_end_to_end",
    ),
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_cross_joins_and_row_at_a_time_udfs(
    spark, tiny_dir, monkeypatch, explain, name
):
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget
    written_dfs = []

    def record_and_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_and_write))
    for plan in map(explain, [PLANS[name](spark, tiny_dir), *written_dfs]):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert name in PLANS_USING_PYTHON or not re.search(
            "ArrowEvalPython|InArrow|InPandas", plan
        )


def test_conflict_audit_shuffles_wide_table_once(spark, tiny_dir, settings, explain):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wide_side_plan = re.search(
        "(?s)LeftSemi(.*?)FileScan",
        explain(PLANS["duplicate_conflicts"](spark, tiny_dir)),
    )[1]
    assert wide_side_plan.count("Exchange") == 1 and "Aggregate" not in wide_side_plan


def test_reconciliation_pushes_down_date_filter_to_silver_scan(
    spark, tiny_dir, explain
):
    plan = explain(PLANS["layer_reconciliation"](spark, tiny_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp", plan)


def test_lookup_with_hot_key_triggers_skew_join(spark, settings, explain):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.max(F.col("id") + F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in explain(joined_df)


def test_hot_key_is_sliced_evenly_despite_narrow_time_range(spark):
    df = spark.range(90_000).selectExpr("id", "id % 3 = 0 AS is_hot")
    df = df.selectExpr(
        "if(is_hot, -1, id % 1000) AS key", "if(is_hot, id, id * 1e9) AS time"
    )
    slice_sizes_df = (
        plan_slices(df, ["key"], ["time"])
        .with_slice(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 8


def test_dimensions_prune_columns_and_aggregate_before_shuffle(
    spark, tiny_dir, explain
):
    plan = explain(star.get_latest_drivers(read_input(spark, tiny_dir, "ev_readings")))
    assert (
        "ReadSchema: struct<driver_id:string,driver_name:string,timestamp:timestamp>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_filtering_cleaned_events_parses_each_body_once(spark, tiny_dir, explain):
    cleaned_df = events.clean_messages(read_input(spark, tiny_dir, "ev_messages"))
    plan = explain(
        cleaned_df.where("is_charging AND soc > 10 AND timestamp IS NOT NULL")
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan
