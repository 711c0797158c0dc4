"""Tests for cleaning, gold jobs and serving on hand-built rows. The malformed message bodies are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetfolio.operators import repeats
from fleetfolio.plans import audits, ingest
from fleetfolio.plans.analytics import TRAINING_CUTOFF
from fleetfolio.sources.inputs import read_input
from fleetfolio.sources.scratch import stage
from fleetfolio.sources.tables import get_latest_snapshot
from fleetfolio.sources.topics import folder_topic, publish
from fleetfolio.telemetry import (
    estimates,
    events,
    gold,
    journeys,
    layers,
    models,
    pipeline,
    quality,
    serving,
    star,
)
from tests.support import (
    DEFAULT_READING,
    assert_rows_equal,
    timestamp_at,
    build_message_body,
    create_bulk_readings_df,
    create_messages_df,
    create_readings_df,
    collect_dicts,
    count_shuffled_rows,
    create_table_df,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60
UNKNOWN_STATION_FIELDS = {
    "station_id": "UNKNOWN_STATION",
    "station_name": "Unknown Station",
    "station_power_kw": 0,
    "station_lat": 0.0,
    "station_lon": 0.0,
}


def test_cleaning_rules(spark):
    cases = [
        ({"diag": {"soc": 1}}, {}),
        (
            {"soc": 150, "odo_km": -1, "speed_kmh": -3.5},
            {"soc": 100, "odo_km": 0.0, "speed_kmh": 0.0},
        ),
        (
            {"soc": -5, "power_kw": -2.0, "make": " "},
            {"soc": -5, "power_kw": -2.0, "make": " "},
        ),
        (
            {"soc": 63.5, "year": "2021", "battery_kwh": 2**31},
            {"soc": 50, "year": 2020, "battery_kwh": 50},
        ),
        (
            {"power_kw": "NaN", "is_charging": "true"},
            {"power_kw": 0.0, "is_charging": False},
        ),
        ({"station_id": None}, UNKNOWN_STATION_FIELDS),
        ({"station_id": "UNKNOWN_STATION"}, UNKNOWN_STATION_FIELDS),
        (
            {"station_name": "", "station_lat": None},
            {"station_name": "Unknown Station", "station_lat": 0.0},
        ),
        (
            {"vin": "", "driver_name": None},
            {"vin": "VIN_UNKNOWN_v1", "driver_name": "Unknown Driver d1"},
        ),
        ({"vin": "", "vehicle_id": None}, {"vin": None, "vehicle_id": None}),
        ({"vehicle_id": 7, "model": [True]}, {"vehicle_id": "7", "model": "[true]"}),
        (
            {"timestamp": "no fix", "make": ""},
            {"timestamp": None, "make": "Unknown Make"},
        ),
    ]
    cleaned_df = events.clean_messages(
        create_messages_df(
            spark, *(build_message_body(**overrides) for overrides, _ in cases)
        )
    )
    assert collect_dicts(cleaned_df) == [
        DEFAULT_READING | expected for _, expected in cases
    ]


def test_malformed_body_is_cleaned_as_empty_object(spark):
    bodies = [
        "{}",
        None,
        "",
        "[]",
        f"[{build_message_body()}]",
        build_message_body()[:-1],
        build_message_body() + "}",
        build_message_body() + build_message_body(),
    ]
    empty_row, *malformed_rows = collect_dicts(
        events.clean_messages(create_messages_df(spark, *bodies))
    )
    assert malformed_rows == [empty_row] * 7
    null_columns = {name for name, value in empty_row.items() if value is None}
    assert null_columns == {
        "vehicle_id",
        "vin",
        "driver_id",
        "driver_name",
        "timestamp",
    }


def test_cleaning_is_idempotent_across_message_round_trip(spark, tiny_dir):
    cleaned_df = events.clean_messages(read_input(spark, tiny_dir, "ev_messages"))
    assert_rows_equal(
        events.clean_messages(events.to_messages(cleaned_df)),
        collect_tuples(cleaned_df),
    )


def test_deduplicated_rows_are_subset_of_cleaned_rows(spark, tiny_dir):
    assert set(collect_tuples(ingest.silver_dedup(spark, tiny_dir))) <= set(
        collect_tuples(ingest.silver_clean(spark, tiny_dir))
    )


def test_invalid_messages_are_quarantined_unmodified(spark, tmp_path):
    expected_verdicts = {
        build_message_body().encode(): "ok",
        b'{"make":"\xff"}': "corrupt",
        build_message_body(soc="n/a", timestamp=None).encode(): "mistyped",
        build_message_body(timestamp=12, vehicle_id=None).encode(): "no_time",
        build_message_body(vehicle_id="").encode(): "no_vehicle",
    }
    validated_df = quality.quarantine_messages(
        create_messages_df(spark, *expected_verdicts), str(tmp_path)
    )
    assert_rows_equal(
        validated_df.select("arrival_seq", "verdict"),
        enumerate(expected_verdicts.values(), 1),
    )
    quarantined_df = spark.read.parquet(get_latest_snapshot(spark, str(tmp_path)))
    assert_rows_equal(
        quarantined_df.select("value", "verdict"), list(expected_verdicts.items())[1:]
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    duplicate_key_body = '{"soc":1,"\\u0073oc":"1","x":{"soc":1,"soc":2}}'
    messages_df = create_messages_df(
        spark, duplicate_key_body, '{"soc":null}', '{"soc":1} x', "[]"
    )
    drift_df = quality.detect_schema_drift(messages_df).select(
        "field", "json_type", "declared", "messages"
    )
    assert_rows_equal(
        drift_df,
        [
            ("soc", "string", True, 1),
            ("soc", "null", True, 1),
            ("x", "object", False, 1),
        ],
    )


def test_deduplication_prefers_first_arrival_then_lexicographically_smallest_backfill(
    spark,
):
    bodies = [
        build_message_body(soc=1),
        build_message_body(vehicle_id="v2", soc=9),
        build_message_body(vehicle_id="v2", soc=10),
    ]
    backfill_df = create_table_df(spark, "ev_backfill", *zip(bodies))
    deduplicated_df = layers.deduplicate_by_first_arrival(
        create_messages_df(spark, build_message_body(soc=5), build_message_body(soc=4)),
        backfill_df,
    )
    assert_rows_equal(
        deduplicated_df.select("vehicle_id", "soc", "arrival_seq"),
        [("v1", 5, 1), ("v2", 10, None)],
    )


def create_readings_with_driver_names(spark, driver_names):
    return create_readings_df(
        spark,
        *(
            {"driver_id": driver_id, "driver_name": name}
            for driver_id, name in driver_names.items()
        ),
    )


def test_driver_loads_keep_scd2_history_and_skip_unchanged_rows(spark, tmp_path):
    batches = [
        {"a": "A", "gone": "G", None: None},
        {"a": "a", None: "NA"},
        {},
        {"a": "A", "new": "N"},
        {"a": "A"},
    ]
    for batch_index, driver_names in enumerate(batches):
        history_df = gold.load_drivers(
            create_readings_with_driver_names(spark, driver_names),
            str(tmp_path),
            timestamp_at(batch_index),
        )
    assert_rows_equal(
        history_df.drop("surrogate_key"),
        [
            ("a", "A", timestamp_at(0), timestamp_at(1), False),
            ("a", "a", timestamp_at(1), timestamp_at(3), False),
            ("a", "A", timestamp_at(3), None, True),
            ("gone", "G", timestamp_at(0), None, True),
            ("new", "N", timestamp_at(3), None, True),
            (None, None, timestamp_at(0), None, True),
        ],
    )
    assert all(
        is_valid
        for (is_valid,) in collect_tuples(
            star.DRIVER_DIMENSION.audit(history_df), "is_sound"
        )
    )
    start_times = [
        effective_from
        for _, effective_from in sorted(
            collect_tuples(history_df, "surrogate_key", "effective_from")
        )
    ]
    assert start_times == sorted(start_times)


def test_duplicate_surrogate_key_does_not_expire_another_drivers_version(
    spark, tmp_path
):
    existing_rows = [
        (7, "a", "A", timestamp_at(0), None, True),
        (7, "b", "B", timestamp_at(0), None, True),
        (3, "b", "B2", timestamp_at(0), None, True),
    ]
    existing_df = create_table_df(spark, "driver_history", *existing_rows)
    history_df = gold.load_drivers(
        create_readings_with_driver_names(spark, {"a": "A2", "b": "B"}),
        str(tmp_path),
        timestamp_at(1),
        existing_df,
    )
    assert_rows_equal(
        history_df.filter("surrogate_key <= 7"),
        [
            (*existing_rows[0][:4], timestamp_at(1), False),
            existing_rows[1],
            (*existing_rows[2][:4], timestamp_at(1), False),
        ],
    )
    assert_rows_equal(
        history_df.filter("surrogate_key > 7").select("driver_id", "driver_name"),
        [("a", "A2")],
    )


def test_vehicle_upsert_merges_into_existing_table(spark, tmp_path):
    gold.upsert_vehicles(
        create_readings_df(spark, {}, {"vehicle_id": "sold"}), str(tmp_path)
    )
    updates_df = create_readings_df(
        spark, {"vin": None, "odo_km": 2000.0}, {"vehicle_id": ""}, {"vehicle_id": None}
    )
    report_df = gold.upsert_vehicles(updates_df, str(tmp_path))
    expected = [
        ("v1", "updated", "vin,odo_km"),
        ("sold", "kept", ""),
        ("", "inserted", ""),
    ]
    assert_rows_equal(report_df.select("vehicle_id", "action", "changed"), expected)
    assert_rows_equal(
        gold.vehicle_table(spark, str(tmp_path)).read(),
        collect_tuples(report_df.drop("action", "changed")),
    )


def test_star_schema_rebuild_preserves_row_counts_and_key_integrity(
    spark, rough_dir, tmp_path
):
    readings_df = read_input(spark, rough_dir, "ev_readings")
    row_counts = collect_tuples(
        gold.build_star(readings_df, str(tmp_path), timestamp_at(0)).row_counts()
    )
    gold.build_star(readings_df, str(tmp_path), timestamp_at(1))
    tables = gold.read_star_schema(spark, str(tmp_path))
    assert_rows_equal(tables.row_counts(), row_counts)
    assert (
        collect_tuples(
            serving.check_referential_integrity(tables), "orphans", "ambiguous"
        )
        == [(0, 0)] * 4
    )
    assert (
        tables.fact_trip.select("fact_id").dropna().distinct().count()
        == dict(row_counts)["fact_trip"]
    )


def test_fact_deduplication_shuffles_only_duplicate_readings(spark):
    readings_df = create_bulk_readings_df(spark, 5000, {"soc": 99}, {"soc": 1})
    facts_df = star.build_fact_rows(
        readings_df, stage(create_table_df(spark, "driver_history")), timestamp_at(0)
    )
    assert count_shuffled_rows(facts_df, "vehicle_id") == 1
    assert_rows_equal(facts_df.groupBy("soc").count(), [(60, 4999), (99, 1)])


def test_facts_are_exact_with_unique_ids_when_duplicate_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_WORDS", 16)
    hash_collisions = [
        {"station_id": None, "driver_id": "x"},
        {"station_id": "x", "driver_id": None},
    ]
    readings_df = create_bulk_readings_df(spark, 2000, *hash_collisions).union(
        create_bulk_readings_df(spark, 500).withColumn("soc", F.lit(99))
    )
    facts_df = gold.derive_star_schema(
        readings_df, create_table_df(spark, "driver_history"), timestamp_at(0)
    ).fact_trip
    assert_rows_equal(facts_df.groupBy("soc").count(), [(60, 1502), (99, 500)])
    assert len(set(collect_tuples(facts_df, "fact_id"))) == 2002


def test_driver_activity_aggregates_facts_before_join(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extra_readings = [
        {"vehicle_id": "v2", "timestamp": None},
        {"station_id": None},
        {"driver_id": "d2", "timestamp": None},
    ]
    readings_df = create_bulk_readings_df(
        spark, 3 * MINUTES_PER_DAY, *extra_readings, {"driver_id": None}
    )
    pipeline.refresh_serving(
        readings_df,
        f"{tmp_path}/gold",
        f"{tmp_path}/served",
        "activity",
        timestamp_at(0),
    )
    activity_df = serving.query_driver_activity(spark, "activity")
    assert count_shuffled_rows(activity_df, "driver_sk") < 100
    assert_rows_equal(
        activity_df.select("driver_id", "facts", "vehicles", "stations", "last_date"),
        [
            ("d1", 3 * MINUTES_PER_DAY + 2, 2, 1, date(2025, 3, 6)),
            ("d2", 1, 1, 1, None),
            (None, 0, 0, 0, None),
        ],
    )


def test_orphaned_and_ambiguous_references_are_counted_for_every_foreign_key(spark):
    keys_df = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (3,), (3,), (None,)], "key BIGINT"
    )
    facts_df = keys_df.select(
        [F.col("key").alias(column) for column, _, _ in serving.FOREIGN_KEYS]
    )
    dimensions = {
        table: keys_df.filter("key < 3").toDF(key)
        for _, table, key in serving.FOREIGN_KEYS
    }
    report_df = serving.check_referential_integrity(
        gold.StarSchema(**dimensions, fact_trip=facts_df)
    )
    assert (
        collect_tuples(report_df, "facts", "null_keys", "orphans", "ambiguous")
        == [(7, 1, 3, 2)] * 4
    )


def test_key_integrity_audit_matches_orphan_row_count(spark, sample_dir):
    orphan_counts = dict(
        collect_tuples(
            audits.star_key_integrity(spark, sample_dir), "fact_column", "orphans"
        )
    )
    assert (
        orphan_counts["vehicle_id"]
        == audits.fact_vehicle_orphans(spark, sample_dir).count()
        > 0
    )


def test_merging_facts_only_adds_files_for_new_facts(spark, tmp_path):
    facts_path = str(tmp_path / "facts")
    gold.create_incremental_facts(
        create_readings_df(
            spark, {}, {"timestamp": timestamp_at(MINUTES_PER_DAY)}, {"timestamp": None}
        ),
        facts_path,
        timestamp_at(0),
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    existing_ids = collect_tuples(
        spark.read.parquet(facts_path), "fact_id", "timestamp"
    )
    new_reading = {"timestamp": timestamp_at(MINUTES_PER_DAY + 1), "soc": 1}
    incoming_df = create_readings_df(
        spark, {"soc": 99}, {"timestamp": None, "soc": 99}, new_reading, new_reading
    )
    for load_time in (timestamp_at(1), timestamp_at(2)):
        merged_df = gold.merge_facts(incoming_df, facts_path, load_time)
        assert_rows_equal(
            merged_df.select("soc", "event_ingestion_time"),
            [*[(60, timestamp_at(0))] * 3, (1, timestamp_at(1))],
        )
        assert_rows_equal(
            merged_df.filter("soc = 60").select("fact_id", "timestamp"), existing_ids
        )
        assert merged_df.select("fact_id").distinct().count() == 4
    assert [
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) ^ existing_files
    ] == ["event_date=2025-03-04"]


def test_second_export_overwrites_data_without_recreating_external_tables(
    spark, tmp_path
):
    event_time = timestamp_at(0) + timedelta(microseconds=1)
    serving_root = tmp_path / "it's served"
    readings_df = create_readings_df(
        spark, {"timestamp": event_time, "is_charging": True}
    )
    tables = gold.build_star(readings_df, f"{tmp_path}/gold", timestamp_at(0))
    initial_df = create_readings_df(
        spark,
        *({name: "other", "timestamp": timestamp_at(1)} for name in star.GRAIN[1:]),
        {},
    )
    serving.serve_star(
        gold.build_star(initial_df, f"{tmp_path}/earlier", timestamp_at(0)),
        str(serving_root),
        "served",
    )
    assert spark.table("served.fact_charging").count() == 4
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(serving, "declare_table")
        serving.serve_star(tables, str(serving_root), "served")
    serving.register_external_tables(
        spark, str(serving_root), "served", ["dim_driver", "dim_time"]
    )
    for name in (
        "dim_vehicle",
        "dim_station",
        "dim_driver",
        "dim_time",
        "fact_charging",
    ):
        table_df = spark.table(f"served.{name}")
        parquet_df = spark.read.parquet(f"{serving_root}/{name}")
        assert (
            table_df.dtypes == parquet_df.dtypes
            and "boolean" not in dict(parquet_df.dtypes).values()
        )
        assert sorted(table_df.inputFiles()) == sorted(parquet_df.inputFiles())
        assert (
            collect_tuples(table_df) == collect_tuples(parquet_df)
            and table_df.count() == 1
        )
    assert collect_tuples(
        spark.table("served.fact_charging"), "timestamp", "is_charging"
    ) == [(event_time, 1)]
    dim_time_file = pq.ParquetFile(next((serving_root / "dim_time").rglob("*.parquet")))
    assert dim_time_file.metadata.row_group(0).column(0).compression == "UNCOMPRESSED"
    assert dim_time_file.schema_arrow.field("timestamp").type.unit == "us"


def test_pipeline_can_be_rerun_after_failure_in_any_layer(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise OSError("stopped")

    def run_pipeline():
        backfills = {
            "march": create_table_df(
                spark,
                "ev_backfill",
                (build_message_body(),),
                (build_message_body(timestamp=timestamp_at(2)),),
            )
        }
        return pipeline.run_pipeline(
            spark, topic, f"{tmp_path}/lake", "rerun", timestamp_at(0), backfills
        )

    topic = folder_topic(f"{tmp_path}/topic")
    publish(
        create_messages_df(
            spark,
            build_message_body(),
            build_message_body(timestamp=timestamp_at(1), is_charging=True),
            "ping",
        ),
        topic,
    )
    for step_name in (
        "start_bronze",
        "start_silver",
        "build_star",
        "serve_star",
        "station_activity",
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(pipeline, step_name, simulate_failure)
            run_pipeline()
    assert_rows_equal(
        run_pipeline(),
        [
            ("s1", "Station", 3, 1, 1.5),
            ("UNKNOWN_STATION", "Unknown Station", 1, 0, 0.0),
        ],
    )
    assert layers.silver_table(spark, f"{tmp_path}/lake/silver").read().count() == 5


def test_charging_session_boundaries(spark):
    def build_charging_reading(minute, **overrides):
        return {
            "timestamp": timestamp_at(minute),
            "is_charging": True,
            "power_kw": 60.0,
            **overrides,
        }

    readings_df = create_readings_df(
        spark,
        build_charging_reading(0),
        build_charging_reading(5, station_id="UNKNOWN_STATION", is_charging=False),
        build_charging_reading(10, power_kw=120.0),
        build_charging_reading(20.5),
        build_charging_reading(21, is_charging=False),
        build_charging_reading(22),
        build_charging_reading(23, station_id="s2"),
        build_charging_reading(10, vehicle_id="v2"),
    )
    sessions_df = journeys.build_charging_sessions(readings_df)
    single_reading_sessions = [
        (timestamp_at(minute), 1, 0.0) for minute in (20.5, 22, 23, 10)
    ]
    assert_rows_equal(
        sessions_df.select("started_at", "readings", "energy_kwh"),
        [(timestamp_at(0), 2, 15.0), *single_reading_sessions],
    )
    assert_rows_equal(
        journeys.compute_peak_concurrency(sessions_df),
        [("s1", 4, 2, timestamp_at(10)), ("s2", 1, 1, timestamp_at(23))],
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    readings_df = spark.range(0, 400_000, 1, 8).selectExpr(
        """CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2500 = 1 THEN 'quiet' WHEN id % 3 = 0 THEN 'hot'
            ELSE string(id) END AS vehicle_id""",
        "string(NULL) AS driver_id",
        "'s1' AS station_id",
        "timestamp_seconds(0) AS timestamp",
    )
    heavy_hitters = dict(
        collect_tuples(
            estimates.find_heavy_hitter_vehicles(readings_df), "vehicle_id", "readings"
        )
    )
    assert heavy_hitters == pytest.approx(
        {"": 400, "hot": readings_df.filter("vehicle_id = 'hot'").count()}, abs=200
    )
    expected_vehicle_count = pytest.approx(
        readings_df.select("vehicle_id").distinct().count(), rel=0.05
    )
    assert (
        collect_tuples(
            estimates.estimate_station_reach(readings_df), "vehicles", "drivers"
        )
        == [(expected_vehicle_count, 0)] * 2
    )


def test_readings_after_training_cutoff_do_not_leak_into_models(spark, tiny_dir):
    def compute_scores(df):
        return models.predict_charging(df, TRAINING_CUTOFF).drop("is_charging")

    def compute_forecast(df):
        return models.forecast_demand(df, TRAINING_CUTOFF.date()).drop("actual")

    readings_df = read_input(spark, tiny_dir, "ev_readings")
    is_holdout = F.col("timestamp") >= TRAINING_CUTOFF
    flipped_labels_df = readings_df.withColumn(
        "is_charging", F.col("is_charging") != is_holdout
    ).repartition(3)
    assert_rows_equal(
        compute_scores(flipped_labels_df), collect_tuples(compute_scores(readings_df))
    )
    assert_rows_equal(
        compute_forecast(flipped_labels_df),
        collect_tuples(compute_forecast(readings_df)),
    )


def test_forecast_uses_full_history_with_decaying_weights(spark):
    weeks_ago = {"recent": 1, "ten weeks": 10, "long ago": 200}
    charging_readings = (
        {
            "station_id": station_id,
            "timestamp": timestamp_at(-7 * MINUTES_PER_DAY * weeks),
        }
        for station_id, weeks in weeks_ago.items()
    )
    forecast_df = models.forecast_demand(
        create_readings_df(spark, *charging_readings).withColumn(
            "is_charging", F.lit(True)
        ),
        timestamp_at(0).date(),
    )
    monday_forecasts = dict(
        collect_tuples(
            forecast_df.filter(F.col("event_date") == date(2025, 3, 3)),
            "station_id",
            "forecast",
        )
    )
    assert monday_forecasts["recent"] > monday_forecasts["ten weeks"] > 0.1
    idle_station_rows = collect_tuples(
        forecast_df.filter("station_id = 'long ago'"),
        "actual",
        "week_before",
        "forecast",
    )
    assert idle_station_rows == [(0, 0, pytest.approx(0, abs=1e-6))] * 7
