"""Test streaming jobs across restarts, replays and late data. The malformed message bodies are synthetic."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetfolio.forms.requests import rejection_table
from fleetfolio.forms.stores import BY_CODE, BY_ID
from fleetfolio.plans.statements import render_sql
from fleetfolio.sources import tables
from fleetfolio.sources.inputs import SCHEMAS, read_input
from fleetfolio.sources.topics import folder_topic, publish
from fleetfolio.streaming import live_tables
from fleetfolio.streaming.ingest import start_bronze, start_silver
from fleetfolio.streaming.store_updates import start_store_updates
from fleetfolio.telemetry.layers import (
    ALLOWED_LATENESS,
    backfill_bronze,
    bronze_table,
    rebuild_silver,
    silver_table,
)
from tests import form_model
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    build_message_body,
    read_input_records,
    create_messages_df,
    query_duckdb,
    create_readings_df,
    create_table_df,
)


class LakehouseFixture:
    """Test harness with a file-backed topic and bronze and silver tables under one directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = folder_topic(f"{folder}/topic")
        self.bronze = f"{folder}/bronze"
        self.silver = f"{folder}/silver"

    def send(self, *bodies):
        publish(create_messages_df(self.spark, *bodies), self.topic)

    def land(self, **options):
        start_bronze(
            self.spark, self.topic, self.bronze, f"{self.folder}/landed", **options
        ).awaitTermination()

    def clean(self, **options):
        query = start_silver(
            self.spark, self.bronze, self.silver, f"{self.folder}/cleaned", **options
        )
        query.awaitTermination()
        return query

    def run(self, *bodies, **options):
        self.send(*bodies)
        self.land()
        return self.clean(**options)


@pytest.fixture
def lake(spark, tmp_path):
    return LakehouseFixture(spark, tmp_path)


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a helper that runs a stream and fails it after its nth write, before the batch is checkpointed."""

    def run_with_crash(run_stream, fail_on_write=1):
        write_counter = count(1)
        original_publish = tables.publish_folder

        def publish_then_fail(*args, **kwargs):
            published = original_publish(*args, **kwargs)
            if next(write_counter) == fail_on_write:
                raise OSError("power cut")
            return published

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(tables, "publish_folder", publish_then_fail)
            run_stream()

    return run_with_crash


def test_bronze_ingests_exactly_once_after_crash(spark, lake, crash_after_write):
    lake.send("a", "a", "", None, b"\xffx")
    crash_after_write(lake.land)
    lake.send('{"cut')
    lake.land()
    lake.land()
    assert_rows_equal(
        bronze_table(spark, lake.bronze).read(),
        zip(["a", "a", "", None, "�x", '{"cut']),
    )


def test_from_latest_skips_backlog_but_resumes_from_checkpoint(spark, lake):
    lake.send("history")
    lake.land(from_latest=True)
    assert_rows_equal(bronze_table(spark, lake.bronze).read(), [])
    lake.send("missed")
    lake.land(from_latest=True)
    assert_rows_equal(bronze_table(spark, lake.bronze).read(), [("missed",)])


def test_backfill_is_idempotent_for_batch_and_stream_readers(spark, lake):
    lake.run(build_message_body(vehicle_id="before"))
    backfill_df = create_table_df(
        spark, "ev_backfill", (build_message_body(vehicle_id="recovered"),)
    )
    assert [backfill_bronze(backfill_df, lake.bronze, "march") for _ in range(2)] == [
        True,
        False,
    ]
    lake.run(build_message_body(vehicle_id="after"))
    assert bronze_table(spark, lake.bronze).read().count() == 3
    assert_rows_equal(
        silver_table(spark, lake.silver).read().select("vehicle_id"),
        zip(["before", "recovered", "after"]),
    )


def test_deduplication_preserves_state_and_watermark_across_restarts(
    spark, lake, crash_after_write
):
    def build_event(vehicle_id, event_time, soc=1):
        return build_message_body(vehicle_id=vehicle_id, timestamp=event_time, soc=soc)

    options = {"deduplicate_within": ALLOWED_LATENESS}
    unix_epoch = datetime(1970, 1, 1, tzinfo=UTC)
    just_after_watermark = timestamp_at(20) + timedelta(microseconds=1)
    lake.send(
        build_event("a", timestamp_at(0)),
        build_event("a", timestamp_at(0)),
        build_event("b", timestamp_at(30)),
        build_event("r", unix_epoch),
        build_event("n", None),
    )
    lake.land()
    crash_after_write(lambda: lake.clean(**options))
    other_timezone_duplicate = build_event("b", "2025-03-03T10:30:00+02:00", soc=2)
    lake.run(
        build_event("late", timestamp_at(5)),
        build_event("edge", timestamp_at(20)),
        build_event("ok", just_after_watermark),
        other_timezone_duplicate,
        **options,
    )
    lake.run(
        build_event("n", None, soc=2),
        build_event("c", timestamp_at(600)),
        "broken",
        **options,
    )
    query = lake.run(build_event("a", timestamp_at(0), soc=2), "broken too", **options)
    expected_keys = [
        ("a", timestamp_at(0)),
        ("b", timestamp_at(30)),
        ("r", unix_epoch),
        ("n", None),
        ("ok", just_after_watermark),
        ("c", timestamp_at(600)),
    ]
    silver_df = (
        silver_table(spark, lake.silver).read().select("vehicle_id", "timestamp", "soc")
    )
    assert_rows_equal(
        silver_df, [*((*key, 1) for key in expected_keys), (None, None, 50)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_schema_evolution_adds_column_on_restart_without_rewriting_files(spark, lake):
    extra_fields = {"cell_temp_c": "DOUBLE"}
    lake.run(build_message_body(soc=1, cell_temp_c=20))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(lake.silver).rglob("*.parquet")
    }
    lake.run(
        build_message_body(soc=2, cell_temp_c=21),
        build_message_body(soc=3, cell_temp_c="22"),
        extra_fields=extra_fields,
    )
    lake.run(build_message_body(soc=4, cell_temp_c=23))
    silver = silver_table(spark, lake.silver)
    assert_rows_equal(
        silver.read().select("soc", "cell_temp_c"),
        [(1, None), (2, 21.0), (3, None), (4, 23.0)],
    )
    assert silver.read_stream().dtypes[-1] == ("cell_temp_c", "double")
    with pytest.raises(ValueError, match="already has cell_temp_c as double"):
        lake.clean(extra_fields={"cell_temp_c": "STRING"})
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_silver_stream_resumes_after_rebuild(spark, lake):
    lake.run(build_message_body(soc=1), build_message_body(soc=2))
    rebuild_silver(
        create_messages_df(spark, build_message_body(soc=1), build_message_body(soc=2)),
        create_table_df(spark, "ev_backfill"),
        lake.silver,
    )
    lake.run(build_message_body(soc=3, timestamp=timestamp_at(1)))
    assert_rows_equal(
        silver_table(spark, lake.silver).read().select("soc"), [(1,), (3,)]
    )


def test_rebuild_backfills_new_columns_and_rejects_streams_that_would_double_count(
    spark, lake
):
    def run_vehicle_state_stream(table_name):
        table = live_tables.vehicle_state_table(spark, f"{lake.folder}/{table_name}")
        readings_df = silver_table(spark, lake.silver).read_stream()
        live_tables.start_vehicle_state(
            readings_df, table, f"{lake.folder}/{table_name}-checkpoint"
        ).awaitTermination()
        return table.read().select("readings")

    bodies = [
        build_message_body(cell_temp_c=20.5),
        build_message_body(timestamp=timestamp_at(1), cell_temp_c=21.5),
    ]
    lake.run(*bodies)
    lake.clean(extra_fields={"cell_temp_c": "DOUBLE"})
    run_vehicle_state_stream("old")
    rebuild_silver(
        create_messages_df(spark, *bodies),
        create_table_df(spark, "ev_backfill"),
        lake.silver,
    )
    assert_rows_equal(
        silver_table(spark, lake.silver).read().select("cell_temp_c"),
        [(20.5,), (21.5,)],
    )
    with pytest.raises(ValueError, match="rebuilt"):
        run_vehicle_state_stream("old")
    assert_rows_equal(run_vehicle_state_stream("new"), [(2,)])


def test_watermark_is_independent_of_session_config(spark, lake, settings):
    settings({"spark.sql.streaming.statefulOperator.allowMultiple": "true"})
    for minute in (30, 5):
        lake.run(
            build_message_body(timestamp=timestamp_at(minute)),
            deduplicate_within=ALLOWED_LATENESS,
        )
    assert_rows_equal(
        silver_table(spark, lake.silver).read().select("timestamp"),
        [(timestamp_at(30),)],
    )


def test_from_latest_skips_messages_that_expired_before_ingestion(
    spark, lake, crash_after_write
):
    lake.land(from_latest=True)
    lake.send("expired")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "publish_folder", lambda *_, **__: False)
        crash_after_write(lambda: lake.land(from_latest=True))
    for file in Path(lake.topic.options["path"]).glob("*.parquet"):
        file.unlink()
    lake.send("fresh")
    lake.land(from_latest=True)
    assert_rows_equal(bronze_table(spark, lake.bronze).read(), [("fresh",)])


def test_station_load_is_stateless_and_skips_unaffected_date_partitions(
    spark, tmp_path
):
    table = live_tables.station_load_table(spark, f"{tmp_path}/load")

    def ingest_readings(*minutes):
        readings_df = create_readings_df(
            spark,
            *(
                {"timestamp": timestamp_at(minute), "is_charging": True}
                for minute in minutes
            ),
        )
        readings_df.write.parquet(f"{tmp_path}/input", "append")
        stream_df = spark.readStream.schema(readings_df.schema).parquet(
            f"{tmp_path}/input"
        )
        query = live_tables.start_station_load(
            stream_df, replace(table, max_change_sets=1), f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []

    ingest_readings(0, 24 * 60)
    # Temporarily corrupt the second day's file so that any batch reading it would fail.
    (second_day_file,) = Path(table.location).glob("*/part=2025-03-04/*.parquet")
    original_bytes = second_day_file.read_bytes()
    second_day_file.write_bytes(bytes(len(original_bytes)))
    ingest_readings(1)
    second_day_file.write_bytes(original_bytes)
    assert [path.name for path in Path(table.location).glob("*-folded/part=*")] == [
        "part=2025-03-03"
    ]
    assert_rows_equal(
        table.read().select("window_start", "readings"),
        [(timestamp_at(0), 2), (timestamp_at(24 * 60), 1)],
    )


@pytest.fixture
def in_disorder(spark, rough_dir, tmp_path, crash_after_write):
    """Return a helper that streams a table in three out-of-order batches, stopping after each and crashing in the last two."""

    def stream_out_of_order(table_name, start_query, writes_per_batch=1):
        rows = [
            tuple(row.values()) for row in read_input_records(rough_dir, table_name)
        ]
        random.Random(0).shuffle(rows)

        def run_stream():
            stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                f"{tmp_path}/input"
            )
            start_query(
                stream_df, checkpoint=f"{tmp_path}/checkpoint"
            ).awaitTermination()

        for batch_index in range(3):
            create_table_df(spark, table_name, *rows[batch_index::3]).coalesce(
                2
            ).write.parquet(f"{tmp_path}/input", "append")
            if batch_index:
                crash_after_write(run_stream, min(batch_index + 1, writes_per_batch))
            run_stream()

    return stream_out_of_order


@pytest.mark.parametrize(
    ("result", "open_table", "start"),
    [
        (
            "stream_station_load",
            live_tables.station_load_table,
            live_tables.start_station_load,
        ),
        (
            "stream_vehicle_state",
            live_tables.vehicle_state_table,
            live_tables.start_vehicle_state,
        ),
        (
            "stream_charging_visits",
            live_tables.visit_table,
            live_tables.start_charging_visits,
        ),
    ],
)
def test_live_tables_tolerate_out_of_order_data_and_crashes(
    spark, rough_dir, tmp_path, in_disorder, result, open_table, start
):
    table = open_table(spark, f"{tmp_path}/table")
    in_disorder("ev_readings", partial(start, table=table))
    assert_rows_equal(table.read(), query_duckdb(rough_dir, render_sql(result))[1])


def test_enrichment_tolerates_out_of_order_data_and_crashes(
    spark, rough_dir, tmp_path, in_disorder
):
    table = live_tables.enriched_table(spark, f"{tmp_path}/table")
    history_df, vehicles_df = (
        read_input(spark, rough_dir, name)
        for name in ("driver_history", "served_vehicles")
    )
    in_disorder(
        "ev_messages",
        partial(
            live_tables.start_enrichment,
            history=history_df,
            vehicles=vehicles_df,
            table=table,
        ),
    )
    assert_rows_equal(
        table.read(), query_duckdb(rough_dir, render_sql("stream_fact_enrich"))[1]
    )


@pytest.mark.parametrize("store", [BY_ID, BY_CODE], ids=lambda store: store.name)
def test_out_of_order_requests_are_applied_in_sequence_order(
    spark, rough_dir, tmp_path, in_disorder, store
):
    table = store.table(spark, f"{tmp_path}/store")
    rejections_path = f"{tmp_path}/rejections"
    table.replace(read_input(spark, rough_dir, f"forms_by_{store.name}"))
    start_query = partial(
        start_store_updates,
        store=store,
        location=table.location,
        rejections=rejections_path,
    )
    in_disorder("form_requests", start_query, writes_per_batch=3)
    assert_rows_equal(
        table.read(),
        form_model.replay_store_requests(
            rough_dir, store.name, "put", "update", "delete"
        ),
    )
    write_requests = [
        row
        for row in form_model.read_store_requests(rough_dir, store.name)
        if row["op"] != "get"
    ]
    outcomes = [
        (row["seq"], form_model.validate_write_request(row)[1])
        for row in write_requests
    ]
    rejections_df = (
        rejection_table(spark, rejections_path).read().select("seq", "rejection")
    )
    assert_rows_equal(
        rejections_df, [outcome for outcome in outcomes if outcome[1] != "accepted"]
    )


def test_late_reading_merges_adjacent_visits(spark, tmp_path):
    table = live_tables.visit_table(spark, f"{tmp_path}/visits")
    for minutes, expected in [
        ((0, 20, 5000), [(0, 0), (20, 20), (5000, 5000)]),
        ((10, 30.5), [(0, 20), (30.5, 30.5), (5000, 5000)]),
        ((-10, 15), [(-10, 20), (30.5, 30.5), (5000, 5000)]),
    ]:
        readings_df = create_readings_df(
            spark,
            *(
                {"timestamp": timestamp_at(minute), "is_charging": True}
                for minute in minutes
            ),
        )
        readings_df.write.parquet(f"{tmp_path}/input", "append")
        stream_df = spark.readStream.schema(readings_df.schema).parquet(
            f"{tmp_path}/input"
        )
        live_tables.start_charging_visits(
            stream_df, table, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        assert_rows_equal(
            table.read().select("started_at", "ended_at"),
            [(timestamp_at(start), timestamp_at(end)) for start, end in expected],
        )
