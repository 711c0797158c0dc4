"""Test the CLI commands in the order they would be scheduled in production."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamReader

from fleetfolio.cli import main
from fleetfolio.forms.stores import BY_CODE, BY_ID
from fleetfolio.plans.forms import SEARCH_ATTACHMENT, SEARCH_URL
from fleetfolio.plans.statements import render_sql
from fleetfolio.streaming.live_tables import vehicle_state_table
from fleetfolio.telemetry.layers import silver_table
from fleetfolio.telemetry.serving import station_activity
from tests import form_model
from tests.support import assert_rows_equal, query_duckdb


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    return lambda command: main(
        [
            arg.replace("DATA", tiny_dir).replace("OUT", str(tmp_path))
            for arg in command.split()
        ]
    )


def test_telemetry_commands(spark, tiny_dir, tmp_path, run):
    topic_config = {
        "format": "parquet",
        "options": {"path": tiny_dir, "pathGlobFilter": "ev_messages.parquet"},
    }
    (tmp_path / "topic.json").write_text(json.dumps(topic_config))
    run("bronze --topic OUT/topic.json --bronze OUT/bronze --checkpoint OUT/landed")
    run(
        "backfill --recovered DATA/ev_backfill.parquet --bronze OUT/bronze --name march"
    )
    run(
        "silver --bronze OUT/bronze --silver OUT/silver --checkpoint OUT/cleaned --field cell_temp_c=double"
    )
    run("gold --silver OUT/silver --gold OUT/gold --load-time 2025-03-25")
    run(
        f"serve --gold OUT/gold --output {os.path.relpath(tmp_path)}/served --database stepwise"
    )
    run(
        "pipeline --topic OUT/topic.json --lake OUT/lake --database at_once --backfill march=DATA/ev_backfill.parquet"
    )
    for database in ("stepwise", "at_once"):
        assert_rows_equal(
            station_activity(spark, database),
            query_duckdb(tiny_dir, render_sql("telemetry_end_to_end"))[1],
        )

    run(
        "rebuild-silver --topic OUT/topic.json --recovered DATA/ev_backfill.parquet --silver OUT/silver"
    )
    run("publish --silver OUT/silver --topic OUT/replay")
    _, events = query_duckdb(tiny_dir, render_sql("silver_rebuild"))
    assert spark.read.parquet(f"{tmp_path}/replay").count() == len(events)

    run(
        "live --table vehicle-state --silver OUT/silver --output OUT/state --checkpoint OUT/followed"
    )
    valid_events_clause = f"FROM ({render_sql('silver_rebuild')}) WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL"
    _, expected_counts = query_duckdb(
        tiny_dir, f"SELECT vehicle_id, count(*) {valid_events_clause} GROUP BY 1"
    )
    assert_rows_equal(
        vehicle_state_table(spark, f"{tmp_path}/state")
        .read()
        .select("vehicle_id", "readings"),
        expected_counts,
    )


def test_bronze_subscribes_to_kafka_with_credentials_from_latest_offset(
    tmp_path, run, monkeypatch
):
    def raise_connection_error(reader):
        raise ConnectionError("no broker")

    # These are dummy credentials.
    broker_config = {
        "servers": "broker.example:9093",
        "name": "telemetry",
        "login": ["user", "made-up"],
    }
    options = {}
    (tmp_path / "broker.json").write_text(json.dumps(broker_config))
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", raise_connection_error)
    with pytest.raises(ConnectionError):
        run(
            "bronze --topic OUT/broker.json --bronze OUT/bronze --checkpoint OUT/landed --from-latest"
        )
    expected = {
        "subscribe": "telemetry",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        expected.items() <= options.items()
        and 'password="made-up"' in options["kafka.sasl.jaas.config"]
    )


def test_adopt_migrates_legacy_tables_idempotently(spark, tiny_dir, tmp_path, run):
    spark.read.parquet(f"{tiny_dir}/ev_readings.parquet").write.orc(f"{tmp_path}/orc")
    spark.read.parquet(f"{tiny_dir}/ev_backfill.parquet").write.json(f"{tmp_path}/json")
    source_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    source_args = (
        "--silver OUT/orc --silver-format orc --bronze OUT/json --bronze-format json"
    )
    for _ in range(2):
        run(f"adopt {source_args} --output OUT/silver --checkpoint OUT/adopted")
    _, expected = query_duckdb(tiny_dir, render_sql("silver_adopt_tables"))
    assert_rows_equal(silver_table(spark, f"{tmp_path}/silver").read(), expected)
    assert source_mtimes == {path: path.stat().st_mtime_ns for path in source_mtimes}


def test_form_commands(spark, tiny_dir, tmp_path, run, capsys):
    request_args = "--requests DATA/{form_requests.parquet}"
    for store in ("code", "id"):
        run(
            f"load-store --export DATA/forms_by_{store}.parquet --store OUT/{store} --keyed-by {store}"
        )
    run(f"get {request_args} --store OUT/id --keyed-by id --output OUT/answers")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/answers"), form_model.forms_get_by_id(tiny_dir)
    )

    run(
        f"search-store --store DATA/forms_by_id.parquet --keyed-by id --term {SEARCH_ATTACHMENT} --output OUT/found"
    )
    assert (
        f"matched {len(list(form_model.forms_store_search(tiny_dir)))}\n"
        in capsys.readouterr().out
    )
    filter_args = f"--types note report --parent 48260 --term {SEARCH_URL}"
    run(
        f"search-pages --pages DATA/form_search_pages.parquet {filter_args} --output OUT/linked --errors OUT/faults"
    )
    assert (
        f"matched {len(list(form_model.forms_api_search(tiny_dir)))}\n"
        in capsys.readouterr().out
    )

    source_args = (
        "--listings DATA/form_listings.parquet --details DATA/form_details.parquet"
    )
    run(f"sync {source_args} --store OUT/code --errors OUT/skipped")
    run(f"apply {request_args} --store OUT/code --keyed-by code --errors OUT/rejected")
    run(
        f"follow-requests {request_args} --store OUT/id --keyed-by id --errors OUT/rejected --checkpoint OUT/followed"
    )
    expected = form_model.replay(
        form_model.forms_sync(tiny_dir),
        form_model.read_store_requests(tiny_dir, "code"),
    )
    assert_rows_equal(BY_CODE.read(spark, f"{tmp_path}/code"), expected)
    assert_rows_equal(
        BY_ID.read(spark, f"{tmp_path}/id"), form_model.stream_forms_requests(tiny_dir)
    )


def test_store_import_and_export(spark, tmp_path, run):
    (tmp_path / "items.json").write_text('{"id":{"N":"7"},"age":{"N":"30"}}\n')
    run(
        "import-store --lines OUT/items.json --store OUT/store --keyed-by id --errors OUT/errors"
    )
    run("export-store --store OUT/store --keyed-by id --output OUT/plain")
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/plain/documents"), [('{"age":30,"id":7}',)]
    )


def test_lists_superseded_directories(tmp_path, run, capsys):
    for _ in range(2):
        run("load-store --export DATA/forms_by_id.parquet --store OUT --keyed-by id")
    run("superseded OUT")
    assert capsys.readouterr().out == f"{tmp_path}/0000000001-snapshot\n"


def test_plan_command_saves_output(spark, tiny_dir, tmp_path, run):
    run("plan gold_dim_station DATA --save OUT/stations")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stations"),
        query_duckdb(tiny_dir, render_sql("gold_dim_station"))[1],
    )


def test_search_store_raises_on_missing_path(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(
            "search-store --store OUT/nowhere --keyed-by id --term x --output OUT/found"
        )
