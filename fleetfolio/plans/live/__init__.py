"""Streaming plans that return a live table after processing all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.forms.stores import BY_ID
from fleetfolio.sources.inputs import read_input, stream_input
from fleetfolio.sources.scratch import new_scratch_path
from fleetfolio.streaming import live_tables
from fleetfolio.streaming.store_updates import start_store_updates


def _stream_readings_to_table(
    spark: SparkSession, data_dir: str, open_table: Callable, start: Callable
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "live")
    table = open_table(spark, f"{scratch_dir}/table")
    start(
        stream_input(spark, data_dir, "ev_readings"), table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's charging load in 15-minute windows."""
    return _stream_readings_to_table(
        spark, data_dir, live_tables.station_load_table, live_tables.start_station_load
    )


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's latest known state."""
    return _stream_readings_to_table(
        spark,
        data_dir,
        live_tables.vehicle_state_table,
        live_tables.start_vehicle_state,
    )


def stream_charging_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into charging visits, merging visits that a late reading connects."""
    return _stream_readings_to_table(
        spark, data_dir, live_tables.visit_table, live_tables.start_charging_visits
    )


def stream_fact_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming events with dimension keys between gold runs."""
    scratch_dir = new_scratch_path(spark, "live")
    table = live_tables.enriched_table(spark, f"{scratch_dir}/table")
    history, vehicles = (
        read_input(spark, data_dir, name)
        for name in ("driver_history", "served_vehicles")
    )
    messages = stream_input(spark, data_dir, "ev_messages")
    live_tables.start_enrichment(
        messages, history, vehicles, table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_forms_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of updates and deletes to the store keyed by ID."""
    scratch_dir = new_scratch_path(spark, "live")
    table = BY_ID.table(spark, f"{scratch_dir}/store")
    table.replace(read_input(spark, data_dir, "forms_by_id"))
    requests = stream_input(spark, data_dir, "form_requests")
    query = start_store_updates(
        requests,
        BY_ID,
        table.location,
        f"{scratch_dir}/rejections",
        f"{scratch_dir}/checkpoint",
    )
    query.awaitTermination()
    return table.read()
