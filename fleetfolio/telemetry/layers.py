"""The bronze (raw) and silver (clean) tables, and the batch jobs that write to them."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.picking import min_per_key
from fleetfolio.sources.inputs import EVENT_FIELDS, to_ddl_schema
from fleetfolio.sources.tables import AppendTable
from fleetfolio.telemetry.events import clean_events, decode_message_bodies

# Deduplication key that uniquely identifies an event.
EVENT_KEY = ["vehicle_id", "timestamp"]
# Watermark delay: how far an event may lag the latest event time before streaming deduplication drops it.
ALLOWED_LATENESS = timedelta(minutes=10)


def bronze_table(
    spark: SparkSession, location: str, format: str = "parquet"
) -> AppendTable:
    return AppendTable(spark, location, "raw_json STRING", format)


def silver_table(
    spark: SparkSession, location: str, format: str = "parquet"
) -> AppendTable:
    """Return the table of cleaned readings. Columns added by schema evolution are null in older rows."""
    return AppendTable(spark, location, to_ddl_schema(EVENT_FIELDS), format)


def backfill_bronze(events: DataFrame, bronze_path: str, name: str) -> bool:
    """Append recovered events (`raw_json`) to the bronze table. Idempotent for a given backfill `name`."""
    return bronze_table(events.sparkSession, bronze_path).append(
        events.select("raw_json"), f"backfill-{name}"
    )


def deduplicate_by_first_arrival(
    messages: DataFrame, recovered: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Return one cleaned reading per event, regardless of lateness, with its source message's `arrival_seq`.

    The earliest message is kept. For events found only in `recovered`, the lexicographically smallest body is kept.
    """
    from_broker = decode_message_bodies(messages, ["arrival_seq"]).selectExpr(
        "*", "false AS is_recovered"
    )
    from_recovery = recovered.selectExpr(
        "raw_json", "true AS is_recovered", "raw_json AS recovered_text"
    )
    precedence = ["is_recovered", "arrival_seq", "recovered_text"]
    readings = clean_events(
        from_broker.unionByName(from_recovery, allowMissingColumns=True),
        precedence,
        fields,
    )
    return min_per_key(readings, EVENT_KEY, precedence, keep_rest=True).select(
        *fields, "arrival_seq"
    )


def rebuild_silver(
    messages: DataFrame, recovered: DataFrame, silver_path: str
) -> DataFrame:
    """Overwrite silver with the output of `deduplicate_by_first_arrival` and return it, including `arrival_seq`.

    This restores events dropped by the watermark and backfills the table's added columns for older events.
    """
    table = silver_table(messages.sparkSession, silver_path)
    table.replace(
        deduplicate_by_first_arrival(
            messages, recovered, EVENT_FIELDS | table.added_columns()
        )
    )
    return replace(table, schema=f"{table.schema}, arrival_seq BIGINT").read()
