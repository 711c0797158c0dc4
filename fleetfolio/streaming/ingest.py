"""Streaming ingestion from the broker into bronze, and from bronze into silver."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfolio.functions.utc import to_micros
from fleetfolio.operators.picking import deduplicate_within_batches
from fleetfolio.sources.inputs import EVENT_FIELDS
from fleetfolio.sources.tables import AppendTable
from fleetfolio.sources.topics import Topic, subscribe, subscribe_from_latest
from fleetfolio.streaming.sinks import append_to
from fleetfolio.telemetry.events import clean_events, decode_message_bodies
from fleetfolio.telemetry.layers import EVENT_KEY, bronze_table, silver_table


def start_bronze(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    checkpoint: str,
    from_latest: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest raw message bodies into bronze. With `from_latest`, a new checkpoint skips existing messages."""
    messages = (
        subscribe_from_latest(spark, topic, checkpoint)
        if from_latest
        else subscribe(spark, topic)
    )
    return append_to(
        decode_message_bodies(messages),
        bronze_table(spark, bronze),
        checkpoint,
        interval,
    )


def deduplicate_events(readings: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Deduplicate events and drop those at least `watermark_delay` behind the latest event time of prior batches.

    State behind the watermark is evicted. Events with a null timestamp are never late, and their state never expires.
    """
    # Spark's watermark starts at the Unix epoch, so events from a clock reset to 1970 would be late even in batch 0.
    event_time = F.col("timestamp")
    min_event_time = F.timestamp_millis(F.lit(1))
    return (
        deduplicate_within_batches(readings, EVENT_KEY)
        .withColumn(
            "_clock",
            F.when(event_time < min_event_time, min_event_time).otherwise(event_time),
        )
        .withWatermark("_clock", f"{to_micros(watermark_delay)} microseconds")
        .dropDuplicates([*EVENT_KEY, "_clock"])
        .drop("_clock")
    )


def start_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    deduplicate_within: timedelta | None = None,
    extra_fields: Mapping[str, str] | None = None,
    interval: str | None = None,
    bronze_format: str = "parquet",
    **read_options: str,
) -> StreamingQuery:
    """Parse and clean bronze into silver. Malformed message bodies never fail the stream.

    `deduplicate_within` enables `deduplicate_events`. `extra_fields` maps additional message fields to their
    types. Fields can be added on any restart and persist in the table schema; they are null for existing rows.
    `read_options`, such as maxBytesPerTrigger, are passed to the bronze file stream.
    """
    table = silver_table(spark, silver)
    table.add_columns(extra_fields or {})
    bodies = bronze_table(spark, bronze, bronze_format).read_stream(**read_options)
    readings = clean_events(bodies, fields=EVENT_FIELDS | table.added_columns())
    if deduplicate_within is not None:
        readings = deduplicate_events(readings, deduplicate_within)
    return append_to(readings, table, checkpoint, interval)


def migrate_legacy_tables(
    old_silver: AppendTable, old_bronze: AppendTable, silver: str, checkpoint: str
) -> DataFrame:
    """Migrate legacy silver and bronze tables of any file format into a new silver table, and return its rows.

    Legacy readings are copied unchanged, and legacy bronze bodies are cleaned and appended. Neither source table
    is modified. The job is safe to rerun after an interruption.
    """
    spark = old_silver.spark
    table = silver_table(spark, silver)
    table.add_columns(old_silver.added_columns())
    table.append(old_silver.read(), "adopted")
    start_silver(
        spark, old_bronze.location, silver, checkpoint, bronze_format=old_bronze.format
    ).awaitTermination()
    return table.read()
