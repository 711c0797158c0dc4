"""Tables updated incrementally from streaming telemetry. Late-arriving readings are always included."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import floor_time, to_micros, micros_between
from fleetfolio.operators.joins import join_null_safe, lookup
from fleetfolio.sources.tables import (
    TOMBSTONE_COLUMN,
    AppendTable,
    VersionedTable,
    hash_partitioner,
    date_partitioner,
)
from fleetfolio.streaming.sinks import append_to, merge_into, upsert_into
from fleetfolio.telemetry.events import clean_messages
from fleetfolio.telemetry.journeys import MAX_GAP
from fleetfolio.telemetry.star import with_driver_key

LOAD_WINDOW = timedelta(minutes=15)
_LOAD_KEY = ["station_id", "window_start"]
_VISIT_KEY = ["vehicle_id", "station_id"]


def station_load_table(spark: SparkSession, location: str) -> VersionedTable:
    schema = "station_id STRING, window_start TIMESTAMP, readings BIGINT, avg_power_kw DOUBLE, max_power_kw DOUBLE"
    return VersionedTable(
        spark, location, schema, _LOAD_KEY, date_partitioner("window_start")
    )


def quarter_hour_load(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "station_id", floor_time("timestamp", LOAD_WINDOW).alias("window_start")
    ).agg(
        F.count("*").alias("readings"),
        F.avg("power_kw").alias("avg_power_kw"),
        F.max("power_kw").alias("max_power_kw"),
    )


def load_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the `arrived` aggregates with the `stored` ones, returning only the affected 15-minute windows."""
    combined = join_null_safe(
        stored, arrived.select(_LOAD_KEY), _LOAD_KEY, "left_semi"
    ).unionByName(arrived)
    return combined.groupBy(_LOAD_KEY).agg(
        F.sum("readings").alias("readings"),
        (F.sum(F.col("avg_power_kw") * F.col("readings")) / F.sum("readings")).alias(
            "avg_power_kw"
        ),
        F.max("max_power_kw").alias("max_power_kw"),
    )


def start_station_load(
    readings: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain charging load per station and 15-minute window. Each batch processes only its own date partitions."""
    charging = readings.filter(F.col("is_charging") & not_null("timestamp"))
    charging = charging.select("station_id", "timestamp", "power_kw")
    return merge_into(
        charging, table, quarter_hour_load, load_changes, checkpoint, interval
    )


def vehicle_state_table(spark: SparkSession, location: str) -> VersionedTable:
    schema = (
        "vehicle_id STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, odo_km DOUBLE, soc INT, "
        "is_charging BOOLEAN, station_id STRING, driver_id STRING, readings BIGINT"
    )
    return VersionedTable(
        spark, location, schema, ["vehicle_id"], hash_partitioner("vehicle_id")
    )


def start_vehicle_state(
    readings: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each vehicle's latest reading by event time. Late readings never overwrite newer state."""
    state = F.struct(
        F.col("timestamp").alias("last_seen"),
        "odo_km",
        "soc",
        "is_charging",
        "station_id",
        "driver_id",
    )
    vehicles = (
        readings.filter(not_null("vehicle_id", "timestamp"))
        .groupBy("vehicle_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max(state).alias("state"),
            F.count("*").alias("readings"),
        )
        .select("vehicle_id", "first_seen", "state.*", "readings")
    )
    return upsert_into(vehicles, table, checkpoint, interval)


def visit_table(spark: SparkSession, location: str) -> VersionedTable:
    schema = (
        "vehicle_id STRING, station_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "min_soc INT, max_soc INT, peak_kw DOUBLE"
    )
    return VersionedTable(
        spark,
        location,
        schema,
        [*_VISIT_KEY, "started_at"],
        hash_partitioner("vehicle_id"),
    )


def _merge_intervals(spans: DataFrame, group_column: str) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("started_at", "min_soc"))
    max_aggs = (F.max(name).alias(name) for name in ("ended_at", "max_soc", "peak_kw"))
    return (
        spans.groupBy(*_VISIT_KEY, group_column)
        .agg(*min_aggs, *max_aggs)
        .drop(group_column)
    )


def charging_spans(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Pre-aggregate charging readings into one span per vehicle, station and tumbling window of length `max_gap`.

    Readings in the same window always belong to the same visit. The output size is bounded by the time range
    covered, regardless of how many readings a vehicle sends.
    """
    reading_spans = readings.filter(
        F.col("is_charging") & not_null("vehicle_id", "timestamp")
    ).withColumns(
        {
            **dict.fromkeys(("started_at", "ended_at"), F.col("timestamp")),
            **dict.fromkeys(("min_soc", "max_soc"), F.col("soc")),
            "peak_kw": F.col("power_kw"),
            "period": floor_time("timestamp", max_gap),
        }
    )
    return _merge_intervals(reading_spans, "period")


def visit_changes(
    visits: DataFrame, spans: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return the visits that new `spans` create, extend or merge, plus tombstones for superseded visits."""
    gap_us = to_micros(max_gap)
    span_bounds = spans.groupBy(_VISIT_KEY).agg(
        F.min("started_at").alias("since"), F.max("ended_at").alias("until")
    )
    affected_visits = (
        lookup(visits, span_bounds, _VISIT_KEY, "inner")
        .filter(
            (micros_between("ended_at", "since") <= gap_us)
            & (micros_between("until", "started_at") <= gap_us)
        )
        .select(*visits.columns, F.lit(True).alias("is_stored"))
    )
    visit_window = Window.partitionBy(*_VISIT_KEY).orderBy("started_at", "is_stored")
    previous_max_end = F.max("ended_at").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = previous_max_end.isNull() | (
        micros_between(previous_max_end, "started_at") > gap_us
    )
    sessionized_spans = (
        affected_visits.unionByName(spans, allowMissingColumns=True)
        .withColumn("opening", F.when(is_visit_start, F.col("started_at")))
        .withColumn("visit", F.max("opening").over(visit_window))
    )
    superseded_visits = sessionized_spans.filter(
        F.col("is_stored") & (F.col("started_at") != F.col("visit"))
    )
    tombstones = superseded_visits.select(
        *_VISIT_KEY, "started_at", F.lit(True).alias(TOMBSTONE_COLUMN)
    )
    return _merge_intervals(sessionized_spans, "visit").unionByName(
        tombstones, allowMissingColumns=True
    )


def start_charging_visits(
    readings: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize readings into charging visits per vehicle and station, including visits still in progress.

    Spark's session windows are finalized once the watermark passes them. This job uses the table as its state
    instead, so a reading that arrives days late can still merge adjacent visits.
    """
    charging = readings.filter("is_charging").select(
        *_VISIT_KEY, "timestamp", "soc", "power_kw", "is_charging"
    )
    return merge_into(
        charging, table, charging_spans, visit_changes, checkpoint, interval
    )


def enriched_table(spark: SparkSession, location: str) -> AppendTable:
    schema = (
        "arrival_seq BIGINT, vehicle_id STRING, driver_id STRING, station_id STRING, timestamp TIMESTAMP, "
        "soc INT, power_kw DOUBLE, is_charging BOOLEAN, driver_sk BIGINT, vehicle_known BOOLEAN"
    )
    return AppendTable(spark, location, schema)


def start_enrichment(
    messages: DataFrame,
    history: DataFrame,
    vehicles: DataFrame,
    table: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each cleaned message with its current driver key and whether its vehicle exists in the dimension."""
    events = clean_messages(messages, ["arrival_seq"]).select(
        "arrival_seq",
        "vehicle_id",
        "driver_id",
        "station_id",
        "timestamp",
        "soc",
        "power_kw",
        "is_charging",
    )
    known_vehicles = (
        vehicles.select("vehicle_id")
        .distinct()
        .withColumn("vehicle_known", F.lit(True))
    )
    enriched = lookup(with_driver_key(events, history), known_vehicles, ["vehicle_id"])
    return append_to(
        enriched.withColumn("vehicle_known", not_null("vehicle_known")),
        table,
        checkpoint,
        interval,
    )
