"""Build the star schema from telemetry readings: four dimension tables and a fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import (
    calendar_parts,
    timestamp_literal,
    midnight,
    utc_date,
    week_start,
)
from fleetfolio.operators.as_of import join_as_of
from fleetfolio.operators.dimensions import Type2Dimension
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.ordered import with_row_number, plan_slices
from fleetfolio.operators.picking import max_per_key
from fleetfolio.operators.repeats import (
    KEY_HASH_COLUMN,
    mark_duplicate_candidates,
    find_duplicate_hashes,
)

GRAIN = ["timestamp", "station_id", "driver_id", "vehicle_id"]
MEASURES = [
    "speed_kmh",
    "soc",
    "power_kw",
    "distance_delta_km",
    "odo_km",
    "is_charging",
]
VEHICLE_ATTRIBUTES = ["vin", "make", "model", "year", "battery_kwh", "odo_km"]
STATION_ATTRIBUTES = ["station_name", "station_power_kw", "station_lat", "station_lon"]

DRIVER_DIMENSION = Type2Dimension("driver_id", ["driver_name"])
STATION_POWER_DIMENSION = Type2Dimension("station_id", ["station_power_kw"])

# Sentinel time dimension key for null timestamps. It is far earlier than any ISO-formatted date.
NULL_TIME_KEY = -(2**62)
# Large enough that dates rarely share a bucket. AQE then coalesces small buckets and splits large ones.
_DATE_BUCKETS = 1024


def get_latest_attributes(
    readings: DataFrame, keys: list[str], attributes: list[str]
) -> DataFrame:
    """Return the attributes of the latest reading per key, breaking ties by attribute values."""
    return max_per_key(readings, keys, ["timestamp", *attributes]).drop("timestamp")


def dim_vehicle(readings: DataFrame) -> DataFrame:
    return get_latest_attributes(readings, ["vehicle_id"], VEHICLE_ATTRIBUTES)


def dim_station(readings: DataFrame) -> DataFrame:
    return get_latest_attributes(readings, ["station_id"], STATION_ATTRIBUTES)


def get_latest_drivers(readings: DataFrame) -> DataFrame:
    """Return the latest name per driver, used as the source of an SCD Type 2 load."""
    return get_latest_attributes(readings, ["driver_id"], ["driver_name"])


def build_weekly_loads(readings: DataFrame, dimension: Type2Dimension) -> DataFrame:
    """Build the source rows for a simulated dimension load at the end of each UTC week."""
    load_time = midnight(F.date_add(week_start("timestamp"), 7))
    weekly_readings = readings.filter(not_null("timestamp")).withColumn(
        "effective_from", load_time
    )
    return get_latest_attributes(
        weekly_readings, [dimension.key, "effective_from"], list(dimension.tracked)
    )


def build_station_power_history(readings: DataFrame) -> DataFrame:
    """Build the weekly SCD Type 2 history of station power, which the station dimension overwrites.

    A power of 0 indicates a missing value and does not create a new version.
    """
    return STATION_POWER_DIMENSION.replay(
        build_weekly_loads(
            readings.filter(F.col("station_power_kw") > 0), STATION_POWER_DIMENSION
        )
    )


def time_key() -> Column:
    """Derive the time dimension key from the timestamp, so facts need no join to look it up."""
    return F.unix_micros("timestamp")


def dim_time(readings: DataFrame) -> DataFrame:
    """Build UTC calendar attributes for each distinct event time (microsecond precision), including null if present."""
    surrogate_key = F.coalesce(time_key(), F.lit(NULL_TIME_KEY))
    return (
        readings.select("timestamp")
        .distinct()
        .withColumns({**calendar_parts("timestamp"), "surrogate_key": surrogate_key})
    )


def get_distinct_fact_keys(readings: DataFrame) -> DataFrame:
    return readings.select(GRAIN).distinct()


def deduplicate_facts(readings: DataFrame) -> DataFrame:
    """Deduplicate readings to the fact grain, keeping the row with the greatest measures on conflict."""
    return max_per_key(readings, GRAIN, MEASURES)


def _deduplicate_facts_low_shuffle(readings: DataFrame) -> DataFrame:
    """Apply `deduplicate_facts` to a stored table, scanning it three times to shuffle only duplicate candidates."""
    marked_df = mark_duplicate_candidates(
        readings.select(*GRAIN, *MEASURES),
        GRAIN,
        find_duplicate_hashes(readings, GRAIN),
    )
    is_unique = F.col(KEY_HASH_COLUMN).isNull()
    return (
        marked_df.filter(is_unique)
        .drop(KEY_HASH_COLUMN)
        .unionByName(deduplicate_facts(marked_df.filter(~is_unique)))
    )


def get_current_drivers(history: DataFrame) -> DataFrame:
    """Return each driver's current (`driver_sk`, `driver_name`), using the highest key if several are current."""
    current_df = history.filter("is_current").withColumnRenamed(
        "surrogate_key", "driver_sk"
    )
    return max_per_key(current_df, ["driver_id"], ["driver_sk", "driver_name"])


def with_driver_key(df: DataFrame, history: DataFrame) -> DataFrame:
    return lookup(df, get_current_drivers(history).drop("driver_name"), ["driver_id"])


def with_load_columns(df: DataFrame, load_time: datetime) -> DataFrame:
    return df.withColumns(
        {
            "event_date": utc_date("timestamp"),
            "event_ingestion_time": timestamp_literal(load_time),
        }
    )


def repartition_by_event_date(df: DataFrame) -> DataFrame:
    """Rebalance by event date into evenly sized partitions to limit the number of output files per date."""
    return df.hint("rebalance", _DATE_BUCKETS, "event_date")


def with_fact_id(df: DataFrame) -> DataFrame:
    """Add an ID that is unique within a single evaluation of `df`. Apply this as the last step before writing."""
    return df.select(F.monotonically_increasing_id().alias("fact_id"), "*")


def build_fact_rows(
    readings: DataFrame, history: DataFrame, load_time: datetime
) -> DataFrame:
    """Build fact rows without `fact_id`. Each references the current driver version, regardless of event time."""
    keyed_df = with_driver_key(
        _deduplicate_facts_low_shuffle(readings), history
    ).withColumn("time_sk", time_key())
    foreign_keys = ["vehicle_id", "station_id", "driver_sk", "time_sk"]
    return with_load_columns(keyed_df, load_time).select(
        *foreign_keys, "timestamp", "event_date", *MEASURES, "event_ingestion_time"
    )


def assign_dense_fact_keys(readings: DataFrame) -> DataFrame:
    """Assign sequential fact IDs from 1, ordered by the grain columns so they are deterministic across runs."""
    return with_row_number(
        get_distinct_fact_keys(readings), plan_slices(readings, [], GRAIN), "fact_id"
    ).select("fact_id", *GRAIN)


def join_drivers_as_of(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Join each fact to the driver version that was valid at its event time."""
    return join_as_of(
        get_distinct_fact_keys(readings),
        history.withColumnRenamed("surrogate_key", "driver_sk"),
        key="driver_id",
        time="timestamp",
        validity=("effective_from", "effective_to"),
        values=["driver_sk", "driver_name", "is_current"],
    )
