"""Jobs that write and maintain the gold tables."""

from dataclasses import dataclass, fields
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetfolio.functions.utc import (
    fortnight_index,
    timestamp_literal,
    within_fortnights,
)
from fleetfolio.operators.dimensions import upsert_type1
from fleetfolio.operators.joins import join_null_safe
from fleetfolio.operators.keys import get_max_key, with_surrogate_keys
from fleetfolio.session import run_concurrently
from fleetfolio.sources.inputs import SCHEMAS
from fleetfolio.sources.scratch import stage, stage_with_metrics
from fleetfolio.sources.tables import VersionedTable, get_latest_snapshot, replace_table
from fleetfolio.telemetry import star

_MEASURE_SCHEMA = "speed_kmh DOUBLE, soc INT, power_kw DOUBLE, distance_delta_km DOUBLE, odo_km DOUBLE, is_charging BOOLEAN"
FACT_TRIP_SCHEMA = (
    "fact_id BIGINT, vehicle_id STRING, station_id STRING, driver_sk BIGINT, time_sk BIGINT, "
    f"timestamp TIMESTAMP, event_date DATE, {_MEASURE_SCHEMA}, event_ingestion_time TIMESTAMP"
)
# Incrementally loaded fact tables store every grain column so that merges can detect duplicates.
INCREMENTAL_FACT_SCHEMA = (
    "fact_id BIGINT, timestamp TIMESTAMP, station_id STRING, driver_id STRING, vehicle_id STRING, "
    f"event_date DATE, {_MEASURE_SCHEMA}, event_ingestion_time TIMESTAMP"
)
# The fact table and time dimension have about one row per reading, and every load keeps a full snapshot of both.
_LARGE_TABLE_WRITE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class StarSchema:
    dim_vehicle: DataFrame
    dim_station: DataFrame
    dim_driver: DataFrame
    dim_time: DataFrame
    fact_trip: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: getattr(self, table.name) for table in fields(self)}

    def row_counts(self) -> DataFrame:
        counts = (
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in self.tables().items()
        )
        return reduce(DataFrame.unionByName, counts)


def derive_star_schema(
    readings: DataFrame, history: DataFrame, load_time: datetime
) -> StarSchema:
    """Derive the star schema from the readings and a given driver history, without writing any tables."""
    return StarSchema(
        dim_vehicle=star.dim_vehicle(readings),
        dim_station=star.dim_station(readings),
        dim_driver=history,
        dim_time=star.dim_time(readings),
        fact_trip=star.with_fact_id(star.build_fact_rows(readings, history, load_time)),
    )


def driver_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, SCHEMAS["driver_history"])


def vehicle_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, SCHEMAS["served_vehicles"])


def load_drivers(
    readings: DataFrame,
    location: str,
    load_time: datetime,
    initial_history: DataFrame | None = None,
) -> DataFrame:
    """Merge the latest driver names into the SCD Type 2 dimension and return the persisted table.

    A missing table is seeded from `initial_history` if given, or created by an initial load. Versions are
    expired and inserted in a single new snapshot, so an interrupted run leaves the existing history intact.
    """
    table = driver_table(readings.sparkSession, location)
    history = table.read() if table.exists() else initial_history
    incoming = star.get_latest_drivers(readings)
    if history is None:
        return table.replace(star.DRIVER_DIMENSION.first_load(incoming, load_time))
    return table.replace(star.DRIVER_DIMENSION.merge(history, incoming, load_time))


def rebuild_driver_history(readings: DataFrame, location: str) -> DataFrame:
    """Rebuild the SCD Type 2 driver dimension by replaying `readings` as weekly loads."""
    return replace_table(
        star.DRIVER_DIMENSION.replay(
            star.build_weekly_loads(readings, star.DRIVER_DIMENSION)
        ),
        location,
    )


def upsert_vehicles(
    readings: DataFrame, location: str, initial_vehicles: DataFrame | None = None
) -> DataFrame:
    """Upsert the vehicle dimension and return a change report. Vehicles absent from `readings` are retained."""
    table = vehicle_table(readings.sparkSession, location)
    existing = (
        table.read() if table.exists() or initial_vehicles is None else initial_vehicles
    )
    report = stage(upsert_type1(existing, star.dim_vehicle(readings), "vehicle_id"))
    table.replace(report.drop("action", "changed"))
    return report


def rebuild_facts(
    readings: DataFrame, history: DataFrame, location: str, load_time: datetime
) -> DataFrame:
    """Overwrite the fact table, partitioned by date, and return the persisted table."""
    facts = star.build_fact_rows(readings, history, load_time)
    # Drop derivable columns to reduce shuffle size, then sort by vehicle for better compression.
    partitioned = star.repartition_by_event_date(
        facts.drop("time_sk", "event_ingestion_time")
    )
    ordered = partitioned.sortWithinPartitions("event_date", "vehicle_id", "timestamp")
    enriched = ordered.withColumns(
        {
            "time_sk": star.time_key(),
            "event_ingestion_time": timestamp_literal(load_time),
        }
    )
    return replace_table(
        star.with_fact_id(enriched.select(facts.columns)),
        location,
        "event_date",
        **_LARGE_TABLE_WRITE_OPTIONS,
    )


def build_star(
    readings: DataFrame,
    gold_path: str,
    load_time: datetime,
    initial_history: DataFrame | None = None,
) -> StarSchema:
    """Write the five tables under `gold_path` and return the persisted tables. Reruns leave row counts unchanged.

    The driver dimension is merged, or created if missing. The other tables are overwritten.
    A DataFrame's file listing is fixed when it is created, so all five tables see a consistent snapshot of
    silver even while a stream appends to it.
    """

    def load_drivers_and_facts() -> tuple[DataFrame, DataFrame]:
        history = load_drivers(
            readings, f"{gold_path}/dim_driver", load_time, initial_history
        )
        return history, rebuild_facts(
            readings, history, f"{gold_path}/fact_trip", load_time
        )

    (dim_driver, fact_trip), dim_vehicle, dim_station, dim_time = run_concurrently(
        readings.sparkSession,
        [
            load_drivers_and_facts,
            lambda: replace_table(
                star.dim_vehicle(readings), f"{gold_path}/dim_vehicle"
            ),
            lambda: replace_table(
                star.dim_station(readings), f"{gold_path}/dim_station"
            ),
            lambda: replace_table(
                star.dim_time(readings),
                f"{gold_path}/dim_time",
                **_LARGE_TABLE_WRITE_OPTIONS,
            ),
        ],
    )
    return StarSchema(dim_vehicle, dim_station, dim_driver, dim_time, fact_trip)


def read_star_schema(spark: SparkSession, gold_path: str) -> StarSchema:
    """Read the latest snapshot of each table that `build_star` wrote under `gold_path`."""
    snapshots = {
        table.name: get_latest_snapshot(spark, f"{gold_path}/{table.name}")
        for table in fields(StarSchema)
    }
    if not all(snapshots.values()):
        raise FileNotFoundError(f"there is no complete star under {gold_path}")
    dimensions = {
        name: spark.read.parquet(path)
        for name, path in snapshots.items()
        if name != "fact_trip"
    }
    return StarSchema(
        **dimensions,
        fact_trip=VersionedTable(
            spark, f"{gold_path}/fact_trip", FACT_TRIP_SCHEMA
        ).read(),
    )


def read_incremental_facts(spark: SparkSession, location: str) -> DataFrame:
    schema = StructType.fromDDL(INCREMENTAL_FACT_SCHEMA)
    return spark.read.schema(schema).parquet(location).select(schema.names)


def create_incremental_facts(
    readings: DataFrame, location: str, load_time: datetime
) -> None:
    """Create the initial fact table for `merge_facts`. `location` must not exist yet."""
    facts = star.repartition_by_event_date(
        star.with_load_columns(star.deduplicate_facts(readings), load_time)
    )
    star.with_fact_id(facts).write.parquet(location, partitionBy="event_date")


def merge_facts(readings: DataFrame, location: str, load_time: datetime) -> DataFrame:
    """Insert new facts, including late-arriving ones, and return the full table.

    Only the two-week periods present in `readings` are compared, and writes are append-only. Rows written by
    an interrupted run count as existing on retry, so no duplicates are inserted.
    """
    spark = readings.sparkSession
    table = read_incremental_facts(spark, location)
    incoming = star.with_load_columns(star.deduplicate_facts(readings), load_time)
    incoming, metrics = stage_with_metrics(
        incoming, periods=F.collect_set(fortnight_index("event_date"))
    )
    existing_keys = table.filter(
        within_fortnights(F.col("event_date"), metrics["periods"])
    ).select(star.GRAIN)
    new_facts = join_null_safe(incoming, existing_keys, star.GRAIN, "left_anti")
    # Each load hour has its own ID range, so file statistics let the scan skip facts from earlier loads.
    range_start = F.shiftleft(
        F.floor(F.unix_seconds(timestamp_literal(load_time)) / 3600), 42
    )
    id_offset = F.greatest(
        range_start,
        get_max_key(table.filter(F.col("fact_id") > range_start), "fact_id"),
    )
    inserts = with_surrogate_keys(new_facts, "fact_id", star.GRAIN, id_offset)
    star.repartition_by_event_date(inserts.select(table.columns)).write.parquet(
        location, "append", "event_date"
    )
    return read_incremental_facts(spark, location)
