"""Plans that build the star schema from silver and serve it as SQL tables."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.sources.inputs import get_input_glob, read_input, read_repartitioned
from fleetfolio.sources.scratch import new_scratch_path
from fleetfolio.sources.tables import replace_table
from fleetfolio.sources.topics import folder_topic
from fleetfolio.telemetry import gold, serving, star
from fleetfolio.telemetry.events import clean_messages
from fleetfolio.telemetry.layers import silver_table
from fleetfolio.telemetry.pipeline import refresh_serving, run_pipeline

PREVIOUS_LOAD_TIME = datetime(2025, 3, 17, tzinfo=UTC)
LOAD_TIME = datetime(2025, 3, 25, tzinfo=UTC)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ev_readings")


def _load_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "driver_history")


def _generate_database_name() -> str:
    return f"fleet_{uuid4().hex}"


def gold_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vehicle dimension from each vehicle's latest reading."""
    return replace_table(
        star.dim_vehicle(_load_readings(spark, data_dir)),
        new_scratch_path(spark, "dim_vehicle"),
    )


def gold_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the station dimension from each station's latest reading."""
    return replace_table(
        star.dim_station(_load_readings(spark, data_dir)),
        new_scratch_path(spark, "dim_station"),
    )


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the time dimension from the observed event times."""
    return replace_table(
        star.dim_time(_load_readings(spark, data_dir)),
        new_scratch_path(spark, "dim_time"),
    )


def gold_dim_driver_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the SCD Type 2 driver dimension with one current version per driver."""
    return gold.load_drivers(
        _load_readings(spark, data_dir),
        new_scratch_path(spark, "dim_driver"),
        LOAD_TIME,
    )


def gold_dim_driver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest driver names into the existing history."""
    location = new_scratch_path(spark, "dim_driver")
    return gold.load_drivers(
        _load_readings(spark, data_dir),
        location,
        LOAD_TIME,
        _load_driver_history(spark, data_dir),
    )


def gold_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table against the existing driver history."""
    location = new_scratch_path(spark, "fact_trip")
    return gold.rebuild_facts(
        _load_readings(spark, data_dir),
        _load_driver_history(spark, data_dir),
        location,
        LOAD_TIME,
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five gold tables and return their row counts."""
    location = new_scratch_path(spark, "gold")
    return gold.build_star(
        _load_readings(spark, data_dir),
        location,
        LOAD_TIME,
        _load_driver_history(spark, data_dir),
    ).row_counts()


def driver_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a driver dimension load, classifying each driver as new, changed, unchanged or absent."""
    changes = star.DRIVER_DIMENSION.change_set(
        _load_driver_history(spark, data_dir),
        star.get_latest_drivers(_load_readings(spark, data_dir)),
    )
    return changes.withColumnRenamed("driver_name", "incoming_name")


def driver_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 driver history by simulating weekly loads."""
    return gold.rebuild_driver_history(
        _load_readings(spark, data_dir), new_scratch_path(spark, "dim_driver")
    )


def station_power_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's charging power."""
    return star.build_station_power_history(_load_readings(spark, data_dir))


def vehicle_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vehicles from silver into the serving layer's vehicle dimension and report the changes."""
    served_vehicles = read_input(spark, data_dir, "served_vehicles")
    return gold.upsert_vehicles(
        _load_readings(spark, data_dir),
        new_scratch_path(spark, "vehicles"),
        served_vehicles,
    )


def fact_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the facts."""
    return star.assign_dense_fact_keys(_load_readings(spark, data_dir))


def fact_driver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the driver version valid as of its event time."""
    return star.join_drivers_as_of(
        _load_readings(spark, data_dir), _load_driver_history(spark, data_dir)
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings as facts, then incrementally merge in the new messages."""
    location = new_scratch_path(spark, "facts")
    gold.create_incremental_facts(
        _load_readings(spark, data_dir), location, PREVIOUS_LOAD_TIME
    )
    new_readings = clean_messages(read_repartitioned(spark, data_dir, "ev_messages"))
    return gold.merge_facts(new_readings, location, LOAD_TIME)


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as plain Parquet for a SQL warehouse, and summarise the files."""
    tables = gold.derive_star_schema(
        _load_readings(spark, data_dir),
        _load_driver_history(spark, data_dir),
        LOAD_TIME,
    )
    return serving.summarise_exports(
        serving.export_star_schema(tables, new_scratch_path(spark, "serving"))
    )


def serving_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial load of the star schema as external tables, and join all five in SQL.

    dim_driver and dim_time are dropped and re-registered from their files, as they would be after a schema change.
    """
    serving_path = new_scratch_path(spark, "serving")
    database = _generate_database_name()
    tables = gold.derive_star_schema(
        _load_readings(spark, data_dir),
        gold_dim_driver_init(spark, data_dir),
        LOAD_TIME,
    )
    serving.serve_star(tables, serving_path, database)
    serving.register_external_tables(
        spark, serving_path, database, ["dim_driver", "dim_time"]
    )
    return serving.query_facts_with_dimensions(spark, database)


def serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables from the readings, refresh them with new messages, and query driver activity."""
    lake = new_scratch_path(spark, "lake")
    database = _generate_database_name()
    silver = silver_table(spark, f"{lake}/silver")
    new_readings = clean_messages(read_repartitioned(spark, data_dir, "ev_messages"))
    for load_time, readings in (
        (PREVIOUS_LOAD_TIME, _load_readings(spark, data_dir)),
        (LOAD_TIME, new_readings),
    ):
        silver.append(readings, f"{load_time:%Y-%m-%d}")
        refresh_serving(
            silver.read(), f"{lake}/gold", f"{lake}/serving", database, load_time
        )
    return serving.query_driver_activity(spark, database)


def telemetry_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver, gold and serving in order, and report each station's activity through SQL."""
    backfills = {"recovered": read_input(spark, data_dir, "ev_backfill")}
    topic = folder_topic(get_input_glob(data_dir, "ev_messages"))
    return run_pipeline(
        spark,
        topic,
        new_scratch_path(spark, "lake"),
        _generate_database_name(),
        LOAD_TIME,
        backfills,
    )
