"""Schemas and readers for the input tables, each stored as NAME.parquet in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.session import configure
from fleetfolio.sources.folders import get_file_size

# Spark's default minimum split size, and the minimum amount of compressed text that justifies a task.
_BYTES_PER_SPLIT = 4 << 20
_BYTES_PER_TEXT_TASK = 128 << 10

# Telemetry event fields, in the order used by both messages and tables.
EVENT_FIELDS = {
    "vehicle_id": "STRING",
    "vin": "STRING",
    "make": "STRING",
    "model": "STRING",
    "year": "INT",
    "battery_kwh": "INT",
    "odo_km": "DOUBLE",
    "driver_id": "STRING",
    "driver_name": "STRING",
    "station_id": "STRING",
    "station_name": "STRING",
    "station_power_kw": "INT",
    "station_lat": "DOUBLE",
    "station_lon": "DOUBLE",
    "timestamp": "TIMESTAMP",
    "speed_kmh": "DOUBLE",
    "soc": "INT",
    "power_kw": "DOUBLE",
    "distance_delta_km": "DOUBLE",
    "is_charging": "BOOLEAN",
}


def to_ddl_schema(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


SCHEMAS = {
    "ev_messages": "arrival_seq BIGINT, enqueued_at TIMESTAMP, value BINARY",
    "ev_backfill": "raw_json STRING",
    "ev_readings": to_ddl_schema(EVENT_FIELDS),
    "driver_history": (
        "surrogate_key BIGINT, driver_id STRING, driver_name STRING, "
        "effective_from TIMESTAMP, effective_to TIMESTAMP, is_current BOOLEAN"
    ),
    "served_vehicles": (
        "vehicle_id STRING, vin STRING, make STRING, model STRING, year INT, battery_kwh INT, odo_km DOUBLE"
    ),
    "form_listings": "response_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "form_details": "response_id BIGINT, fetched_at TIMESTAMP, form_id STRING, body STRING",
    "form_search_pages": "response_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "forms_by_id": "id BIGINT, attrs STRING",
    "forms_by_code": "code_synchronisations STRING, attrs STRING",
    "form_requests": (
        "seq BIGINT, requested_at TIMESTAMP, store STRING, op STRING, item_key STRING, payload STRING"
    ),
    "search_terms": "term_id BIGINT, term STRING",
    "form_export_lines": "line_id BIGINT, store STRING, line STRING",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, by: str | None = None
) -> DataFrame:
    """Read an input table, repartitioning it if needed for jobs that parse or write JSON for every row."""
    return repartition_for_compute(read_input(spark, data_dir, name), by)


def repartition_for_compute(df: DataFrame, by: str | None = None) -> DataFrame:
    """Repartition a newly read table for CPU-intensive per-row processing.

    Parquet compresses so well that a table with only one or two splits can hold enough work for many cores. Such
    a table is hash-partitioned on `by`, which defaults to the first column. Larger tables are not shuffled.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) > num_cores:
        return df
    total_bytes = sum(get_file_size(spark, file) for file in files)
    num_tasks = min(num_cores, total_bytes // _BYTES_PER_TEXT_TASK)
    num_splits = max(len(files), total_bytes // _BYTES_PER_SPLIT + 1)
    return (
        df.repartition(num_tasks, by or df.columns[0])
        if num_tasks >= 2 * num_splits
        else df
    )


def get_input_glob(data_dir: str, name: str) -> str:
    """Return the table's path as a glob. File streams reject a single-file path but accept a glob matching it."""
    return f"{data_dir}/{{{name}.parquet}}"


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .parquet(get_input_glob(data_dir, name))
    )
