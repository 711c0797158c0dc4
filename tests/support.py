"""Helpers for building inputs and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetfolio.session import temporary_settings
from fleetfolio.sources.inputs import EVENT_FIELDS, SCHEMAS
from fleetfolio.sources.scratch import stage

START = datetime(2025, 3, 3, 8, tzinfo=UTC)

# A synthetic reading that passes through every cleaning rule unchanged.
DEFAULT_READING = {
    "vehicle_id": "v1",
    "vin": "VIN1",
    "make": "Make",
    "model": "Model",
    "year": 2022,
    "battery_kwh": 75,
    "odo_km": 1000.0,
    "driver_id": "d1",
    "driver_name": "Name",
    "station_id": "s1",
    "station_name": "Station",
    "station_power_kw": 150,
    "station_lat": 44.0,
    "station_lon": 0.5,
    "timestamp": START,
    "speed_kmh": 30.0,
    "soc": 60,
    "power_kw": 10.0,
    "distance_delta_km": 0.5,
    "is_charging": False,
}


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def create_readings_df(spark, *overrides):
    """Create a DataFrame with one reading per dict of overrides to DEFAULT_READING."""
    rows = [
        tuple({**DEFAULT_READING, **override}[name] for name in EVENT_FIELDS)
        for override in overrides
    ]
    return spark.createDataFrame(rows, SCHEMAS["ev_readings"])


def create_bulk_readings_df(spark, minutes, *overrides):
    """Create a staged DataFrame with one default reading per minute, plus one reading per dict of overrides."""
    df = create_readings_df(spark, {}).withColumn(
        "minute", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
    )
    df = df.withColumn(
        "timestamp",
        F.timestamp_seconds(F.unix_seconds("timestamp") + 60 * F.col("minute")),
    )
    return stage(
        df.drop("minute").unionByName(create_readings_df(spark, *overrides)).coalesce(1)
    )


def build_message_body(**overrides):
    return json.dumps(
        {**DEFAULT_READING, **overrides},
        default=lambda ts: ts.replace(tzinfo=None).isoformat(),
    )


def create_messages_df(spark, *bodies, first_seq=1):
    rows = [
        (seq, START, body.encode() if isinstance(body, str) else body)
        for seq, body in enumerate(bodies, first_seq)
    ]
    return spark.createDataFrame(rows, SCHEMAS["ev_messages"])


def create_table_df(spark, table_name, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps normalized to UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def count_shuffled_rows(df, column):
    """Execute a DataFrame and count the records written by all shuffles whose schema includes `column`."""

    def count_shuffle_records(node):
        children = node.children()
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def read_input_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, [tuple(map(_to_utc, row)) for row in result.fetchall()]


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_rows_equal(df, expected):
    """Assert that the DataFrame's rows match the `expected` tuples, ignoring row order."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
