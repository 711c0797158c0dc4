"""SQL serving layer for the star schema: plain Parquet exports, external tables and data quality checks."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.columns import any_of
from fleetfolio.session import run_concurrently
from fleetfolio.sources.folders import prepare_replacement, qualify_path
from fleetfolio.sources.outputs import declare_table, is_table_registered
from fleetfolio.sources.scratch import stage
from fleetfolio.telemetry.gold import StarSchema

# Serving tables use their gold names unless overridden here.
SERVING_TABLE_NAMES = {"fact_trip": "fact_charging"}
WRITER_OPTIONS = {"dim_time": {"compression": "uncompressed"}}
FLAG_COLUMNS = {
    "dim_driver": "is_current",
    "dim_time": "is_weekend",
    "fact_charging": "is_charging",
}

# Maximum length, in characters, of each string column in the warehouse.
COLUMN_WIDTHS = {
    "vehicle_id": 50,
    "vin": 17,
    "make": 50,
    "model": 50,
    "driver_id": 50,
    "driver_name": 100,
    "station_id": 50,
    "station_name": 100,
}

# Foreign keys of the fact table, as (fact column, dimension table, dimension key).
FOREIGN_KEYS = [
    ("vehicle_id", "dim_vehicle", "vehicle_id"),
    ("station_id", "dim_station", "station_id"),
    ("driver_sk", "dim_driver", "surrogate_key"),
    ("time_sk", "dim_time", "surrogate_key"),
]

FACTS_WITH_DIMENSIONS_SQL = """
    SELECT f.timestamp, f.station_id, d.driver_id, f.vehicle_id, f.is_charging,
           d.driver_name, v.make, s.station_name, t.day_of_week, t.is_weekend
    FROM {database}.fact_charging f
    LEFT JOIN {database}.dim_time t ON f.time_sk = t.surrogate_key
    LEFT JOIN {database}.dim_vehicle v ON f.vehicle_id = v.vehicle_id
    LEFT JOIN {database}.dim_station s ON f.station_id = s.station_id
    LEFT JOIN {database}.dim_driver d ON f.driver_sk = d.surrogate_key
"""

STATION_ACTIVITY_SQL = """
    SELECT station_id, station_name, events, charging_events, distance_km
    FROM (
        SELECT station_id, count(*) AS events, sum(is_charging) AS charging_events,
               sum(distance_delta_km) AS distance_km
        FROM {database}.fact_charging
        GROUP BY station_id
    )
    JOIN {database}.dim_station USING (station_id)
"""

# Facts are aggregated before joining any dimension. `last_date` is the date of the driver's latest fact.
DRIVER_ACTIVITY_SQL = """
    WITH visits AS (
        SELECT driver_sk, vehicle_id, station_id, count(*) AS facts, max(timestamp) AS last_time,
               max_by(time_sk, timestamp) AS time_sk
        FROM {database}.fact_charging
        GROUP BY driver_sk, vehicle_id, station_id
    ), totals AS (
        SELECT driver_sk, sum(facts) AS facts, count(DISTINCT v.vehicle_id) AS vehicles,
               count(DISTINCT s.station_id) AS stations, max_by(time_sk, last_time) AS time_sk
        FROM visits f
        LEFT JOIN {database}.dim_vehicle v ON f.vehicle_id = v.vehicle_id
        LEFT JOIN {database}.dim_station s ON f.station_id = s.station_id
        GROUP BY driver_sk
    )
    SELECT driver_id, driver_name, effective_from, effective_to, is_current, zeroifnull(facts) AS facts,
           zeroifnull(vehicles) AS vehicles, zeroifnull(stations) AS stations, t.date AS last_date
    FROM {database}.dim_driver d
    LEFT JOIN (totals LEFT JOIN {database}.dim_time t ON time_sk = t.surrogate_key) ON driver_sk = d.surrogate_key
"""


def with_integer_flags(rows: DataFrame) -> DataFrame:
    """Cast boolean columns to 32-bit integers (0 or 1) for warehouse compatibility."""
    return rows.withColumns(
        {
            name: F.col(name).cast("int")
            for name, dtype in rows.dtypes
            if dtype == "boolean"
        }
    )


def export_star_schema(star: StarSchema, root: str) -> dict[str, DataFrame]:
    """Export each table as plain Parquet, replacing the contents of its fixed directory under `root`.

    All five are written before any directory is swapped. Returns the persisted exports, keyed by serving name.
    """
    spark = star.fact_trip.sparkSession
    serving_tables = {
        SERVING_TABLE_NAMES.get(name, name): with_integer_flags(df)
        for name, df in star.tables().items()
    }
    write_tasks = (
        partial(prepare_replacement, df, root, name, **WRITER_OPTIONS.get(name, {}))
        for name, df in serving_tables.items()
    )
    for swap in run_concurrently(spark, write_tasks):
        swap()
    return {
        name: spark.read.schema(df.schema).parquet(f"{root}/{name}")
        for name, df in serving_tables.items()
    }


def summarise_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """Return each export's row count and flag column sum, for reconciliation with the warehouse."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        flag_column = FLAG_COLUMNS.get(name)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(flag_column).cast("string").alias("flag_column"),
            (
                F.zeroifnull(F.sum(flag_column))
                if flag_column
                else F.lit(None).cast("long")
            ).alias("flag_sum"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_table(name, df) for name, df in exports.items()),
    )


def _quote_identifier(database: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in database.split("."))


def serve_star(star: StarSchema, root: str, database: str) -> None:
    """Export the star schema and register any external tables that `database` lacks for these directories.

    Export paths are fixed, so a table registered once also serves every later export.
    """
    spark = star.fact_trip.sparkSession
    exports = export_star_schema(star, root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{root}}",
        root=qualify_path(spark, root),
    )
    for name, df in exports.items():
        table = f"{_quote_identifier(database)}.{name}"
        path = f"{root}/{name}"
        if is_table_registered(spark, table, path, df.schema):
            spark.catalog.refreshTable(table)
        else:
            declare_table(spark, table, path, df.schema)


def register_external_tables(
    spark: SparkSession, root: str, database: str, names: Iterable[str]
) -> None:
    """Drop and recreate the named external tables with the schema of their files, leaving the files unchanged."""
    for name in names:
        path = f"{root}/{name}"
        declare_table(
            spark,
            f"{_quote_identifier(database)}.{name}",
            path,
            spark.read.parquet(path).schema,
        )


def query_driver_activity(spark: SparkSession, database: str) -> DataFrame:
    """Return the fact, vehicle and station counts and last activity date for each driver version."""
    return spark.sql(DRIVER_ACTIVITY_SQL.format(database=_quote_identifier(database)))


def query_facts_with_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """Return the serving fact table joined to its four dimensions."""
    return spark.sql(
        FACTS_WITH_DIMENSIONS_SQL.format(database=_quote_identifier(database))
    )


def station_activity(spark: SparkSession, database: str) -> DataFrame:
    """Return each station's event count, charging event count and total distance from the serving tables."""
    return spark.sql(STATION_ACTIVITY_SQL.format(database=_quote_identifier(database)))


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """For each foreign key, count the facts that match no dimension row (`orphans`) or several (`ambiguous`).

    Parquet tables can't enforce constraints, so this measures violations instead. `null_keys` are not violations.
    """
    fact_keys = stage(star.fact_trip.select([column for column, _, _ in FOREIGN_KEYS]))

    def check_foreign_key(column: str, dimension: str, key: str) -> DataFrame:
        fact_counts = fact_keys.groupBy(column).agg(F.count("*").alias("facts"))
        dim_counts = (
            star.tables()[dimension]
            .groupBy(F.col(key).alias(column))
            .agg(F.count("*").alias("targets"))
        )
        conditions = {
            "facts": F.lit(True),
            "null_keys": F.col(column).isNull(),
            "orphans": F.col(column).isNotNull() & F.col("targets").isNull(),
            "ambiguous": F.col("targets") > 1,
        }
        return fact_counts.join(dim_counts, column, "left").agg(
            F.lit(column).alias("fact_column"),
            F.lit(dimension).alias("dimension"),
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col("facts")))).alias(name)
                for name, condition in conditions.items()
            ),
        )

    return reduce(
        DataFrame.unionByName,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def find_width_violations(
    readings: DataFrame, widths: Mapping[str, int] = COLUMN_WIDTHS
) -> DataFrame:
    """Return the distinct strings that exceed their warehouse column width, with a reading count for each."""
    max_length = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))[
        F.col("column_name")
    ]
    return (
        readings.filter(
            any_of(F.length(name) > width for name, width in widths.items())
        )
        .unpivot([], list(widths), "column_name", "text_value")
        .withColumns({"chars": F.length("text_value"), "max_chars": max_length})
        .filter(F.col("chars") > F.col("max_chars"))
        .groupBy("column_name", "text_value", "chars", "max_chars")
        .agg(F.count("*").alias("readings"))
    )
