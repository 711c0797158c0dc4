"""Usage reports over the facts, by station, time of week, vehicle model and driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import calendar_parts, utc_date
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.quantiles import exact_percentiles
from fleetfolio.sources.scratch import stage
from fleetfolio.telemetry.events import UNKNOWN_STATION
from fleetfolio.telemetry.star import (
    get_current_drivers,
    deduplicate_facts,
    get_latest_attributes,
)


def _when_charging(column: Column | str) -> Column:
    return F.when(
        F.col("is_charging"), F.col(column) if isinstance(column, str) else column
    )


def aggregate_daily_station_usage(readings: DataFrame) -> DataFrame:
    """Aggregate traffic and charging metrics by station and UTC date, with each station's latest name and power."""
    group_keys = ["station_id", "event_date"]
    attributes = ["station_name", "station_power_kw"]
    usage_df = (
        deduplicate_facts(readings)
        .withColumn("event_date", utc_date("timestamp"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("events"),
            F.sum("distance_delta_km").alias("distance_km"),
            F.count_if("is_charging").alias("charging_events"),
            F.count_distinct(_when_charging("vehicle_id")).alias("vehicles_charged"),
            F.avg(_when_charging("power_kw")).alias("avg_charging_kw"),
        )
    )
    stations_df = get_latest_attributes(readings, ["station_id"], attributes)
    return lookup(usage_df, stations_df, ["station_id"]).select(
        *group_keys, *attributes, *usage_df.columns[len(group_keys) :]
    )


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Aggregate driving and charging metrics by UTC day of week and hour across all weeks."""
    calendar_columns = calendar_parts("timestamp")
    known_station = F.nullif("station_id", F.lit(UNKNOWN_STATION))
    return (
        deduplicate_facts(readings.filter(not_null("timestamp")))
        .groupBy(
            *(
                calendar_columns[name].alias(name)
                for name in ("day_of_week", "hour", "is_weekend")
            )
        )
        .agg(
            F.count("*").alias("events"),
            F.avg(F.col("is_charging").cast("int")).alias("charging_share"),
            F.count_distinct(_when_charging(known_station)).alias("stations_in_use"),
            F.avg(_when_charging("power_kw")).alias("avg_charging_kw"),
            F.avg(F.when(~F.col("is_charging"), F.col("speed_kmh"))).alias(
                "avg_speed_kmh"
            ),
        )
    )


def build_fleet_rollup(readings: DataFrame) -> DataFrame:
    """Roll up usage by make, model and year (`level` 3), with subtotals and a fleet grand total (level 0).

    All of a vehicle's usage is assigned to its latest attributes, so facts are pre-aggregated per vehicle.
    """
    rollup_columns = ["make", "model", "year"]
    readings = readings.filter(not_null("vehicle_id"))
    aggregations = {
        "events": F.count("*"),
        "charging_events": F.count_if("is_charging"),
        "distance_km": F.sum("distance_delta_km"),
    }
    vehicle_totals_df = (
        deduplicate_facts(readings)
        .groupBy("vehicle_id")
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.sum("soc").alias("soc"),
        )
    )
    return (
        vehicle_totals_df.join(
            get_latest_attributes(readings, ["vehicle_id"], ["vin", *rollup_columns]),
            "vehicle_id",
        )
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("vehicles"),
            *(F.sum(name).alias(name) for name in aggregations),
            (F.sum("soc") / F.sum("events")).alias("avg_soc"),
        )
        .select("level", *rollup_columns, "vehicles", *aggregations, "avg_soc")
    )


def build_driver_scorecards(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Return each driver's current name with distance, activity and exact speed percentiles while not charging."""
    driving_df = stage(
        deduplicate_facts(readings.filter(not_null("driver_id")))
        .filter(~F.col("is_charging"))
        .select(
            "driver_id",
            "vehicle_id",
            utc_date("timestamp").alias("date"),
            "speed_kmh",
            "distance_delta_km",
        )
    )
    activity_df = driving_df.groupBy("driver_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("date").alias("active_days"),
        F.sum("distance_delta_km").alias("distance_km"),
    )
    percentiles = {"median_speed_kmh": 50, "p95_speed_kmh": 95}
    return (
        activity_df.join(
            exact_percentiles(driving_df, ["driver_id"], "speed_kmh", percentiles),
            "driver_id",
        )
        .join(get_current_drivers(history), "driver_id", "left")
        .select("driver_id", "driver_name", *activity_df.columns[1:], *percentiles)
    )
