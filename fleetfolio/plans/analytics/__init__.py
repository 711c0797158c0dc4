"""Reports, estimates and models of fleet and charging station usage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.sources.inputs import read_input, read_repartitioned
from fleetfolio.telemetry import estimates, journeys, models, network, usage

ALTERNATIVE_RADIUS_KM = 3.0
# Models are trained on readings before this time and applied to readings after it.
TRAINING_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ev_readings")


def station_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and charging activity by station and day."""
    return usage.aggregate_daily_station_usage(_load_readings(spark, data_dir))


def charging_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly profile of the fleet's driving and charging activity."""
    return usage.build_weekly_profile(_load_readings(spark, data_dir))


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet usage by make, model and year, with subtotals."""
    return usage.build_fleet_rollup(_load_readings(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each driver's distance and speeds."""
    return usage.build_driver_scorecards(
        _load_readings(spark, data_dir), read_input(spark, data_dir, "driver_history")
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group charging readings into sessions with their charge gained and energy delivered."""
    return journeys.build_charging_sessions(_load_readings(spark, data_dir))


def battery_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's usable battery capacity from its charging sessions."""
    return journeys.estimate_battery_capacities(
        journeys.build_charging_sessions(_load_readings(spark, data_dir))
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group driving readings into trips with their start, end, distance and maximum speed."""
    return journeys.build_trips(_load_readings(spark, data_dir))


def station_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of vehicles charging concurrently at each station."""
    return journeys.compute_peak_concurrency(
        journeys.build_charging_sessions(_load_readings(spark, data_dir))
    )


def station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alternative stations within 3 km of each station."""
    return network.find_nearby_stations(
        _load_readings(spark, data_dir), ALTERNATIVE_RADIUS_KM
    )


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by vehicle flow between consecutive charging sessions."""
    return network.rank_stations(_load_readings(spark, data_dir))


def vehicle_driver_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vehicles linked by shared drivers."""
    return network.find_car_pools(_load_readings(spark, data_dir))


def approx_station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles and drivers per station."""
    return estimates.estimate_station_reach(_load_readings(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the lag between event time and arrival time."""
    return estimates.estimate_ingest_lag(
        read_repartitioned(spark, data_dir, "ev_messages")
    )


def approx_chatty_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicles that send at least 0.1% of all readings."""
    return estimates.find_heavy_hitter_vehicles(_load_readings(spark, data_dir))


def power_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vehicle model's power draw as a function of speed."""
    return models.fit_power_curves(_load_readings(spark, data_dir))


def charging_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict the charging flag from the other measures, and score the latest readings."""
    return models.predict_charging(_load_readings(spark, data_dir), TRAINING_CUTOFF)


def vehicle_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four segments by usage."""
    return models.cluster_vehicles_by_usage(_load_readings(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily number of vehicles charging at each station for the next week."""
    return models.forecast_demand(
        _load_readings(spark, data_dir), TRAINING_CUTOFF.date()
    )
