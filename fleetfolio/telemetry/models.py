"""Models trained on the readings: power curves, charging classification, usage clustering and demand forecasts."""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import (
    DAY,
    HOUR,
    clock_part,
    timestamp_literal,
    is_weekend,
    midnight,
    utc_date,
)
from fleetfolio.operators.fitting import (
    assign_clusters,
    fit_quadratics,
    evaluate_quadratic,
    with_tree_probability,
)
from fleetfolio.sources.scratch import stage
from fleetfolio.telemetry.events import UNKNOWN_STATION
from fleetfolio.telemetry.star import GRAIN, deduplicate_facts

MAX_PLAUSIBLE_SPEED_KMH = 200
CHARGING_FEATURES = ["speed_kmh", "soc", "power_kw", "distance_delta_km"]


def fit_power_curves(
    readings: DataFrame, speeds: tuple[int, ...] = (30, 60, 100), min_speeds: int = 10
) -> DataFrame:
    """Fit a least-squares quadratic of power draw against speed per make and model, and evaluate it at `speeds`.

    The fit uses distinct non-charging readings with positive power and a plausible positive speed. Models with
    fewer than `min_speeds` distinct speeds get no curve.
    """
    speed = F.col("speed_kmh")
    samples = (
        readings.filter(~F.col("is_charging") & (F.col("power_kw") > 0))
        .filter((speed > 0) & (speed <= MAX_PLAUSIBLE_SPEED_KMH))
        .select("vehicle_id", "timestamp", "make", "model", "speed_kmh", "power_kw")
        .distinct()
    )
    curves = fit_quadratics(
        samples, ["make", "model"], "speed_kmh", "power_kw", min_distinct=min_speeds
    )
    predictions = (
        evaluate_quadratic(F.col("curve"), kmh).alias(f"kw_at_{kmh}") for kmh in speeds
    )
    return curves.select(
        "make", "model", "samples", *predictions, F.col("rmse").alias("rmse_kw")
    )


def predict_charging(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict `p_charging` for facts at or after `cutoff`, using a decision tree trained on all earlier facts.

    A high probability on a non-charging fact suggests that the flag was missing and defaulted to false.
    """
    is_training = F.col("timestamp") < timestamp_literal(cutoff)
    training = deduplicate_facts(readings.filter(is_training))
    holdout = deduplicate_facts(readings.filter(~is_training))
    scored = with_tree_probability(
        holdout, training, CHARGING_FEATURES, "is_charging", "p_charging"
    )
    return scored.select(*GRAIN, "is_charging", "p_charging")


def cluster_vehicles_by_usage(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster vehicles that have driving readings by average speed and share of charging and night-time readings."""
    hour = clock_part("timestamp", HOUR, DAY)
    is_charging = F.col("is_charging")
    features = (
        readings.filter(not_null("vehicle_id", "timestamp"))
        .select("vehicle_id", "timestamp", "speed_kmh", "is_charging")
        .distinct()
        .groupBy("vehicle_id")
        .agg(
            F.avg(F.when(~is_charging, F.col("speed_kmh"))).alias("avg_speed_kmh"),
            F.avg(is_charging.cast("int")).alias("charging_share"),
            F.avg(((hour >= 22) | (hour < 6)).cast("int")).alias("night_share"),
        )
        .filter(not_null("avg_speed_kmh"))
    )
    return assign_clusters(features, features.columns[1:], num_clusters, "segment")


def forecast_demand(
    readings: DataFrame,
    start_date: date,
    half_life_days: float = 56.0,
    shrinkage: float = 8.0,
) -> DataFrame:
    """Forecast each station's daily count of charging vehicles for seven days from `start_date`, using all earlier days.

    A day's weight halves every `half_life_days`. On the ln(1 + demand) scale, a station's forecast is its weighted
    mean times the fleet's day-of-week factor. The station's weekday or weekend residual is added, shrunk as if
    `shrinkage` more days had zero residual. Days with no charging data for the whole fleet count as missing, not
    zero. `actual` and `week_before` are returned for comparison.
    """
    day, actual = F.col("event_date"), F.col("actual")
    demand = stage(
        readings.filter(F.col("is_charging") & (F.col("station_id") != UNKNOWN_STATION))
        .filter(F.col("timestamp") < midnight(F.lit(start_date + timedelta(days=7))))
        .groupBy("station_id", utc_date("timestamp").alias("event_date"))
        .agg(F.count_distinct("vehicle_id").alias("actual"))
    )
    history = demand.filter(day < start_date)
    weight = F.pow(0.5, F.datediff(F.lit(start_date), day) / half_life_days)
    weighted_level = weight * F.log1p(actual)
    by_weekday = (
        history.groupBy(day)
        .agg(F.sum(weighted_level).alias("level"))
        .groupBy(F.weekday(day))
    )
    weights, levels = fleet_totals = np.zeros((2, 7))
    for weekday, *sums in by_weekday.agg(F.sum(weight), F.sum("level")).collect():
        fleet_totals[:, weekday] = sums

    def build_forecast(weekday: int) -> Column:
        day_group, station_level = (
            (slice(5, 7), F.col("weekend"))
            if weekday >= 5
            else (slice(5), F.col("total") - F.col("weekend"))
        )
        share = F.zeroifnull(F.try_divide("total", F.lit(float(levels.sum()))))
        fleet_mean = (
            levels[weekday] / weights[weekday]
            if weights[weekday]
            else levels.sum() / (weights.sum() or 1)
        )
        residual = (station_level - share * float(levels[day_group].sum())) / float(
            weights[day_group].sum() + shrinkage
        )
        return F.greatest(
            F.expm1(share * float(fleet_mean) + residual), F.lit(0.0)
        ).alias("forecast")

    horizon = (start_date + timedelta(days=offset) for offset in range(7))
    forecasts = F.array(
        *(
            F.struct(F.lit(dt).alias("event_date"), build_forecast(dt.weekday()))
            for dt in horizon
        )
    )
    recent = demand.filter(day >= start_date - timedelta(days=7))
    keys = ["station_id", "event_date"]
    return (
        history.groupBy("station_id")
        .agg(
            F.sum(weighted_level).alias("total"),
            F.sum(weighted_level * is_weekend(day).cast("int")).alias("weekend"),
        )
        .select("station_id", F.inline(forecasts))
        .join(recent, keys, "left")
        .join(
            recent.select("station_id", day + 7, actual).toDF(*keys, "week_before"),
            keys,
            "left",
        )
        .select(
            *keys,
            *(F.zeroifnull(name).alias(name) for name in ("actual", "week_before")),
            "forecast",
        )
    )
