"""Approximate monitoring metrics from mergeable sketches, whose size does not grow with the row count."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    week_start,
)
from fleetfolio.session import get_shuffle_parallelism
from fleetfolio.telemetry.quality import extract_event_times

# 2^12 registers give a standard error of about 1.6%.
_HLL_PRECISION = 12
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def estimate_station_reach(readings: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and drivers per station and UTC week. All-time totals have a null `week_start`.

    The totals are unions of the weekly HyperLogLog sketches, so the readings are scanned only once.
    """
    id_columns = {"vehicles": "vehicle_id", "drivers": "driver_id"}
    # Hash the IDs because sketches ignore empty strings, which are valid IDs here.
    sketches = (
        F.hll_sketch_agg(
            F.when(not_null(column), F.xxhash64(column)), _HLL_PRECISION
        ).alias(name)
        for name, column in id_columns.items()
    )
    return (
        readings.filter(not_null("timestamp"))
        .groupBy("station_id", week_start("timestamp").alias("week"))
        .agg(F.count("*").alias("readings"), *sketches)
        .withColumn("week_start", F.explode(F.array("week", F.lit(None))))
        .groupBy("station_id", "week_start")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def estimate_ingest_lag(messages: DataFrame) -> DataFrame:
    """Estimate ingestion lag quantiles per arrival hour, with an exact count of messages over 10 minutes late."""
    lag = micros_between("timestamp", "enqueued_at")
    hourly_stats = (
        extract_event_times(messages)
        .groupBy(floor_time("enqueued_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag > to_micros(timedelta(minutes=10))).alias("over_10_minutes"),
            F.percentile_approx(
                lag, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {
        name: F.col("quantiles")[index] for index, name in enumerate(_LAG_QUANTILES)
    }
    return hourly_stats.withColumns(quantiles).drop("quantiles")


def find_heavy_hitter_vehicles(
    readings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every vehicle with at least `min_share` of the readings, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows, here under a quarter of
    `min_share`. Sketches are merged in two stages so that no task receives one from every input partition.
    """
    num_counters = math.ceil(16 / min_share)
    merge_group = F.spark_partition_id() % math.isqrt(
        get_shuffle_parallelism(readings.sparkSession)
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / min_share)})"
    )
    return (
        readings.filter(not_null("vehicle_id"))
        .withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(vehicle_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit("fleet"))
        .agg(top_k.alias("frequent"), F.sum("rows").alias("total_readings"))
        .select(F.inline("frequent").alias("vehicle_id", "readings"), "total_readings")
        .filter(F.col("readings") >= 0.75 * min_share * F.col("total_readings"))
    )
