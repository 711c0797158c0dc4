"""Proximity and graph analysis of stations, vehicles and drivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.operators.graphs import connected_components, page_rank
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.nearby import find_pairs_within_radius
from fleetfolio.operators.ordered import plan_slices, with_previous_non_null
from fleetfolio.sources.scratch import stage
from fleetfolio.telemetry.events import UNKNOWN_STATION
from fleetfolio.telemetry.star import get_latest_attributes


def find_nearby_stations(readings: DataFrame, radius_km: float) -> DataFrame:
    """For each station with valid coordinates, return the others within `radius_km`, or one row of nulls if none.

    Cleaning fills missing coordinates with zero, so readings with a zero coordinate are ignored.
    """
    lat = F.abs("station_lat")
    lon = F.abs("station_lon")
    has_valid_coordinates = (lat > 0) & (lat <= 90) & (lon > 0) & (lon <= 180)
    valid_readings = readings.filter(
        (F.col("station_id") != UNKNOWN_STATION) & has_valid_coordinates
    )
    latest = get_latest_attributes(
        valid_readings,
        ["station_id"],
        ["station_lat", "station_lon", "station_power_kw"],
    )
    stations = stage(latest.toDF("id", "lat", "lon", "power_kw"))
    pairs = find_pairs_within_radius(stations, radius_km).selectExpr(
        "point.id AS station_id",
        "other.id AS other_station_id",
        "distance_km",
        "other.power_kw AS other_power_kw",
    )
    return stations.select(F.col("id").alias("station_id")).join(
        pairs, "station_id", "left"
    )


def rank_stations(readings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over vehicle transitions between consecutive charging stations."""
    charging = readings.filter(
        F.col("is_charging")
        & not_null("vehicle_id", "timestamp")
        & (F.col("station_id") != UNKNOWN_STATION)
    ).select("vehicle_id", "timestamp", F.col("station_id").alias("target"))
    slice_plan = plan_slices(charging, ["vehicle_id"], ["timestamp", "target"])
    edges = with_previous_non_null(
        charging.distinct(), slice_plan, "source", F.col("target")
    )
    # Self-loops get zero weight, but are kept so that their stations still appear as nodes.
    edges = stage(
        edges.groupBy("source", "target").agg(
            F.count_if(F.col("source") != F.col("target")).alias("weight")
        )
    )
    stations = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .filter(not_null("node"))
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
                "moves_in"
            ),
            F.sum(F.when(F.col("end") == "source", F.col("weight")).otherwise(0)).alias(
                "moves_out"
            ),
        )
    )
    scores = page_rank(stations, edges.filter(F.col("weight") > 0), iterations)
    return stations.join(scores, "node").withColumnRenamed("node", "station_id")


def find_car_pools(readings: DataFrame) -> DataFrame:
    """Assign vehicles to pools: connected components of the vehicle-driver graph, keyed by minimum vehicle ID."""
    # Prefixes prevent collisions between vehicle and driver IDs, and sort all vehicles before all drivers.
    vehicle_prefix = F.lit("0")
    driver_prefix = F.lit("1")
    edges = stage(
        readings.filter(F.col("vehicle_id") != "")
        .select("vehicle_id", F.nullif("driver_id", F.lit("")).alias("driver_id"))
        .distinct()
        .select(
            F.concat(vehicle_prefix, "vehicle_id").alias("node"),
            F.concat(driver_prefix, "driver_id").alias("other"),
        )
    )
    singletons = edges.select("node", F.col("node").alias("component"))
    members = (
        connected_components(edges)
        .unionByName(singletons)
        .groupBy("node")
        .agg(F.min("component").alias("pool"))
    )
    is_vehicle = F.col("node").startswith(vehicle_prefix)
    pool_sizes = members.groupBy("pool").agg(
        F.count_if(is_vehicle).alias("pool_vehicles"),
        F.count_if(~is_vehicle).alias("pool_drivers"),
    )
    return lookup(members.filter(is_vehicle), pool_sizes, ["pool"]).selectExpr(
        "substr(node, 2) AS vehicle_id",
        "substr(pool, 2) AS pool_id",
        "pool_vehicles",
        "pool_drivers",
    )
