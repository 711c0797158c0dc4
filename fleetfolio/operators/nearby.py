"""Spatial self-join to find pairs of geographic points within a given distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.joins import lookup
from fleetfolio.session import get_shuffle_parallelism

EARTH_RADIUS_KM = 6371.0
_GRID_CELL_COLUMNS = ["_x", "_y", "_z"]


def haversine_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance in km between two structs with `lat` and `lon` in degrees."""

    def haversine(name: str) -> Column:
        return F.pow(F.sin(F.radians(point_b[name] - point_a[name]) / 2), 2)

    cos_lat_product = F.cos(F.radians(point_a["lat"])) * F.cos(
        F.radians(point_b["lat"])
    )
    half_chord = F.sqrt(haversine("lat") + cos_lat_product * haversine("lon"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def find_pairs_within_radius(
    points: DataFrame, radius_km: float, points_per_shard: int = 512
) -> DataFrame:
    """Return all ordered pairs of distinct points at most `radius_km` apart as (`point`, `other`, `distance_km`).

    `points` must have `lat`, `lon` and a unique `id`; its rows are returned as structs. Points are indexed in a
    3D Cartesian grid, which avoids discontinuities at the poles and the antimeridian. Each point is compared only
    with points in cells that overlap its search radius. Dense cells are sharded across tasks to limit skew.
    """
    # The search radius as a chord length on the unit sphere, with a margin for floating-point error.
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-9
    lat = F.radians("point.lat")
    lon = F.radians("point.lon")
    axes = dict(
        zip(
            _GRID_CELL_COLUMNS,
            (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)),
        )
    )

    def to_cell(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * chord))

    probes = points.select(F.struct(*points.columns).alias("point"))
    indexed = probes.select(
        F.col("point").alias("other"),
        *(to_cell(axis).alias(name) for name, axis in axes.items())
    )
    for name, axis in axes.items():
        probes = probes.withColumn(
            name, F.explode(F.sequence(to_cell(axis - chord), to_cell(axis + chord)))
        )

    cells = indexed.groupBy(*_GRID_CELL_COLUMNS).agg(
        F.ceil(F.count("*") / points_per_shard).alias("_shards")
    )
    indexed = lookup(indexed, cells, _GRID_CELL_COLUMNS).withColumn(
        "_shard", F.pmod(F.xxhash64("other.id"), "_shards")
    )
    probes = (
        lookup(probes, cells, _GRID_CELL_COLUMNS)
        .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)))
        .repartition(
            get_shuffle_parallelism(points.sparkSession), *_GRID_CELL_COLUMNS, "_shard"
        )
    )
    point, other = F.col("point"), F.col("other")
    return (
        probes.join(indexed, [*_GRID_CELL_COLUMNS, "_shard"])
        .select(point, other, haversine_km(point, other).alias("distance_km"))
        .filter((point["id"] != other["id"]) & (F.col("distance_km") <= radius_km))
    )
