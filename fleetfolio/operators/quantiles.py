"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.operators.joins import join_null_safe
from fleetfolio.operators.ordered import with_running_aggregates, plan_slices


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at rank ceil(n * p / 100) among n sorted non-null values.

    Spark's built-in exact percentile holds all of a group's distinct values in one task's memory. This
    uses cumulative counts over a distributed histogram instead. `df` is scanned several times.
    """
    df = df.filter(not_null(column))
    histogram = df.groupBy(*keys, column).agg(F.count("*").alias("_count"))
    ranked = with_running_aggregates(
        histogram, plan_slices(df, keys, [column]), sums={"_below": F.col("_count")}
    )
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    scaled_rank = (F.col("_below") + F.col("_count")) * 100
    return (
        join_null_safe(ranked, group_sizes, keys, "inner")
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    F.when(scaled_rank >= F.col("_size") * percentile, F.col(column))
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
