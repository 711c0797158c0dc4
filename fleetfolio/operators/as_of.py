"""As-of (point-in-time) joins that match each event to the version valid at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import end_micros
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.ordered import (
    with_row_number,
    plan_slices,
    with_previous_non_null,
)
from fleetfolio.sources.scratch import stage, stage_with_metrics


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    validity: tuple[str, str],
    values: Sequence[str],
    max_array_versions: int = 256,
) -> DataFrame:
    """Add to each event the `values` of the version valid for its `key` at its `time`, or nulls if there is none.

    `validity` names the inclusive start column and the exclusive end column, which is null for an open version.
    Versions may overlap or leave gaps. If several are valid, the one with the greatest (start, *values) is used.

    Each event normally searches an array of its key's versions. A hot key, with more than `max_array_versions`, has
    its history flattened into a timeline instead, which is merged in time order with only that key's events.
    """
    start = F.unix_micros(validity[0])
    end = end_micros(validity[1])
    spans = versions.filter(not_null(key) & (start < end)).select(
        key,
        F.struct(start.alias("_start"), *values, end.alias("_end")).alias("_version"),
    )
    hot_keys = (
        spans.groupBy(key)
        .count()
        .filter(F.col("count") > max_array_versions)
        .select(key)
    )
    hot_keys, metrics = stage_with_metrics(hot_keys, keys=F.count("*"))
    timed_events = events.withColumn("_at", F.unix_micros(time))
    output_columns = [
        *events.columns,
        *(F.col("_version")[name].alias(name) for name in values),
    ]
    if not metrics["keys"]:
        return _join_via_version_arrays(timed_events, spans, key).select(output_columns)
    array_joined, timeline_joined = (
        join_fn(
            lookup(timed_events, hot_keys, [key], join_type),
            lookup(spans, hot_keys, [key], join_type),
            key,
        ).select(output_columns)
        for join_fn, join_type in (
            (_join_via_version_arrays, "left_anti"),
            (_join_via_timeline, "left_semi"),
        )
    )
    return array_joined.unionByName(timeline_joined)


def _join_via_version_arrays(
    events: DataFrame, spans: DataFrame, key: str
) -> DataFrame:
    event_time = F.col("_at")
    version_arrays = spans.groupBy(key).agg(
        F.collect_list("_version").alias("_versions")
    )
    valid_versions = F.filter(
        "_versions",
        lambda version: (version["_start"] <= event_time)
        & (event_time < version["_end"]),
    )
    return lookup(events, version_arrays, [key]).withColumn(
        "_version", F.array_max(valid_versions)
    )


def _join_via_timeline(events: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    transitions = _build_timeline(spans, key).select(
        key, "_at", F.struct("_version").alias("_turn")
    )
    # Transitions have a null `_tie`, so they sort before events with the same timestamp. Tied events are spread by hash.
    events = events.withColumn("_tie", F.xxhash64(*events.columns))
    merged = stage(events.unionByName(transitions, allowMissingColumns=True))
    merged = with_previous_non_null(
        merged, plan_slices(merged, [key], ["_at", "_tie"]), "_latest", F.col("_turn")
    )
    return merged.filter(not_null("_tie")).withColumn(
        "_version", F.col("_latest._version")
    )


def _build_timeline(spans: DataFrame, key: str) -> DataFrame:
    """Return the effective `_version`, or null, from each boundary `_at` where a version of the key starts or ends.

    Each key's boundaries are numbered in order. As in a segment tree, the range a version covers is split into
    aligned power-of-two blocks, and each boundary takes the greatest version among the blocks that contain it.
    This produces O(n log n) rows for n versions, however they overlap.
    """
    boundaries = stage(
        spans.select(
            key, F.explode(F.array("_version._start", "_version._end")).alias("_at")
        ).distinct()
    )
    boundaries = stage(
        with_row_number(boundaries, plan_slices(boundaries, [key], ["_at"]), "_number")
    )
    for bound in ("_start", "_end"):
        spans = lookup(
            spans.withColumn("_at", F.col("_version")[bound]), boundaries, [key, "_at"]
        )
        spans = spans.withColumnRenamed("_number", bound)

    def explode_levels(index_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(index_column)) - 1))

    def to_block_index(index: Column) -> Column:
        return F.call_function("shiftright", index, F.col("_level"))

    # The version fully covers blocks `low` to `high` - 1. Only the first and last can have a sibling outside that range.
    low = to_block_index(F.col("_start") - 1) + 1
    high = to_block_index(F.col("_end"))
    unpaired_blocks = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    block_keys = [key, "_level", "_block"]
    max_version = F.max("_version").alias("_version")
    version_blocks = (
        spans.withColumn("_level", explode_levels("_end"))
        .filter(low < high)
        .withColumn("_block", F.explode(unpaired_blocks))
    )
    boundary_blocks = boundaries.withColumn(
        "_level", explode_levels("_number")
    ).withColumn("_block", to_block_index(F.col("_number")))
    return (
        lookup(
            boundary_blocks,
            version_blocks.groupBy(*block_keys).agg(max_version),
            block_keys,
        )
        .groupBy(key, "_at")
        .agg(max_version)
    )
