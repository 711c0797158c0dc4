"""Skew-tolerant running aggregates over ordered sequences of any length.

A window partitioned by key sends all of a key's rows to one task. This module range-partitions skewed keys into
consecutive slices and evaluates the window per slice. A small table of slice totals then carries the aggregates
across slice boundaries. The choice of boundaries affects load balancing but never the result.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetfolio.functions.columns import alias_columns
from fleetfolio.operators.joins import join_null_safe
from fleetfolio.session import get_shuffle_parallelism

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.fleetfolio.minSliceRows"
# Limits the number of boundaries in a plan, the sample size and the size of the broadcast table of slice totals.
MAX_SLICES = 20_000

_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 16
_SORTABLE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicePlan:
    """Partition keys, sort order and slice boundaries for a set of ordered sequences.

    Each value of `keys` defines one sequence, sorted by `order` ascending with nulls first. Each entry in `cuts`
    is a slice boundary: the key hash, and the key and order values at the boundary as JSON.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple[int, str]] = ()

    def is_cut(self) -> Column:
        """Return a predicate matching rows whose sequence is split into multiple slices."""
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({key_hash for key_hash, _ in self.cuts})
        )
        return F.expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, which is non-decreasing within a sequence."""
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        if not self.cuts:
            return df
        columns = [*self.keys, *self.order]
        bounds_json = F.lit(f"[{','.join(bound for _, bound in self.cuts)}]")
        bounds = F.sort_array(
            F.from_json(bounds_json, ArrayType(df.select(columns).schema))
        )
        df = df.withColumns(
            {"_cuts": bounds, "_place": F.when(self.is_cut(), F.struct(*columns))}
        )
        # Count the boundaries at or before the row by binary search. One projection per step keeps it in codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            probe = f"{SLICE_COLUMN} + {1 << bit}"
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"if(_place >= get(_cuts, {probe} - 1), {probe}, {SLICE_COLUMN})"
                ),
            )
        return df.drop("_cuts", "_place")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicePlan:
    """Detect skewed keys in `df` and choose boundaries that split them into slices of roughly equal size.

    Scans the key and order columns twice. The plan is valid for any table with these columns, so it can be built
    from a table that is cheap to scan and applied to a derived one. With no `keys`, the table is one sequence.
    """
    spark = df.sparkSession
    sort_keys = df.select(*keys, *order_by)
    row_count = sort_keys.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "4000"))
    num_slices = min(
        row_count // min_rows,
        _SLICES_PER_TASK * get_shuffle_parallelism(spark),
        MAX_SLICES,
    )
    if num_slices < 2:
        return SlicePlan(keys, order_by)

    sample_df = sort_keys.sample(
        min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / row_count), seed=0
    )
    samples = sample_df.select(
        F.expr(_key_hash_sql(keys)),
        F.to_json(F.struct(*sort_keys.columns), _SORTABLE_JSON_OPTIONS),
    ).collect()
    # Only values of the same type are comparable. Spark re-sorts the boundaries, so an approximate order is enough.
    samples.sort(
        key=lambda row: [
            (type(value).__name__, value) for value in json.loads(row[1]).values()
        ]
    )
    step = max(1, len(samples) // num_slices)
    bounds = samples[step::step]
    # A sequence with at least two boundaries is longer than one slice. Leave the others unsplit.
    bounds_per_key = Counter(key for key, _ in bounds)
    return SlicePlan(
        keys,
        order_by,
        [(key, bound) for key, bound in bounds if bounds_per_key[key] > 1 or not keys],
    )


def with_running_aggregates(
    df: DataFrame,
    plan: SlicePlan,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each sequence, excluding the current row.

    With no preceding value, a sum is 0 and a maximum is null. Sequences with multiple slices are read twice.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {**sums, **maxima}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    slice_keys = [*plan.keys, SLICE_COLUMN]
    sliced = plan.with_slice(df)

    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*plan.order)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    result = sliced.withColumns(
        {
            name: agg_funcs[name](value).over(slice_window)
            for name, value in measures.items()
        }
    )
    result = result.withColumns({name: F.zeroifnull(name) for name in sums})
    if not plan.cuts:
        return result.drop(SLICE_COLUMN)

    totals = {name: agg_funcs[name](value) for name, value in measures.items()}
    key_window = (
        Window.partitionBy(*plan.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_totals = F.struct(
        *alias_columns(
            {name: agg_funcs[name](name).over(key_window) for name in measures}
        )
    )
    carry_df = (
        sliced.filter(plan.is_cut())
        .groupBy(*slice_keys)
        .agg(*alias_columns(totals))
        .select(*slice_keys, preceding_totals.alias("_carry"))
    )
    carry = F.col("_carry")
    return (
        join_null_safe(result, F.broadcast(carry_df), slice_keys, "left")
        .withColumns({name: F.col(name) + F.zeroifnull(carry[name]) for name in sums})
        .withColumns({name: F.greatest(name, carry[name]) for name in maxima})
        .drop(SLICE_COLUMN, "_carry")
    )


def with_row_number(df: DataFrame, plan: SlicePlan, output_col: str) -> DataFrame:
    """Add consecutive 64-bit row numbers within each sequence, starting at 1."""
    return with_running_aggregates(df, plan, sums={output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_previous_non_null(
    df: DataFrame, plan: SlicePlan, output_col: str, value: Column
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of the sequence."""
    entry = F.when(value.isNotNull(), F.struct(*plan.order, value.alias("_value")))
    return with_running_aggregates(df, plan, maxima={output_col: entry}).withColumn(
        output_col, F.col(output_col)["_value"]
    )
