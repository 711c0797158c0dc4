"""Collapse consecutive rows into runs (gaps and islands), such as readings into sessions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.operators.ordered import SLICE_COLUMN, SlicePlan

PairwiseExpression = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RunSpec:
    """The conditions that define a run and the aggregates to compute over it. Callables receive rows as structs.

    Only rows that satisfy `member` belong to a run; any other row ends the current run. Two adjacent members
    are in the same run if `continues(previous, current)` is true. The columns in `sums` and `maxima` are aggregated
    over a run's rows, and each expression in `steps` is summed over its pairs of adjacent rows.
    """

    member: Callable[[Column], Column]
    continues: PairwiseExpression
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    steps: Mapping[str, PairwiseExpression] = field(default_factory=dict)


def collapse_runs(df: DataFrame, plan: SlicePlan, spec: RunSpec) -> DataFrame:
    """Return one row per maximal run, with its keys, `first` and `last` rows as structs, `length` and aggregates.

    Partial runs are computed within each slice. A second pass merges those that meet at a slice boundary, so a
    task handles at most two partial runs per slice of a long sequence. The order columns must uniquely identify
    each row within a sequence.
    """
    keys, order_by = list(plan.keys), list(plan.order)
    # Put the order columns first so that min and max of the struct give a run's first and last rows.
    row = F.struct(
        *order_by, *(name for name in df.columns if name not in keys + order_by)
    )
    first = F.col("first")

    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    neighbours = {
        "_before": F.lag(first).over(window),
        "_is_final": F.lead(SLICE_COLUMN).over(window).isNull(),
    }
    runs = (
        plan.with_slice(df)
        .select(*keys, SLICE_COLUMN, *order_by, row.alias("first"))
        .withColumns(neighbours)
    )
    runs = runs.withColumns(
        {
            "last": first,
            "length": F.lit(1),
            "_at_edge": F.col("_before").isNull() | F.col("_is_final"),
            **{name: first[name] for name in (*spec.sums, *spec.maxima)},
            **dict.fromkeys(spec.steps, F.lit(0.0)),
        }
    )
    # Keep non-member rows at slice boundaries: they stop the partial runs on either side from merging.
    runs = _merge_partial_runs(
        runs.filter(spec.member(first) | F.col("_at_edge")),
        [*keys, SLICE_COLUMN],
        order_by,
        spec,
    )

    if plan.cuts:
        # Runs that do not touch a slice boundary are complete, so each gets its own window partition.
        sort_keys = {name: first[name] for name in order_by}
        runs = runs.withColumns(sort_keys).withColumn(
            "_finished", F.when(~F.col("_at_edge"), F.struct(*order_by))
        )
        edge_window = Window.partitionBy(*keys, "_finished").orderBy(*order_by)
        previous = F.when(
            F.lag(SLICE_COLUMN).over(edge_window) != F.col(SLICE_COLUMN),
            F.lag("last").over(edge_window),
        )
        runs = _merge_partial_runs(
            runs.withColumn("_before", previous), [*keys, "_finished"], order_by, spec
        )

    measures = ["length", *spec.sums, *spec.maxima, *spec.steps]
    return runs.filter(spec.member(first)).select(*keys, "first", "last", *measures)


def _merge_partial_runs(
    runs: DataFrame, group_by: list[str], order_by: list[str], spec: RunSpec
) -> DataFrame:
    """Merge each partial run into the previous one if its first row continues from the row in `_before`."""
    previous, first = F.col("_before"), F.col("first")
    continues_run = (
        spec.member(previous) & spec.member(first) & spec.continues(previous, first)
    )
    continues_run = previous.isNotNull() & F.coalesce(continues_run, F.lit(False))
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    step_totals = {
        name: F.col(name) + F.when(continues_run, step(previous, first)).otherwise(0.0)
        for name, step in spec.steps.items()
    }
    return (
        runs.withColumns(
            {"_run": F.count_if(~continues_run).over(running_window), **step_totals}
        )
        .groupBy(*group_by, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in ("length", *spec.sums, *spec.steps)),
            *(F.max(name).alias(name) for name in ("_at_edge", *spec.maxima)),
        )
    )
