"""Select one row per key. Map-side aggregation means a hot key shuffles only one row per task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_rest: bool,
) -> DataFrame:
    other_cols = [
        name for name in df.columns if keep_rest and name not in (*keys, *order_by)
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*")


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep_rest: bool = False
) -> DataFrame:
    """Return the lexicographic maximum of the `order_by` columns for each key, with nulls sorting lowest.

    Null keys form their own group. With `keep_rest`, the selected row's remaining columns are included.
    """
    return _select_extreme_per_key(F.max, df, keys, order_by, keep_rest)


def min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep_rest: bool = False
) -> DataFrame:
    """Return the lexicographic minimum of the `order_by` columns for each key. See `max_per_key`."""
    return _select_extreme_per_key(F.min, df, keys, order_by, keep_rest)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or state.

    Streaming deduplication has no map-side step, so without this every duplicate of a hot key
    would be shuffled to the single task that holds that key's state.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )["_row_min"]
            yield batch.take(np.sort(first_indices.to_numpy()))

    return df.mapInArrow(keep_first_per_key, df.schema)
