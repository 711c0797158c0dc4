"""Surrogate key generation for new table rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 16_384


def get_max_key(table: DataFrame, key_col: str) -> Column:
    """Return a scalar subquery for the maximum existing key, or 0 if there is none."""
    return table.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()


def with_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], offset: Column | int = 0
) -> DataFrame:
    """Assign unique, deterministic surrogate keys greater than `offset` to rows with distinct `natural_key` values.

    Rows are hashed into buckets and numbered within each bucket, and the buckets' keys are interleaved.
    This avoids a global sort, and a load consumes a key range only slightly larger than its row count.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_NUM_HASH_BUCKETS))
    index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("long")
        - 1
    )
    return df.withColumn(key_col, index * _NUM_HASH_BUCKETS + bucket + 1).withColumn(
        key_col, F.col(key_col) + offset
    )
