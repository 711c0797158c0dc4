"""Equi-joins for dirty and skewed keys. No broadcast hints are used: Spark picks the strategy from table sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import all_of, not_null


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to the lookup `table`, tolerating skewed join keys. Null keys never match.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle.
    A plain join to a table just grouped by the key would reuse that partitioning and prevent the split. The
    null-safe comparison hashes differently, so it always gets its own shuffle.
    """
    return join_null_safe(df, table.filter(not_null(*keys)), keys, how)


def find_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `children` that violate the foreign key. As in SQL, a null key is not a violation."""
    return lookup(
        children.filter(not_null(*keys)),
        parents.select(*keys).distinct(),
        keys,
        "left_anti",
    )
