"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetfolio.functions.columns import alias_columns
from fleetfolio.session import is_local_mode
from fleetfolio.sources.folders import make_temporary_folder, resolve_hadoop_path

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    return make_temporary_folder(spark, shared)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused location under spark.checkpoint.dir that lasts until the application ends."""
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared = tempfile.gettempdir()
    return f"{_get_scratch_root(spark, shared)}/{label}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read them back, truncating lineage and giving the planner their actual size."""
    location = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(location)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    _staged_folders[staged_df] = location
    return staged_df


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the folders that `stage` created for these DataFrames. Queries that depend on them can no longer run."""
    for df in staged_dfs:
        file_system, path = resolve_hadoop_path(
            df.sparkSession, _staged_folders.pop(df)
        )
        file_system.delete(path, True)


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return stage(rows.observe(observation, *alias_columns(aggregates))), observation.get
