"""The end-to-end telemetry pipeline as a single job."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.sources.topics import Topic
from fleetfolio.streaming.ingest import start_bronze, start_silver
from fleetfolio.telemetry.gold import build_star
from fleetfolio.telemetry.layers import backfill_bronze, silver_table
from fleetfolio.telemetry.serving import serve_star, station_activity


def run_pipeline(
    spark: SparkSession,
    topic: Topic,
    lake: str,
    database: str,
    load_time: datetime,
    backfills: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Update the bronze, silver, gold and serving tables under `lake` and return the station activity report.

    `backfills` maps backfill names to batches of recovered events. Every layer is idempotent, so the job
    can be rerun after a failure at any stage.
    """
    bronze_path = f"{lake}/bronze"
    silver_path = f"{lake}/silver"
    for name, events in (backfills or {}).items():
        backfill_bronze(events, bronze_path, name)
    start_bronze(
        spark, topic, bronze_path, f"{lake}/checkpoints/bronze"
    ).awaitTermination()
    start_silver(
        spark, bronze_path, silver_path, f"{lake}/checkpoints/silver"
    ).awaitTermination()
    refresh_serving(
        silver_table(spark, silver_path).read(),
        f"{lake}/gold",
        f"{lake}/serving",
        database,
        load_time,
    )
    return station_activity(spark, database)


def refresh_serving(
    readings: DataFrame,
    gold: str,
    serving_path: str,
    database: str,
    load_time: datetime,
) -> None:
    """Load the gold tables and export them to the directories backing the external SQL tables.

    Rerunning a load, for example after a failure, neither loses nor duplicates driver history.
    """
    serve_star(build_star(readings, gold, load_time), serving_path, database)
