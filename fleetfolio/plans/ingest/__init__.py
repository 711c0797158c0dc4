"""Plans that ingest broker messages into bronze and silver, and replay readings to a topic."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.session import configure
from fleetfolio.sources.inputs import get_input_glob, read_input, read_repartitioned
from fleetfolio.sources.scratch import new_scratch_path
from fleetfolio.sources.topics import folder_topic, publish, read_messages
from fleetfolio.streaming.ingest import (
    migrate_legacy_tables,
    start_bronze,
    start_silver,
)
from fleetfolio.telemetry.events import decode_message_bodies, to_messages
from fleetfolio.telemetry.layers import (
    ALLOWED_LATENESS,
    backfill_bronze,
    bronze_table,
    rebuild_silver,
    silver_table,
)

# When the pipeline was stopped to load a backfill and add the cell temperature field.
MAINTENANCE_STOP_TIME = datetime(2025, 3, 21, tzinfo=UTC)
# Start times of the deduplication stream's scheduled runs, excluding the final run.
SCHEDULED_RUN_TIMES = (
    datetime(2025, 3, 19, 12, tzinfo=UTC),
    datetime(2025, 3, 21, 12, tzinfo=UTC),
)


def _split_message_log(messages: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split the log by enqueue time into consecutive batches: one before each cutoff, plus the remainder."""
    cutoff_filters = [
        F.lit(False),
        *(F.col("enqueued_at") < cutoff for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        messages.filter(before_end & ~before_start)
        for before_start, before_end in pairwise(cutoff_filters)
    ]


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every message into bronze without parsing it."""
    lake = new_scratch_path(configure(spark), "lake")
    topic = folder_topic(get_input_glob(data_dir, "ev_messages"))
    start_bronze(
        spark, topic, f"{lake}/bronze", f"{lake}/checkpoint"
    ).awaitTermination()
    return bronze_table(spark, f"{lake}/bronze").read()


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the bronze stream, append the backfill events, and resume the stream."""
    lake = new_scratch_path(spark, "lake")
    topic = folder_topic(f"{lake}/topic")
    bronze_path = f"{lake}/bronze"

    def publish_and_ingest(messages: DataFrame) -> None:
        publish(messages, topic)
        start_bronze(spark, topic, bronze_path, f"{lake}/checkpoint").awaitTermination()

    before_stop, after_stop = _split_message_log(
        read_input(spark, data_dir, "ev_messages"), MAINTENANCE_STOP_TIME
    )
    publish_and_ingest(before_stop)
    backfill_bronze(
        read_input(spark, data_dir, "ev_backfill"), bronze_path, "recovered"
    )
    publish_and_ingest(after_stop)
    return bronze_table(spark, bronze_path).read()


def broker_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a folder-backed topic at its latest offset, then ingest newly published messages into bronze."""
    lake = new_scratch_path(spark, "lake")
    topic = folder_topic(f"{lake}/topic")
    bronze_path = f"{lake}/bronze"
    query = start_bronze(
        spark,
        topic,
        bronze_path,
        f"{lake}/checkpoint",
        from_latest=True,
        interval="100 milliseconds",
    )
    try:
        publish(read_input(spark, data_dir, "ev_messages"), topic)
        query.processAllAvailable()
    finally:
        query.stop()
    return bronze_table(spark, bronze_path).read()


def _stream_to_silver(
    messages: DataFrame, lake: str, load_id: str, **stream_options
) -> None:
    spark = messages.sparkSession
    bronze_table(spark, f"{lake}/bronze").append(
        decode_message_bodies(messages), load_id
    )
    start_silver(
        spark,
        f"{lake}/bronze",
        f"{lake}/silver",
        f"{lake}/checkpoint",
        **stream_options,
    ).awaitTermination()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, correcting invalid values and filling missing ones."""
    lake = new_scratch_path(spark, "lake")
    _stream_to_silver(read_repartitioned(spark, data_dir, "ev_messages"), lake, "log")
    return silver_table(spark, f"{lake}/silver").read()


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated events into silver in three runs that share a watermark and deduplication state."""
    lake = new_scratch_path(spark, "lake")
    message_log = read_repartitioned(spark, data_dir, "ev_messages")
    for run_index, messages in enumerate(
        _split_message_log(message_log, *SCHEDULED_RUN_TIMES)
    ):
        _stream_to_silver(
            messages, lake, f"run-{run_index}", deduplicate_within=ALLOWED_LATENESS
        )
    return silver_table(spark, f"{lake}/silver").read()


def _build_evolved_silver(spark: SparkSession, data_dir: str) -> str:
    """Build a silver table, restarting its stream to add cell_temp_c, and return the table's location."""
    lake = new_scratch_path(spark, "lake")
    before_stop, after_stop = _split_message_log(
        read_repartitioned(spark, data_dir, "ev_messages"), MAINTENANCE_STOP_TIME
    )
    _stream_to_silver(before_stop, lake, "before")
    _stream_to_silver(after_stop, lake, "after", extra_fields={"cell_temp_c": "DOUBLE"})
    return f"{lake}/silver"


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the silver stream with the added field cell_temp_c, and read old and new rows together."""
    return silver_table(spark, _build_evolved_silver(spark, data_dir)).read()


def silver_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver after adding cell_temp_c to backfill that column for older events."""
    silver_path = _build_evolved_silver(spark, data_dir)
    rebuild_silver(
        read_repartitioned(spark, data_dir, "ev_messages"),
        read_input(spark, data_dir, "ev_backfill"),
        silver_path,
    )
    return silver_table(spark, silver_path).read()


def silver_adopt_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy ORC readings and JSON Lines backfill events into one silver table."""
    lake = new_scratch_path(spark, "lake")
    legacy_silver = silver_table(spark, f"{lake}/orc", "orc")
    legacy_bronze = bronze_table(spark, f"{lake}/json", "json")
    for name, table in (("ev_readings", legacy_silver), ("ev_backfill", legacy_bronze)):
        read_input(spark, data_dir, name).write.save(table.location, table.format)
    return migrate_legacy_tables(
        legacy_silver, legacy_bronze, f"{lake}/silver", f"{lake}/checkpoint"
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver in one batch from the message log and backfill, keeping the first arrival of each event."""
    messages = read_repartitioned(spark, data_dir, "ev_messages")
    backfill = read_input(spark, data_dir, "ev_backfill")
    return rebuild_silver(messages, backfill, new_scratch_path(spark, "silver"))


def telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings into a topic, and read the messages back."""
    topic = folder_topic(new_scratch_path(spark, "topic"))
    publish(
        to_messages(read_repartitioned(spark, data_dir, "ev_readings", by="timestamp")),
        topic,
    )
    key_columns = F.json_tuple("raw_json", "vehicle_id", "timestamp").alias(
        "vehicle_id", "wire_timestamp"
    )
    return decode_message_bodies(read_messages(spark, topic)).select(
        key_columns, F.col("raw_json").alias("message")
    )
