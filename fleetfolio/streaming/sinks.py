"""Streaming sinks that write micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetfolio.session import is_local_mode, temporary_settings
from fleetfolio.sources.folders import make_folder, list_visible_names
from fleetfolio.sources.tables import AppendTable, VersionedTable, get_source_snapshots

# Defaults for the library's streaming queries, applied unless already set on the session.
DEFAULT_QUERY_SETTINGS = {
    # Use RocksDB so that state that never expires is not limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# No query here has multiple stateful operators. Disallowing them filters late events by the current watermark rather
# than the previous batch's, so no empty batch is needed to advance it. This affects results, so it is always set.
REQUIRED_QUERY_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def _get_query_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(DEFAULT_QUERY_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    } | REQUIRED_QUERY_SETTINGS


def _check_source_not_replaced(stream: DataFrame, checkpoint: str) -> None:
    """Raise if a source table was replaced, since a resumed stream would reprocess old rows from the new files."""
    spark = stream.sparkSession
    marker_folder = f"{checkpoint}/follows"
    source_version = "+".join(get_source_snapshots(stream)) or "original"
    if list_visible_names(spark, marker_folder) not in ([], [source_version]):
        raise ValueError(
            f"the source was rebuilt since {checkpoint} began; start over with a new one and a new output"
        )
    make_folder(spark, f"{marker_folder}/{source_version}")


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and a label that serves as its idempotency key across replays.

    The label includes the query ID, which is stored in the checkpoint, so multiple streams can share a table.
    """

    def write_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the streaming query id is not visible; PYSPARK_PIN_THREAD must not be false"
            )
        write_batch(batch, f"{query_id}-{batch_id}")

    _check_source_not_replaced(stream, checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(write_with_label)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # A query copies the session settings at startup, so they can be restored afterwards.
    with temporary_settings(
        stream.sparkSession, _get_query_settings(stream.sparkSession)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def _force_evaluation(batch: DataFrame) -> None:
    """Evaluate an already written batch, because stateful operators only commit their state when executed."""
    batch.write.format("noop").mode("append").save()


def append_to(
    stream: DataFrame, table: AppendTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    def append_batch(batch: DataFrame, label: str) -> None:
        if not table.append(batch, label):
            _force_evaluation(batch)

    table.create()
    return for_each_batch(stream, append_batch, checkpoint, interval)


def upsert_into(
    stream: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`, writing only the rows that each batch changed."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if table.change_set(label):
            _force_evaluation(batch)
        else:
            table.upsert(batch, label)

    return for_each_batch(
        stream, upsert_batch, checkpoint, interval, output_mode="update"
    )


def merge_into(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge it into `table`, using the table itself as the only state.

    `compute_changes(stored, aggregated)` receives only the stored partitions affected by the aggregated batch.
    """

    def merge_batch(batch: DataFrame, label: str) -> None:
        aggregated = aggregate_batch(batch).persist()
        try:
            table.upsert(
                compute_changes(table.read(near=aggregated), aggregated), label
            )
        finally:
            aggregated.unpersist()

    return for_each_batch(stream, merge_batch, checkpoint, interval)
