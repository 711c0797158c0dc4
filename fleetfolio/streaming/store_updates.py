"""Incremental updates to a document store from a stream of write requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetfolio.forms.requests import (
    apply_mutations,
    build_mutations,
    validate_write_requests,
    get_latest_mutations,
    get_rejected_requests,
    rejection_table,
)
from fleetfolio.forms.stores import StoreConfig
from fleetfolio.sources.tables import VersionedTable, hash_partitioner
from fleetfolio.streaming.sinks import for_each_batch


def start_store_updates(
    requests: DataFrame,
    store: StoreConfig,
    location: str,
    rejections: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply writes to the store at `location` in `seq` order, regardless of arrival order.

    A ledger table in the checkpoint directory tracks the latest write per attribute and the latest put or
    delete per item. Each batch upserts into it and recomputes the affected items, so a late request cannot
    overwrite a newer write or restore a deleted item. Invalid requests are appended to `rejections`.
    """
    spark = requests.sparkSession
    table = store.table(spark, location)
    ledger_schema = f"key {store.key_type}, name STRING, seq BIGINT, value STRING"
    ledger = VersionedTable(
        spark,
        f"{checkpoint}/ledger",
        ledger_schema,
        ["key", "name"],
        hash_partitioner("key"),
    )

    def apply_batch(batch: DataFrame, label: str) -> None:
        validated = validate_write_requests(batch, store).persist()
        try:
            rejection_table(spark, rejections).append(
                get_rejected_requests(validated), label
            )
            incoming = build_mutations(validated)
            existing = ledger.read(near=incoming).join(
                incoming.select("key").distinct(), "key", "left_semi"
            )
            latest_mutations = ledger.upsert(
                get_latest_mutations(incoming.unionByName(existing)), label
            )
            apply_mutations(latest_mutations, store, table, label)
        finally:
            validated.unpersist()

    return for_each_batch(
        requests.filter(requests["store"] == store.name),
        apply_batch,
        checkpoint,
        interval,
    )
