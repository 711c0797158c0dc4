"""Plans that sync, read, write, search and profile the form stores."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.forms import (
    inventory,
    pipeline,
    requests,
    responses,
    search,
    sync,
    transfer,
)
from fleetfolio.forms.stores import BY_CODE, BY_ID, STORES, StoreConfig
from fleetfolio.session import run_concurrently
from fleetfolio.sources.inputs import read_input, read_repartitioned
from fleetfolio.sources.scratch import new_scratch_path
from fleetfolio.sources.tables import replace_table

# Predefined searches: an attachment, and a URL in the notes and reports under one parent form.
SEARCH_ATTACHMENT = "F_20473.pdf"
SEARCH_URL = "https://media.example/play?v=k7Qz&n=3"
CHILD_TYPES = ("note", "report")
PARENT_FORM_ID = 48260
PAGE_SIZE = 600
MATCHES_PER_SEGMENT = 20_000

COMMON_ATTRIBUTES_SCHEMA = (
    "code_synchronisations STRING, type STRING, parent_form_id BIGINT, account_name STRING, status STRING, "
    "is_locked BOOLEAN, created_at TIMESTAMP, amount DOUBLE"
)


def _read_items_for_lookup(
    spark: SparkSession, data_dir: str, store: StoreConfig
) -> DataFrame:
    """Read a store's items for key lookups."""
    return read_input(spark, data_dir, f"forms_by_{store.name}")


def _read_items_for_scan(
    spark: SparkSession, data_dir: str, store: StoreConfig
) -> DataFrame:
    """Read a store's items for a full scan, repartitioning if needed."""
    return read_repartitioned(spark, data_dir, f"forms_by_{store.name}")


def _read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned(spark, data_dir, "form_listings"), read_input(
        spark, data_dir, "form_details"
    )


def _load_store(spark: SparkSession, data_dir: str, store: StoreConfig) -> str:
    """Load a store's export into a new writable table and return its location."""
    table = store.table(spark, new_scratch_path(spark, f"store-{store.name}"))
    table.replace(_read_items_for_lookup(spark, data_dir, store))
    return table.location


def _apply_store_requests(
    spark: SparkSession, data_dir: str, store: StoreConfig, op: str | None = None
) -> DataFrame:
    request_log = read_repartitioned(spark, data_dir, "form_requests")
    request_log = request_log.filter(F.col("op") == op) if op else request_log
    location = _load_store(spark, data_dir, store)
    return requests.apply_requests(
        request_log, store, location, new_scratch_path(spark, "rejections")
    )


def _union_store_results(
    spark: SparkSession, job: Callable[[StoreConfig], DataFrame]
) -> DataFrame:
    by_code, by_id = run_concurrently(
        spark, [partial(job, BY_CODE), partial(job, BY_ID)]
    )
    return by_code.unionByName(by_id)


def forms_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all listed forms and their templates to the store keyed by code."""
    location = _load_store(spark, data_dir, BY_CODE)
    return sync.sync_forms(
        *_read_responses(spark, data_dir), location, new_scratch_path(spark, "skipped")
    )


def forms_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items a sync would insert, replace or leave unchanged."""
    return sync.preview_sync(
        *_read_responses(spark, data_dir),
        _read_items_for_lookup(spark, data_dir, BY_CODE),
    )


def forms_listing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed form passes sync validation and has a matching template."""
    return sync.validate_listings(*_read_responses(spark, data_dir))


def forms_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service endpoint's usable and failed responses per day."""
    listings, details = _read_responses(spark, data_dir)
    pages = read_repartitioned(spark, data_dir, "form_search_pages")
    return (
        responses.count_daily_outcomes(
            listings, "listing", responses.parse_listing_forms()
        )
        .unionByName(
            responses.count_daily_outcomes(
                details, "detail", responses.parse_detail_template()
            )
        )
        .unionByName(
            responses.count_daily_outcomes(
                pages, "search", responses.parse_page_documents()
            )
        )
    )


def forms_filter_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of notes and reports under the parent form."""
    pages = read_repartitioned(spark, data_dir, "form_search_pages")
    return responses.list_children(pages, CHILD_TYPES, PARENT_FORM_ID, PAGE_SIZE)


def forms_get_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all lookups by code."""
    request_log = read_input(spark, data_dir, "form_requests")
    return requests.process_get_requests(
        request_log, _read_items_for_lookup(spark, data_dir, BY_CODE), BY_CODE
    ).withColumnRenamed("key", "item_key")


def forms_get_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all lookups by ID, parsing each requested key as an integer."""
    request_log = read_input(spark, data_dir, "form_requests")
    return requests.process_get_requests(
        request_log, _read_items_for_lookup(spark, data_dir, BY_ID), BY_ID
    ).withColumnRenamed("key", "form_id")


def forms_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole documents into the store keyed by code."""
    return _apply_store_requests(spark, data_dir, BY_CODE, "put")


def forms_set_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set individual attributes in the store keyed by code."""
    return _apply_store_requests(spark, data_dir, BY_CODE, "update")


def forms_patch_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge string attributes into documents in the store keyed by ID."""
    return _apply_store_requests(spark, data_dir, BY_ID, "update")


def forms_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests to both stores and return the remaining documents."""
    return _union_store_results(
        spark,
        lambda store: store.labelled(
            _apply_store_requests(spark, data_dir, store, "delete"), "attrs"
        ),
    )


def forms_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all put, update and delete requests to the store keyed by code."""
    return _apply_store_requests(spark, data_dir, BY_CODE)


def forms_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each store's write requests, counting accepted writes and rejections by reason."""
    request_log = read_repartitioned(spark, data_dir, "form_requests")
    return _union_store_results(spark, partial(requests.write_outcomes, request_log))


def forms_store_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the stored forms whose fields reference the attachment."""
    return search.search_store(
        _read_items_for_scan(spark, data_dir, BY_ID),
        SEARCH_ATTACHMENT,
        new_scratch_path(spark, "matches"),
    ).matches


def forms_api_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the listed notes and reports whose sections contain the URL."""
    pages = read_repartitioned(spark, data_dir, "form_search_pages")
    output_path = new_scratch_path(spark, "matches")
    errors_path = new_scratch_path(spark, "errors")
    return search.search_pages(
        pages, CHILD_TYPES, PARENT_FORM_ID, SEARCH_URL, output_path, errors_path
    ).matches


def forms_search_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the forms that reference any PDF file, up to 20,000 in each of eight segments."""
    items = _read_items_for_scan(spark, data_dir, BY_ID)
    return search.search_capped(
        items, ".pdf", MATCHES_PER_SEGMENT, new_scratch_path(spark, "matches")
    )


def forms_search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that the attachment search scans and matches, per segment and in total."""
    return search.compute_search_statistics(
        _read_items_for_scan(spark, data_dir, BY_ID), SEARCH_ATTACHMENT
    )


def forms_search_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both stores and the saved detail responses for every copy of a form that references the attachment."""
    items_by_store = {
        store: _read_items_for_scan(spark, data_dir, store)
        for store in (BY_ID, BY_CODE)
    }
    return search.search_all_sources(
        items_by_store,
        read_repartitioned(spark, data_dir, "form_details"),
        SEARCH_ATTACHMENT,
    )


def forms_multi_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches over the store at once."""
    return search.run_saved_searches(
        _read_items_for_scan(spark, data_dir, BY_ID),
        read_input(spark, data_dir, "search_terms"),
    )


def forms_attachment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from attachment names to the forms that reference them."""
    return search.index_attachments(
        _read_items_for_scan(spark, data_dir, BY_ID),
        new_scratch_path(spark, "attachments"),
    )


def forms_field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored templates into a table of fields."""
    fields = inventory.extract_template_fields(
        _read_items_for_scan(spark, data_dir, BY_ID)
    )
    return replace_table(fields, new_scratch_path(spark, "fields"))


def forms_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every attribute path in both stores, reporting its types and their frequencies."""
    return _union_store_results(
        spark,
        lambda store: inventory.profile_attributes(
            _read_items_for_scan(spark, data_dir, store), store
        ),
    )


def forms_item_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every item in both stores for unparseable content, deep nesting and numbers too long to format."""
    return _union_store_results(
        spark,
        lambda store: inventory.check_item_health(
            _read_items_for_scan(spark, data_dir, store), store
        ),
    )


def forms_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each form's root ancestor and depth, and flag broken parent references and cycles."""
    return inventory.build_form_hierarchy(_read_items_for_scan(spark, data_dir, BY_ID))


def forms_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two stores by sync code."""
    return inventory.reconcile_stores(
        _read_items_for_scan(spark, data_dir, BY_ID),
        _read_items_for_scan(spark, data_dir, BY_CODE),
    )


def forms_decode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both stores as plain JSON documents."""

    def export_store(store: StoreConfig) -> DataFrame:
        return transfer.export_documents(
            _read_items_for_scan(spark, data_dir, store),
            store,
            new_scratch_path(spark, "documents"),
        )

    return _union_store_results(spark, export_store)


def forms_import_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import type-tagged items, one per line, into two empty stores and report each line's outcome."""
    lines = read_repartitioned(spark, data_dir, "form_export_lines")
    import_dir = new_scratch_path(spark, "import")

    def import_store(store: StoreConfig) -> DataFrame:
        store_lines = lines.filter(F.col("store") == store.name)
        return transfer.import_items(
            store_lines,
            store,
            f"{import_dir}/{store.name}",
            f"{import_dir}/quarantine/{store.name}",
        )

    unknown_store_lines = transfer.validate_lines(
        lines.filter(~F.col("store").isin(*STORES)), None
    )
    quarantined_lines = transfer.quarantine_lines(
        unknown_store_lines, f"{import_dir}/quarantine/unknown-store"
    )
    outcomes = _union_store_results(spark, import_store).unionByName(
        quarantined_lines, allowMissingColumns=True
    )
    return lines.select("line_id", "store").join(outcomes, "line_id")


def forms_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the store keyed by code, apply the pending writes, and find the forms that reference the attachment."""
    inputs = *_read_responses(spark, data_dir), read_repartitioned(
        spark, data_dir, "form_requests"
    )
    location = _load_store(spark, data_dir, BY_CODE)
    return pipeline.refresh_and_search(
        *inputs, location, new_scratch_path(spark, "reports"), SEARCH_ATTACHMENT
    ).matches


def forms_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the common attributes of the stored forms as typed columns."""
    return transfer.to_typed_table(
        _read_items_for_scan(spark, data_dir, BY_ID), BY_ID, COMMON_ATTRIBUTES_SCHEMA
    )


def vehicles_encode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving layer's vehicles as type-tagged items for bulk loading into a document store."""
    vehicles = read_input(spark, data_dir, "served_vehicles")
    return transfer.export_items(
        vehicles, "vehicle_id", new_scratch_path(spark, "items")
    )
