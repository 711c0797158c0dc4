"""Bulk processing of request logs, using one join per batch instead of one call per request."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.forms.stores import StoreConfig
from fleetfolio.functions.codec import written_attrs
from fleetfolio.functions.columns import not_null, evaluate_once
from fleetfolio.functions.json_text import (
    json_type,
    object_members,
    parse_whole,
    get_raw_member,
)
from fleetfolio.functions.tagged import with_scalars
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.picking import max_per_key
from fleetfolio.session import run_concurrently
from fleetfolio.sources.inputs import SCHEMAS
from fleetfolio.sources.scratch import release_staged, stage, stage_with_metrics
from fleetfolio.sources.tables import TOMBSTONE_COLUMN, AppendTable, VersionedTable


def process_get_requests(
    requests: DataFrame, items_df: DataFrame, store: StoreConfig
) -> DataFrame:
    """Return `seq`, the parsed `key`, a `found` flag and the plain JSON `doc` for each `get` request to the store.

    Each item is decoded only once, even if it is requested multiple times.
    """
    gets_df = requests.filter((F.col("store") == store.name) & (F.col("op") == "get"))
    gets_df = gets_df.select(
        "seq", store.key_to_read(F.col("item_key")).alias(store.key)
    )
    requested_df = items_df.join(
        gets_df.select(store.key).distinct(), store.key, "left_semi"
    )
    documents_df = requested_df.select(
        store.key, F.lit(True).alias("found"), store.document().alias("doc")
    )
    return lookup(gets_df, documents_df, [store.key]).select(
        "seq", F.col(store.key).alias("key"), not_null("found").alias("found"), "doc"
    )


def validate_write_requests(requests: DataFrame, store: StoreConfig) -> DataFrame:
    """Validate the store's non-get requests, adding `key`, payload `attributes` and a `rejection` reason if invalid."""
    op, attributes = F.col("op"), F.col("attributes")
    num_attributes = F.size(attributes)
    is_valid_update = (
        num_attributes == 1 if store.single_updates else num_attributes >= 1
    ) & F.forall(
        F.map_values(attributes),
        lambda value: json_type(value).isin(*store.update_types),
    )
    rejection_reason = (
        F.when(~op.isin(*store.write_ops), "unknown_op")
        .when(F.col("key").isNull(), "bad_key")
        .when(op == "delete", None)
        .when(attributes.isNull(), "payload_not_object")
        .when(F.map_contains_key(attributes, store.key), "payload_names_key")
        .when((op == "update") & ~is_valid_update, "unfit_attributes")
    )
    return (
        requests.filter((F.col("store") == store.name) & (op != "get"))
        .withColumn(
            "attributes",
            evaluate_once(object_members(parse_whole(F.col("payload"), "VARIANT"))),
        )
        .withColumn("key", store.key_to_write(F.col("item_key")))
        .withColumn("rejection", rejection_reason)
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(not_null("rejection")).drop("attributes", "key")


def rejection_table(spark: SparkSession, location: str) -> AppendTable:
    return AppendTable(spark, location, f"{SCHEMAS['form_requests']}, rejection STRING")


def build_mutations(validated_df: DataFrame) -> DataFrame:
    """Convert accepted requests into mutation rows of (`key`, `name`, `seq`, `value`).

    An update sets each attribute `name` to the JSON text `value`. A null name resets the whole item: a put
    overwrites it with the document in `value`, and a delete has a null `value`.
    """

    def to_mutation(entry: Column) -> Column:
        raw_number = F.when(
            json_type(entry["value"]) == "number",
            get_raw_member(F.col("payload"), entry["key"]),
        )
        return F.struct(
            entry["key"].alias("name"),
            raw_number.otherwise(F.to_json(entry["value"])).alias("value"),
        )

    updates = F.transform(F.map_entries("attributes"), to_mutation)
    document = F.when(F.col("op") == "put", F.col("payload"))
    resets = F.array(
        F.struct(F.lit(None).cast("string").alias("name"), document.alias("value"))
    )
    accepted_df = validated_df.filter(F.col("rejection").isNull())
    return accepted_df.select(
        "key",
        "seq",
        F.inline(F.when(F.col("op") == "update", updates).otherwise(resets)),
    )


def get_latest_mutations(mutations_df: DataFrame) -> DataFrame:
    """Keep the latest reset per item and the latest write per attribute, since they supersede earlier ones."""
    return max_per_key(mutations_df, ["key", "name"], ["seq", "value"])


def _merge_items(
    items_df: DataFrame, mutations_df: DataFrame, store: StoreConfig
) -> DataFrame:
    """Return the items changed by the output of `get_latest_mutations`.

    Updates to ordinary items are merged as maps into `attrs`. Puts and items that need re-encoding populate
    `parts` instead, for the codec to combine.
    """
    resets_df = mutations_df.filter(F.col("name").isNull()).selectExpr(
        "key", "seq AS reset_seq", "value AS document"
    )
    patches_df = (
        lookup(
            mutations_df.filter(not_null("name")), resets_df.drop("document"), ["key"]
        )
        .filter(F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
        .groupBy("key")
        .agg(F.collect_list(F.struct("name", "value")).alias("patch"))
    )
    # Semi-join on the mutated keys first so a small batch can scan the store without shuffling it.
    existing_df = items_df.withColumnRenamed(store.key, "key").join(
        mutations_df.select("key"), "key", "left_semi"
    )
    document = F.col("document")
    old_attrs = F.when(F.col("reset_seq").isNull(), F.col("attrs"))
    merged_attrs = F.when(
        document.isNull() & not_null("patch"), with_scalars(old_attrs, F.col("patch"))
    )
    pairs = F.transform(
        "patch",
        lambda attr: F.concat(
            F.to_json(attr["name"].cast("variant")), F.lit(":"), attr["value"]
        ),
    )
    patch_json = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
    is_deleted = document.isNull() & F.col("patch").isNull()
    parts = F.when(
        F.col("merged").isNull() & ~is_deleted, F.array(old_attrs, document, patch_json)
    )
    return (
        resets_df.join(patches_df, "key", "full")
        .join(existing_df, "key", "left")
        .withColumn("merged", evaluate_once(merged_attrs))
        .select("key", "merged", is_deleted, parts)
        .toDF(store.key, "attrs", TOMBSTONE_COLUMN, "parts")
    )


def apply_mutations(
    mutations_df: DataFrame, store: StoreConfig, table: VersionedTable, label: str
) -> None:
    """Apply the output of `get_latest_mutations` to a store as a single idempotent upsert."""
    items_df = table.read(near=mutations_df.withColumnRenamed("key", store.key))
    merged_df, metrics = stage_with_metrics(
        _merge_items(items_df, mutations_df, store), left_over=F.count("parts")
    )
    changes_df = merged_df.filter(F.col("parts").isNull())
    if metrics["left_over"]:
        attrs = written_attrs(*(F.col("parts")[i] for i in range(3)))
        changes_df = changes_df.unionByName(
            merged_df.filter(not_null("parts")).withColumn("attrs", attrs)
        )
    table.upsert(changes_df.drop("parts"), label)
    release_staged(merged_df)


def apply_requests(
    requests: DataFrame,
    store: StoreConfig,
    location: str,
    rejections: str,
    batch: str | None = None,
) -> DataFrame:
    """Apply the store's puts, updates and deletes in `seq` order, then read back and return the store.

    Invalid requests don't fail the job; they are appended to `rejections` with a reason. Replaying a log is
    idempotent, and writes nothing at all if the same `batch` name is used.
    """
    spark = requests.sparkSession
    batch = batch or uuid4().hex
    table = store.table(spark, location)
    validated_df = validate_write_requests(requests, store)
    _, mutations_df = run_concurrently(
        spark,
        [
            lambda: rejection_table(spark, rejections).append(
                get_rejected_requests(validated_df), f"{store.name}-{batch}"
            ),
            lambda: stage(get_latest_mutations(build_mutations(validated_df))),
        ],
    )
    apply_mutations(mutations_df, store, table, batch)
    release_staged(mutations_df)
    return table.read()


def write_outcomes(requests: DataFrame, store: StoreConfig) -> DataFrame:
    """Count write requests and distinct keys per `op` and validation outcome, without applying the writes."""
    outcome = F.coalesce("rejection", F.lit("accepted")).alias("outcome")
    return (
        validate_write_requests(requests, store)
        .groupBy("store", "op", outcome)
        .agg(F.count("*").alias("requests"), F.count_distinct("key").alias("keys"))
    )
