"""Sync the forms listed by the service, with their templates, into the store keyed by form code."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.forms.responses import (
    failure_reason,
    identifier_text,
    parse_listing_forms,
)
from fleetfolio.forms.stores import BY_CODE
from fleetfolio.functions.codec import text_attrs
from fleetfolio.functions.columns import let, not_null, evaluate_once
from fleetfolio.functions.json_text import (
    json_type,
    member,
    object_members,
    parse_whole,
    get_raw_elements,
    get_raw_value,
)
from fleetfolio.functions.tagged import null_unless_tagged
from fleetfolio.operators.joins import lookup
from fleetfolio.session import run_concurrently
from fleetfolio.sources.scratch import stage
from fleetfolio.sources.tables import AppendTable


def _normalise_identifier(value: Column) -> Column:
    """Convert an id or code to a string (true becomes '1'); null if missing, empty, zero, false or a container."""
    text = F.when(F.to_json(value) == "true", "1").otherwise(identifier_text(value))
    return let(text, lambda identifier: F.when(~identifier.isin("", "0"), identifier))


def extract_listed_forms(listings_df: DataFrame) -> DataFrame:
    """Explode listings into one row per element, with its validation `status`.

    Valid rows also have `form_id`, `code` and the raw JSON in `form`.
    An unusable listing yields one row with a null `pos` and its failure reason as the status.
    """
    # Variants preserve types but sort keys and round numbers, so stored values come from the raw JSON.
    raw_forms = get_raw_elements(F.col("body"), "myforms")
    elements = F.zip_with(
        parse_listing_forms(),
        raw_forms,
        lambda typed, text: F.struct(typed.alias("typed"), text.alias("text")),
    )
    form = F.col("element.typed")
    identifiers = F.struct(
        _normalise_identifier(member(form, "id")).alias("form_id"),
        _normalise_identifier(member(form, BY_CODE.key)).alias("code"),
    )
    is_valid = not_null("form_id", "code")
    status = (
        F.when(F.col("pos").isNull(), F.col("fault"))
        .when(is_valid, "valid")
        .when(json_type(form) != "object", "not_object")
        .when(F.col("form_id").isNull(), "bad_id")
        .otherwise("bad_code")
    )
    return (
        listings_df.withColumn("listed", elements)
        .select("response_id", "listed", failure_reason(F.col("listed")).alias("fault"))
        .select(
            "response_id", "fault", F.posexplode_outer("listed").alias("pos", "element")
        )
        .filter(not_null("pos") | not_null("fault"))
        .select("*", F.inline(F.array(identifiers)))
        .select(
            "response_id",
            "pos",
            status.alias("status"),
            F.when(is_valid, F.col("form_id")).alias("form_id"),
            F.when(is_valid, F.col("code")).alias("code"),
            F.when(is_valid, F.col("element.text")).alias("form"),
        )
    )


def get_latest_templates(details_df: DataFrame, forms_df: DataFrame) -> DataFrame:
    """Return the JSON `template` and `has_template` from the latest response for each `form_id` in `forms_df`.

    Forms without a response are omitted. Responses are selected by id first, so only the latest bodies are
    parsed, once each.
    """
    latest_df = details_df.groupBy("form_id").agg(
        F.max("response_id").alias("response_id")
    )
    response_ids_df = latest_df.join(
        forms_df.select("form_id").distinct(), "form_id", "left_semi"
    ).select("response_id")
    template = evaluate_once(get_raw_value(F.col("body"), "myform", "decode_template"))
    templates_df = details_df.join(response_ids_df, "response_id", "left_semi").select(
        "form_id", template.alias("template")
    )
    return templates_df.withColumn("has_template", not_null("template"))


def validate_listings(listings_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return the validation `status` of each listed element, plus a `template_status` for valid forms."""
    template_status = (
        F.when(F.col("status") != "valid", None)
        .when(F.col("has_template").isNull(), "no_response")
        .when(F.col("has_template"), "found")
        .otherwise("unusable")
    )
    forms_df = stage(
        extract_listed_forms(listings_df).filter(not_null("pos")).drop("form")
    )
    return lookup(
        forms_df, get_latest_templates(details_df, forms_df), ["form_id"]
    ).select(*forms_df.columns, template_status.alias("template_status"))


def build_upsert_items(forms_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Deduplicate `extract_listed_forms` output to the latest item per code, counting occurrences in `listed`."""
    latest_listing = F.max(F.struct("response_id", "pos", "form_id", "form"))
    latest_df = stage(
        forms_df.filter(not_null("code"))
        .groupBy(F.col("code").alias(BY_CODE.key))
        .agg(latest_listing.alias("last"), F.count("*").alias("listed"))
        .select(BY_CODE.key, "last.form_id", "last.form", "listed")
    )
    attrs = text_attrs(F.col("form"), F.coalesce("template", F.lit("[]")), BY_CODE.key)
    with_templates_df = lookup(
        latest_df, get_latest_templates(details_df, latest_df), ["form_id"]
    )
    return with_templates_df.select(BY_CODE.key, attrs.alias("attrs"), "listed")


def skipped_table(spark: SparkSession, location: str) -> AppendTable:
    return AppendTable(spark, location, "response_id BIGINT, pos INT, status STRING")


def sync_forms(
    listings_df: DataFrame,
    details_df: DataFrame,
    location: str,
    skipped_location: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Upsert all valid listed forms into the store at `location` and return its updated contents.

    Items that are no longer listed are retained. Invalid forms and unusable listings are appended to
    `skipped_location`. The upsert is idempotent, and a rerun with the same `batch_id` writes nothing.
    """
    spark = listings_df.sparkSession
    batch_id = batch_id or uuid4().hex
    table = BY_CODE.table(spark, location)
    forms_df = stage(extract_listed_forms(listings_df))
    invalid_df = forms_df.filter(F.col("status") != "valid").select(
        "response_id", "pos", "status"
    )
    run_concurrently(
        spark,
        [
            lambda: table.upsert(
                build_upsert_items(forms_df, details_df).drop("listed"), batch_id
            ),
            lambda: skipped_table(spark, skipped_location).append(invalid_df, batch_id),
        ],
    )
    return table.read()


def _diff_attributes(left: Column, right: Column) -> Column:
    """Return the sorted names of the attributes that differ between two items, ignoring JSON formatting."""

    def parse_attributes(attrs: Column) -> Column:
        return object_members(
            F.coalesce(
                parse_whole(null_unless_tagged(attrs), "VARIANT"),
                F.parse_json(F.lit("{}")),
            )
        )

    matches = F.map_zip_with(
        parse_attributes(left),
        parse_attributes(right),
        lambda _, a, b: F.to_json(a).eqNullSafe(F.to_json(b)),
    )
    return F.sort_array(
        F.map_keys(F.map_filter(matches, lambda _, is_equal: ~is_equal))
    )


def preview_sync(
    listings_df: DataFrame, details_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Dry-run a sync, returning the `action` and the `changed` attributes for each code."""
    stored_attrs = F.col("stored")
    new_attrs = F.col("attrs")
    action = (
        F.when(stored_attrs.isNull(), "insert")
        .when(new_attrs.isNull(), "unlisted")
        .when(F.size("differing") > 0, "replace")
        .otherwise("unchanged")
    )
    return (
        items_df.withColumnRenamed("attrs", "stored")
        .join(
            build_upsert_items(extract_listed_forms(listings_df), details_df),
            BY_CODE.key,
            "full",
        )
        .withColumn(
            "differing",
            F.when(
                stored_attrs != new_attrs, _diff_attributes(stored_attrs, new_attrs)
            ),
        )
        .select(
            BY_CODE.key,
            action.alias("action"),
            F.zeroifnull("listed").alias("listed"),
            F.concat_ws(",", "differing").alias("changed"),
        )
    )
