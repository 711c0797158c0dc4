"""Data profiling for the schemaless stores: template fields, attribute paths, form hierarchy and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.forms.stores import BY_CODE, BY_ID, StoreConfig
from fleetfolio.forms.templates import parse_stored_template
from fleetfolio.functions.codec import value_paths
from fleetfolio.functions.columns import let, not_null, evaluate_once
from fleetfolio.functions.json_text import may_be_too_deep, parse_whole
from fleetfolio.functions.numbers import digits_to_long
from fleetfolio.functions.tagged import SCALAR_SCHEMA, read_attributes, scalar_text
from fleetfolio.operators.graphs import resolve_ancestry

# Attributes that must match when reconciling a form across the two stores.
COMPARED_ATTRIBUTES = ["type", "status", "account_name"]

_TYPE_BY_TAG = {
    "S": "string",
    "N": "number",
    "BOOL": "boolean",
    "NULL": "null",
    "L": "array",
    "M": "object",
}
_HUGE_EXPONENT_PATTERN = r'\{\s*"N"\s*:\s*"[-+.\d]+[eE][-+]?0*[1-9]\d{3,}"'
_LABELLED_VALUE_SCHEMA = (
    "label: STRUCT<S: STRING>, "
    "field_value: STRUCT<S: STRING, N: STRING, BOOL: BOOLEAN, NULL: BOOLEAN, L: ARRAY<STRUCT<>>, M: STRUCT<>>"
)


def extract_template_fields(
    items_df: DataFrame, store: StoreConfig = BY_ID
) -> DataFrame:
    """Return one row per template element or section that has a value. `section_pos` is -1 for the element itself."""
    element = F.col("element")
    value = F.col("field.field_value")
    sections = F.coalesce(element["sections"]["L"]["M"], F.array())
    element_and_sections = F.array_prepend(sections, element.dropFields("sections"))
    value_type = F.coalesce(
        *(
            F.when(value[tag].isNotNull(), type_name)
            for tag, type_name in _TYPE_BY_TAG.items()
        )
    )
    template = parse_stored_template(
        F.col("attrs"), store.template, _LABELLED_VALUE_SCHEMA
    )
    return (
        items_df.select(
            store.key, F.posexplode(template).alias("element_pos", "element")
        )
        .select(
            store.key,
            "element_pos",
            F.posexplode(element_and_sections).alias("pos", "field"),
        )
        .filter(value.isNotNull())
        .select(
            store.key,
            "element_pos",
            (F.col("pos") - 1).alias("section_pos"),
            F.col("field.label.S").alias("label"),
            value_type.alias("value_type"),
            F.coalesce(scalar_text(value), value["BOOL"].cast("string")).alias(
                "value_text"
            ),
        )
    )


def profile_attributes(items_df: DataFrame, store: StoreConfig) -> DataFrame:
    """Count occurrences and documents per attribute path and type tag, skipping unreadable items."""
    return (
        items_df.select(F.inline_outer(value_paths(F.col("attrs"))))
        .filter(not_null("path"))
        .groupBy(F.lit(store.name).alias("store"), "path", "tag")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("documents"))
    )


def check_item_health(items_df: DataFrame, store: StoreConfig) -> DataFrame:
    """Report each item's size in `bytes` and the data quality issues that affect other jobs.

    An item that isn't `readable` matches no search and is treated as empty on update. A `very_deep` item exceeds
    the nesting limit of Spark's parser, so it is slow to read and may fail to decode. `huge_exponents` counts
    numbers with an exponent of 1,000 or more, which stay in scientific notation. Both `very_deep` and
    `huge_exponents` are null for unreadable items.
    """
    attrs = F.col("attrs")
    is_readable = F.col("readable")
    is_too_deep = (
        may_be_too_deep(attrs)
        & parse_whole(attrs, f"STRUCT<id: {SCALAR_SCHEMA}>").isNull()
    )
    return items_df.withColumn(
        "readable",
        evaluate_once(read_attributes(attrs, {"id": SCALAR_SCHEMA}).isNotNull()),
    ).select(
        F.lit(store.name).alias("store"),
        F.col(store.key).cast("string").alias("item_key"),
        F.octet_length(attrs).cast("long").alias("bytes"),
        is_readable,
        F.when(is_readable, is_too_deep).alias("very_deep"),
        F.when(is_readable, F.regexp_count(attrs, F.lit(_HUGE_EXPONENT_PATTERN))).alias(
            "huge_exponents"
        ),
    )


def _select_attribute_texts(*names: str) -> Column:
    """Project each named string or number attribute as a string column. Values are null for unreadable items."""

    def to_text_struct(item: Column) -> Column:
        return F.struct(*(scalar_text(item[name]).alias(name) for name in names))

    return F.inline(
        F.array(
            let(
                read_attributes(F.col("attrs"), dict.fromkeys(names, SCALAR_SCHEMA)),
                to_text_struct,
            )
        )
    )


def build_form_hierarchy(items_df: DataFrame) -> DataFrame:
    """Resolve each form's top-level ancestor, depth and ancestry status (rooted, orphaned or cyclic)."""
    edges_df = items_df.select("id", _select_attribute_texts("parent_form_id"))
    ancestry_df = resolve_ancestry(
        edges_df.withColumn("parent_id", digits_to_long(F.col("parent_form_id")))
    )
    return ancestry_df.withColumn("depth", F.col("depth").cast("int"))


def reconcile_stores(by_id_df: DataFrame, by_code_df: DataFrame) -> DataFrame:
    """Compare the two stores by sync code, reporting either a one-to-one match or the type of mismatch."""
    join_key = BY_CODE.key
    id_summary_df = (
        by_id_df.select("id", _select_attribute_texts(join_key, *COMPARED_ATTRIBUTES))
        .filter(not_null(join_key))
        .groupBy(join_key)
        .agg(
            F.count("*").alias("id_items"),
            F.min("id").alias("lowest_id"),
            F.min(F.struct(*COMPARED_ATTRIBUTES)).alias("id_content"),
        )
    )
    code_attrs_df = by_code_df.select(
        join_key, _select_attribute_texts("id", *COMPARED_ATTRIBUTES)
    ).select(join_key, "id", F.struct(*COMPARED_ATTRIBUTES).alias("code_content"))
    status = (
        F.when(F.col("id_items").isNull(), "only_by_code")
        .when(F.col("id_items") > 1, "ambiguous")
        .when(F.col("code_content").isNull(), "only_by_id")
        .when(~F.col("id").eqNullSafe(F.col("lowest_id").cast("string")), "id_differs")
        .when(F.col("id_content") != F.col("code_content"), "content_differs")
        .otherwise("agree")
    )
    return id_summary_df.join(code_attrs_df, join_key, "full").select(
        join_key,
        F.zeroifnull("id_items").alias("id_items"),
        "lowest_id",
        status.alias("status"),
    )
