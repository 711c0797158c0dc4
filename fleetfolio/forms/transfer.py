"""Bulk import and export for the document stores."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetfolio.forms.stores import StoreConfig
from fleetfolio.functions.codec import without_attribute
from fleetfolio.functions.columns import is_null_or_empty, not_null, evaluate_once
from fleetfolio.functions.json_text import (
    json_type,
    member,
    object_members,
    string_value,
)
from fleetfolio.functions.tagged import (
    attribute_map,
    decode_row,
    encode_row,
    null_unless_tagged,
    serialise_item,
    parse_at_any_depth,
)
from fleetfolio.sources.outputs import write_json_lines
from fleetfolio.sources.scratch import stage, stage_with_metrics
from fleetfolio.sources.tables import replace_table

log = logging.getLogger(__name__)


def export_documents(
    items_df: DataFrame, store: StoreConfig, output_path: str
) -> DataFrame:
    """Write the items as plain JSON lines to `output_path`/documents and return them with `store` and `item_key`.

    Unreadable items have a null `doc`. If there are any, their keys are written to `output_path`/unreadable.
    """
    documents_df, metrics = stage_with_metrics(
        store.labelled(items_df, store.document().alias("doc")),
        unreadable=F.count_if(~not_null("doc")),
    )
    write_json_lines(
        documents_df.filter(not_null("doc")), "doc", f"{output_path}/documents"
    )
    if metrics["unreadable"]:
        log.warning(
            "%d items of the store %r can't be decoded",
            metrics["unreadable"],
            store.name,
        )
        documents_df.filter(~not_null("doc")).drop("doc").write.parquet(
            f"{output_path}/unreadable"
        )
    return documents_df


def to_typed_table(items_df: DataFrame, store: StoreConfig, schema: str) -> DataFrame:
    """Decode items into their key plus the columns in `schema`. Values that don't match their type become null."""
    row = decode_row(F.col("attrs"), StructType.fromDDL(schema))
    return items_df.select(store.key, evaluate_once(row).alias("row")).select(
        store.key, "row.*"
    )


def export_items(df: DataFrame, key_col: str, output_path: str) -> DataFrame:
    """Write a typed table as JSON lines of tagged items, skipping null or empty keys, which the store rejects.

    Returns each `item` and its key as a string, read back from the output.
    """
    valid_df = df.filter(~is_null_or_empty(F.col(key_col).cast("string")))
    write_json_lines(
        valid_df.select(encode_row(df.schema).alias("item")), "item", output_path
    )
    lines_df = df.sparkSession.read.text(output_path).toDF("item")
    return lines_df.select(
        decode_row(F.col("item"), StructType().add(key_col, "string"))[key_col].alias(
            key_col
        ),
        "item",
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as one row per `line`, with a `line_id` that sorts by file path and then by position."""
    # Each file split is read sequentially by one task, so the generated ids increase within a split.
    split_offset = F.col("_metadata.file_block_start")
    line_id = F.struct(
        "_metadata.file_path",
        split_offset,
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(location).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def validate_lines(lines_df: DataFrame, store: StoreConfig | None) -> DataFrame:
    """Validate each line, returning `line_id`, `key`, and either `attrs` or a `fault` with the original `line`.

    `key` is null if the line has no valid key or `store` is None.
    """
    line, item = F.col("line"), F.col("item")
    key, attrs = (
        (_item_key(item, store), _non_key_attributes(line, store))
        if store
        else [F.lit(None).cast("string")] * 2
    )
    failure_reason = (
        F.when(~json_type(item).eqNullSafe("object"), "not_object")
        .when(F.col("key").isNull(), "bad_key")
        .when(null_unless_tagged(F.to_json(item)).isNull(), "bad_value")
    )
    return (
        lines_df.withColumn("item", evaluate_once(parse_at_any_depth(line, "VARIANT")))
        .withColumn("key", key)
        .withColumn("fault", evaluate_once(failure_reason))
        .withColumn("plain", F.when(F.col("fault").isNull(), attribute_map(line)))
        .select(
            "line_id",
            "key",
            attrs.alias("attrs"),
            "fault",
            F.when(not_null("fault"), line).alias("line"),
        )
    )


def _item_key(item: Column, store: StoreConfig) -> Column:
    tagged_key = member(item, store.key)
    text = F.when(
        F.size(object_members(tagged_key)) == 1,
        string_value(member(tagged_key, "N" if store.numeric_key else "S")),
    )
    return F.when(
        text.rlike(r"^-?[0-9]+\z") if store.numeric_key else text != "", text
    ).try_cast(store.key_type)


def _non_key_attributes(line: Column, store: StoreConfig) -> Column:
    needs_codec = F.col("fault").isNull() & F.col("plain").isNull()
    non_key_attrs = serialise_item(
        F.map_filter("plain", lambda name, _: name != store.key)
    )
    return F.coalesce(
        non_key_attrs, without_attribute(F.when(needs_codec, line), store.key)
    )


def quarantine_lines(validated_df: DataFrame, quarantine_location: str) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows from `validate_lines` and return their statuses."""
    item_key = F.col("key").cast("string").alias("item_key")
    invalid_df = validated_df.filter(not_null("fault")).select(
        "line_id", F.col("fault").alias("status"), item_key, "line"
    )
    return replace_table(invalid_df, quarantine_location).drop("line")


def import_items(
    lines_df: DataFrame, store: StoreConfig, location: str, quarantine_location: str
) -> DataFrame:
    """Overwrite the store at `location` from `lines_df` (`line_id`, `line`), with one complete tagged item per line.

    Returns each line's `status` and `item_key`. Valid lines are deduplicated by key: the last is marked 'loaded' and
    includes its `attrs` read back from the store, and the others are marked 'replaced'. Invalid lines are written to
    `quarantine_location` and don't fail the job.
    """
    validated_df = stage(validate_lines(lines_df, store))
    valid_df = validated_df.filter(F.col("fault").isNull()).select(
        "line_id", F.col("key").alias(store.key), "attrs"
    )
    latest_df = valid_df.groupBy(store.key).agg(F.max("line_id").alias("line_id"))
    table = store.table(lines_df.sparkSession, location)
    items_df = table.replace(
        valid_df.join(latest_df.select("line_id"), "line_id", "left_semi").drop(
            "line_id"
        )
    )
    results_df = valid_df.drop("attrs").join(
        items_df.join(latest_df, store.key).drop(store.key), "line_id", "left"
    )
    status = F.when(not_null("attrs"), "loaded").otherwise("replaced")
    results_df = results_df.select(
        "line_id", status.alias("status"), F.col(store.key).cast("string"), "attrs"
    )
    invalid_df = quarantine_lines(validated_df, quarantine_location)
    return results_df.withColumnRenamed(store.key, "item_key").unionByName(
        invalid_df, allowMissingColumns=True
    )
