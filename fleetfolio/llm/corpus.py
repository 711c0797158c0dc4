"""Corpus table readers and helpers for adding operator results to documents as columns."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetfolio.functions.columns import evaluate_once
from fleetfolio.llm.batches import slice_by_bytes
from fleetfolio.session import configure
from fleetfolio.sources.inputs import repartition_for_compute

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

ROW_KEY_SCHEMA = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table and repartition it for per-row text processing."""
    return repartition_for_compute(read_table(spark, data_dir, name))


def sanitise_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def row_key() -> Column:
    """Build the document join and sort key: `doc_id` (nulls first), with a text hash as the tie-breaker.

    Rows with the same key are *repeated rows* (duplicates) and always get the same results.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    return documents.select(
        row_key().alias("row"), sanitise_text().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Evaluate the struct `result` once per row and expand it into columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, evaluate_once(result))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    build_result: Callable[[Column], Column] = lambda finding: finding,
) -> DataFrame:
    """Left join `findings` to `documents` on the `row` key and add the fields of `build_result(finding)` as columns.

    `findings` must have at most one row per key. `finding` is that row as a struct, or null for an unmatched
    document. The text column is shuffled only if it is used downstream.
    """
    key_col = unique_column_name(documents, "row")
    finding_col = unique_column_name(documents, "found")
    keyed_findings = findings.select(
        F.col("row").alias(key_col),
        F.struct(*findings.drop("row").columns).alias(finding_col),
    )
    # Never broadcast findings: they grow with the corpus, and their compressed size is a poor size estimate.
    joined = documents.withColumn(key_col, row_key()).join(
        keyed_findings.hint("merge"), key_col, "left"
    )
    return with_fields(joined, build_result(F.col(finding_col))).drop(
        key_col, finding_col
    )


def make_text_udf(
    batch_fn: Callable[..., dict], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to a struct with schema `schema_ddl`.

    `batch_fn` receives Arrow arrays sliced to limit the text bytes per call, and returns values keyed by field name.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(columns[0]):
            values = batch_fn(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return (
            pa.concat_arrays(chunks)
            if chunks
            else pa.array([], pa.struct(arrow_fields))
        )

    return F.arrow_udf(process_batch, schema)
