"""Outputs for downstream systems: JSON Lines exports and external SQL tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetfolio.sources.folders import qualify_path


def write_json_lines(df: DataFrame, column: str, location: str) -> None:
    """Write the JSON strings in `column`, one per line. `location` must not exist yet."""
    df.select(column).write.text(location)


def is_table_registered(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> bool:
    """Return whether the table exists in the catalog with the given schema and location."""
    if not spark.catalog.tableExists(name):
        return False
    (metadata_json,) = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()
    schema_matches = spark.table(name).schema.simpleString() == schema.simpleString()
    return schema_matches and qualify_path(
        spark, json.loads(metadata_json).get("location", "/")
    ) == qualify_path(spark, location)


def declare_table(
    spark: SparkSession, name: str, location: str, schema: StructType | None = None
) -> None:
    """Register an external table over a Parquet folder, replacing any external table with the same name.

    If `schema` is omitted, it is inferred from the files. Data files are never modified, so an existing
    managed table raises ValueError: dropping it would also delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(
        name, path=qualify_path(spark, location), source="parquet", schema=schema
    )
