"""Configuration for the two document stores. Each item has a key and `attrs`, its other attributes as tagged JSON."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.codec import plain_document
from fleetfolio.functions.numbers import digits_to_long, leading_integer
from fleetfolio.sources.tables import VersionedTable, hash_partitioner


@dataclass(frozen=True)
class StoreConfig:
    """A store's key definition and write validation rules. `name` identifies the store in requests."""

    name: str
    key: str
    numeric_key: bool
    template: str
    write_ops: tuple[str, ...]
    update_types: tuple[str, ...]
    single_updates: bool

    @property
    def key_type(self) -> str:
        return "BIGINT" if self.numeric_key else "STRING"

    def table(self, spark: SparkSession, location: str) -> VersionedTable:
        schema = f"{self.key} {self.key_type}, attrs STRING"
        return VersionedTable(
            spark, location, schema, [self.key], hash_partitioner(self.key)
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read items from an existing store or from a plain Parquet export."""
        table = self.table(spark, location)
        return (
            table.read()
            if table.exists()
            else spark.read.parquet(location).select(self.key, "attrs")
        )

    def key_to_read(self, raw_key: Column) -> Column:
        """Parse a lookup key leniently: ' 42' and '42abc' both resolve to id 42."""
        return leading_integer(raw_key) if self.numeric_key else raw_key

    def key_to_write(self, raw_key: Column) -> Column:
        """Parse a write key strictly, so a typo can't modify another item. Returns null if the key is invalid."""
        return (
            digits_to_long(raw_key)
            if self.numeric_key
            else F.nullif(raw_key, F.lit(""))
        )

    def document(self) -> Column:
        """Decode an item, including its key, to a plain JSON document. Returns null if it is unreadable."""
        tagged_key = F.struct(
            F.col(self.key).cast("string").alias("N" if self.numeric_key else "S")
        )
        return plain_document(
            F.col("attrs"), F.to_json(F.struct(tagged_key.alias(self.key)))
        )

    def labelled(self, items_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the store name, the key as a string and `columns`, so results can be unioned across stores."""
        return items_df.select(
            F.lit(self.name).alias("store"),
            F.col(self.key).cast("string").alias("item_key"),
            *columns,
        )


BY_CODE = StoreConfig(
    name="code",
    key="code_synchronisations",
    numeric_key=False,
    template="template",
    write_ops=("put", "update", "delete"),
    update_types=("string", "number"),
    single_updates=True,
)

BY_ID = StoreConfig(
    name="id",
    key="id",
    numeric_key=True,
    template="decode_template",
    write_ops=("update", "delete"),
    update_types=("string",),
    single_updates=False,
)

STORES = {store.name: store for store in (BY_CODE, BY_ID)}
