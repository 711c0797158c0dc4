"""Append-only and versioned Parquet tables.

Each write is committed atomically as a new, immutable folder. As a result, a failed job leaves the table
unchanged, concurrent readers are unaffected, and writes retried under the same name are idempotent.
Like Spark's streaming checkpoints, this requires a file system with atomic folder renames.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fleetfolio.functions.utc import utc_date
from fleetfolio.operators.joins import join_null_safe
from fleetfolio.operators.picking import max_per_key
from fleetfolio.sources.folders import (
    BACKUP_MARKER,
    make_folder,
    publish_folder,
    list_visible_names,
)
from fleetfolio.sources.inputs import to_ddl_schema

# Optional boolean column in a change set that marks a key as deleted.
TOMBSTONE_COLUMN = "_deleted"
# Session setting for the number of hash buckets in a new table. Aim for about 1 GB per bucket.
KEY_BUCKETS_SETTING = "spark.fleetfolio.keyBuckets"

_VERSION_DIGITS = 10
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS
_PARTITION_COLUMN = "part"

# Takes the session and the table's existing partitions, and returns each row's partition value as a string column.
Partitioner = Callable[[SparkSession, Collection[str]], Column]


def date_partitioner(time: str) -> Partitioner:
    return lambda spark, partitions: F.coalesce(
        utc_date(time).cast("string"), F.lit("none")
    )


def hash_partitioner(key: str) -> Partitioner:
    """Partition by the hash of `key`. Names such as 3-of-8 let a table keep its original bucket count."""

    def assign_bucket(spark: SparkSession, partitions: Collection[str]) -> Column:
        num_buckets = next(
            iter(partitions), spark.conf.get(KEY_BUCKETS_SETTING, "8")
        ).rpartition("-")[2]
        return F.concat(
            F.pmod(F.xxhash64(key), F.lit(int(num_buckets))),
            F.lit(f"-of-{num_buckets}"),
        )

    return assign_bucket


def get_latest_snapshot(spark: SparkSession, location: str) -> str | None:
    """Return the path of the table's latest snapshot, a plain Parquet folder, or None if it has no snapshot."""
    names = list_visible_names(spark, location, f"{_VERSION_GLOB}-snapshot")
    return f"{location}/{names[-1]}" if names else None


def get_source_snapshots(stream: DataFrame) -> list[str]:
    """Return the names of the snapshots that a stream reads from. A table that was never replaced has none."""
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
    sources = " ".join(
        leaf.toString()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.isStreaming()
    )
    return re.findall(rf"/({_VERSION_GLOB}-snapshot)\]", sources)


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the paths of a table's loads, change sets, snapshots and export backups that new readers no longer use."""
    names = list_visible_names(spark, location, f"{_VERSION_GLOB}-*")
    retained = {
        name
        for layers in _layers(spark, location, names, {}).values()
        for name in layers
    }
    latest_by_kind = {_parse_folder_kind(name): name for name in names}
    # Retain the latest change set even if it is already compacted: it marks a replayed batch as committed.
    retained |= {latest_by_kind.get("snapshot"), latest_by_kind.get("changes")}
    loads = list_visible_names(spark, location, "load=*") if names else []
    backups = [
        f"{BACKUP_MARKER}/{name}"
        for name in list_visible_names(spark, f"{location}/{BACKUP_MARKER}")
    ]
    return [
        f"{location}/{name}" for name in loads + names + backups if name not in retained
    ]


def _parse_folder_kind(name: str) -> str:
    return name.split("-")[1]


def _layers(
    spark: SparkSession, location: str, names: list[str], listed: dict
) -> dict[str, list[str]]:
    """Map each partition to its active version folders, oldest first. An unpartitioned table has the single key ''.

    Folders are immutable, so each folder's partitions are listed once and cached in `listed`.
    """
    snapshot_index = max(
        (i for i, name in enumerate(names) if _parse_folder_kind(name) == "snapshot"),
        default=0,
    )
    layers = {}
    for name in names[snapshot_index:]:
        if name not in listed:
            entries = list_visible_names(spark, f"{location}/{name}")
            listed[name] = {
                (
                    entry.partition("=")[2]
                    if entry.startswith(f"{_PARTITION_COLUMN}=")
                    else ""
                )
                for entry in entries
            }
        for partition in listed[name]:
            layers[partition] = (
                [*layers.get(partition, []), name]
                if _parse_folder_kind(name) == "changes"
                else [name]
            )
    return layers


def _commit_next_version(
    rows: DataFrame, location: str, existing_versions: list[str], kind: str, **options
) -> str:
    """Write `rows` as the next version after `existing_versions` and return the new folder's name."""
    version = (
        int(existing_versions[-1][:_VERSION_DIGITS]) + 1 if existing_versions else 1
    )
    name = f"{version:0{_VERSION_DIGITS}d}-{kind}"
    if not publish_folder(rows, location, name, **options):
        raise OSError(f"another job has just written {location}/{name}")
    return name


def replace_table(
    rows: DataFrame, location: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite the table at `location` with a new snapshot of `rows`, and return a DataFrame that reads it.

    `rows` may be derived from the table itself.
    """
    existing_versions = list_visible_names(
        rows.sparkSession, location, f"{_VERSION_GLOB}-*"
    )
    snapshot = _commit_next_version(
        rows,
        location,
        existing_versions,
        "snapshot",
        partitionBy=partition_by,
        **options,
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(f"{location}/{snapshot}")
        .select(rows.columns)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that supports multiple batch and streaming readers and writers.

    Spark's built-in file sink tracks its files in a metadata log, which hides rows appended by other writers.
    This table stores each load in a plain `load=NAME` subfolder instead. Columns missing from a load are read as
    nulls of their declared type. External tables in a `format` other than Parquet are read-only.
    """

    spark: SparkSession
    location: str
    schema: str
    format: str = "parquet"

    def added_columns(self) -> dict[str, str]:
        """Return the names and types of the columns that extend `schema`, in the order they were added."""
        entries = (
            name.split("=")
            for name in list_visible_names(self.spark, f"{self.location}/_columns")
        )
        return {unquote(name): unquote(data_type) for _, name, data_type in entries}

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add columns to the schema for future reads. Each is recorded as an empty folder, so no data is rewritten."""
        added = self.added_columns()
        types = {
            column.name.lower(): column.dataType
            for column in StructType.fromDDL(self._whole_schema())
        }
        for name, data_type in columns.items():
            if name.lower() not in types:
                types[name.lower()] = DataType.fromDDL(data_type)
                entry = f"{len(added):04d}={quote(name, safe='')}={quote(data_type, safe='')}"
                make_folder(self.spark, f"{self.location}/_columns/{entry}")
                added[name] = data_type
            elif types[name.lower()] != DataType.fromDDL(data_type):
                raise ValueError(
                    f"{self.location} already has {name} as {types[name.lower()].simpleString()}"
                )

    def create(self) -> None:
        """Create an empty, readable table if it does not exist."""
        make_folder(self.spark, self.location)

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append `rows` under `load_id`. Return False without writing if that load is already committed."""
        self._require_parquet()
        return publish_folder(rows, self._loads(), f"load={load_id}")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a new snapshot of `rows`. Subsequent loads are appended to that snapshot.

        Streaming writers can continue. Streaming readers cannot resume and must restart from scratch.
        """
        self._require_parquet()
        replace_table(
            rows.withColumn("load", F.lit("rebuilt")),
            self.location,
            partition_by="load",
        )

    def read(self) -> DataFrame:
        """Read the rows committed so far. Later appends are not visible in the returned DataFrame."""
        return self.spark.read.load(
            self._loads(), self.format, self._whole_schema(), recursiveFileLookup=True
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream existing and future rows. A reader may be started before the first writer."""
        self.create()
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        return reader.load(self._loads(), self.format, self._whole_schema())

    def _whole_schema(self) -> str:
        return ", ".join(
            filter(None, [self.schema, to_ddl_schema(self.added_columns())])
        )

    def _require_parquet(self) -> None:
        if self.format != "parquet":
            raise ValueError(
                f"{self.location} is kept as {self.format} and can only be read"
            )

    def _loads(self) -> str:
        return get_latest_snapshot(self.spark, self.location) or self.location


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table stored as versioned snapshots and, if it has `keys`, change sets.

    An upsert writes only the changed rows, and readers apply the change sets on top of the snapshot.
    If `partitioning` is defined on the keys, Spark's writer partitions every folder. Jobs then read only the
    affected partitions, and a partition is compacted only when it has more than `max_change_sets` change sets.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str] = ()
    partitioning: Partitioner | None = None
    max_change_sets: int = 16
    _listed: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def exists(self) -> bool:
        return bool(list_visible_names(self.spark, self.location, f"{_VERSION_GLOB}-*"))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the keys in `near` belong to."""
        layers = self._layers(self._names())
        if near is not None and layers and self._is_partitioned(layers):
            affected_partitions = {
                partition
                for (partition,) in near.select(self._part(layers)).distinct().collect()
            }
            layers = {
                partition: layers[partition]
                for partition in affected_partitions & layers.keys()
            }
        return self._merge(layers)

    def replace(self, rows: DataFrame) -> DataFrame:
        self._publish(rows, self._names(), "snapshot", {})
        return self.read()

    def change_set(self, label: str) -> str | None:
        """Return the folder name of the change set committed under `label`, if any."""
        return self._labelled(self._names(), label)

    def upsert(self, changes: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert or delete one row per key, unless `label` is already committed. Return the stored change set."""
        names, label = self._names(), label or uuid4().hex
        if not (name := self._labelled(names, label)):
            names.append(
                name := self._publish(
                    changes, names, f"changes-{label}", self._layers(names)
                )
            )
        layers = self._layers(names)
        to_compact = {
            partition: folders
            for partition, folders in layers.items()
            if name in folders
            and sum(_parse_folder_kind(folder) == "changes" for folder in folders)
            > self.max_change_sets
        }
        if to_compact:
            self._publish(
                self._merge(to_compact),
                names,
                "snapshot" if to_compact == layers else "folded",
                layers,
            )
        return self._scan(self._layers([name]), "changes").select(changes.columns)

    def _names(self) -> list[str]:
        names = list_visible_names(self.spark, self.location)
        if not all(name[:_VERSION_DIGITS].isdigit() for name in names):
            raise ValueError(
                f"{self.location} holds other files than a table's numbered folders"
            )
        return names

    @staticmethod
    def _labelled(names: list[str], label: str) -> str | None:
        return next(
            (name for name in names if name[_VERSION_DIGITS:] == f"-changes-{label}"),
            None,
        )

    def _layers(self, names: list[str]) -> dict[str, list[str]]:
        return _layers(self.spark, self.location, names, self._listed)

    def _is_partitioned(self, layers: Collection[str]) -> bool:
        """Return whether partitioning applies. An unpartitioned table stays unpartitioned until it is replaced."""
        return self.partitioning is not None and "" not in layers

    def _part(self, layers: Collection[str]) -> Column:
        return self.partitioning(self.spark, layers)

    def _publish(
        self, rows: DataFrame, names: list[str], kind: str, layers: Collection[str]
    ) -> str:
        if not self._is_partitioned(layers):
            return _commit_next_version(rows, self.location, names, kind)
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._part(layers)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return _commit_next_version(
            partitioned_df, self.location, names, kind, partitionBy=_PARTITION_COLUMN
        )

    def _scan(self, layers: Mapping[str, list[str]], *kinds: str) -> DataFrame:
        """Read the folders of the given `kinds`, adding each row's folder version as `_number`."""
        folders = [
            f"{self.location}/{name}"
            + (f"/{_PARTITION_COLUMN}={partition}" if partition else "")
            for partition, names in layers.items()
            for name in names
            if _parse_folder_kind(name) in kinds
        ]
        schema = f"{self.schema}, {TOMBSTONE_COLUMN} BOOLEAN"
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, _number STRING").filter(
                F.lit(False)
            )
        version = F.regexp_extract("_metadata.file_path", f".*/({_VERSION_GLOB})-", 1)
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .withColumn("_number", version)
        )

    def _merge(self, layers: Mapping[str, list[str]]) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        base_df = self._scan(layers, "snapshot", "folded").select(columns)
        depth = max(
            (
                sum(_parse_folder_kind(name) == "changes" for name in names)
                for names in layers.values()
            ),
            default=0,
        )
        if not depth:
            return base_df
        changes = self._scan(layers, "changes")
        unchanged_df = join_null_safe(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        if depth > 1:
            changes = max_per_key(changes, self.keys, ["_number"], keep_rest=True)
        return unchanged_df.unionByName(
            changes.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(columns)
        )
