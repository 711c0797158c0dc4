"""Folder operations on any Hadoop-compatible file system available to Spark."""

import re
from collections.abc import Callable
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

BACKUP_MARKER = "_earlier"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The SQL catalog would resolve a relative one against its warehouse folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    file_system, path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent`. Only that folder is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/fleetfolio-{uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def list_visible_names(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of non-hidden entries matching a glob, or an empty list if the folder is missing."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(
        path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    if not len(statuses):
        return []
    # Format all paths as {parent/a,parent/b} in one JVM call to avoid several Py4J round trips per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    names = f",{joined_paths[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _write_to_staging(rows: DataFrame, parent: str, name: str, **options):
    """Write `rows` to a staging folder next to `parent/name`. Return the file system, staging path and target path."""
    if not re.fullmatch(r"\w[\w.=-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits and the characters _ . = -"
        )
    staging_location = f"{parent}/_unfinished-{uuid4().hex}"
    rows.write.save(staging_location, **{"format": "parquet", **options})
    return (
        *resolve_hadoop_path(rows.sparkSession, staging_location),
        resolve_hadoop_path(rows.sparkSession, f"{parent}/{name}")[1],
    )


def publish_folder(rows: DataFrame, parent: str, name: str, **options) -> bool:
    """Atomically publish `rows` as the Parquet folder `parent/name`.

    Return False without evaluating `rows` if the folder already exists. `options` are passed to the writer.
    """
    file_system, target_path = resolve_hadoop_path(
        rows.sparkSession, f"{parent}/{name}"
    )
    if file_system.exists(target_path):
        return False
    file_system, staging_path, target_path = _write_to_staging(
        rows, parent, name, **options
    )
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise OSError(
            f"could not publish {parent}/{name}; is another job writing to this table?"
        )
    return True


def prepare_replacement(
    rows: DataFrame, parent: str, name: str, **options
) -> Callable[[], None]:
    """Stage `rows` and return a fast commit function that replaces the folder `parent/name` with them.

    The previous contents are backed up under `parent`/`BACKUP_MARKER` so that a bad write can be rolled back.
    """
    spark = rows.sparkSession
    file_system, staging_path, target_path = _write_to_staging(
        rows, parent, name, **options
    )

    def commit() -> None:
        if file_system.exists(target_path):
            make_folder(spark, f"{parent}/{BACKUP_MARKER}")
            backup_location = (
                f"{parent}/{BACKUP_MARKER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
            file_system.rename(
                target_path, resolve_hadoop_path(spark, backup_location)[1]
            )
        if file_system.exists(target_path) or not file_system.rename(
            staging_path, target_path
        ):
            raise OSError(
                f"could not replace {parent}/{name}; is another job writing to it?"
            )

    return commit
