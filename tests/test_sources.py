"""Test tables, topics, scratch space and the catalog, including partial write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetfolio.sources.folders import prepare_replacement
from fleetfolio.sources.outputs import declare_table
from fleetfolio.sources.scratch import release_staged, new_scratch_path, stage
from fleetfolio.sources.tables import (
    TOMBSTONE_COLUMN,
    KEY_BUCKETS_SETTING,
    AppendTable,
    VersionedTable,
    hash_partitioner,
    replace_table,
    list_superseded_folders,
)
from fleetfolio.sources.topics import kafka_topic
from tests.support import assert_rows_equal

SCHEMA = "key STRING, value INT"


def create_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def create_failing_df(spark):
    value_col = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(1)
    return spark.range(0, 100, 1, 4).select(
        F.col("id").cast("string").alias("key"), value_col.alias("value")
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.append(create_df(spark, ("a", 1)), "first")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="lost"):
        table.append(create_failing_df(spark), "second")
    assert table.append(create_df(spark, ("b", 2)), "second")
    assert not table.append(create_df(spark, ("c", 3)), "second")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [("a", 1, "first"), ("b", 2, "second")]
    )
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_append_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(create_df(spark), "x/../../y")


def test_reading_missing_append_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        AppendTable(spark, str(tmp_path / "mistyped"), SCHEMA).read()


def test_change_sets_are_merged_on_read_until_compacted(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], max_change_sets=2
    )
    assert not table.exists()
    assert_rows_equal(table.read(), [])
    expected = {}
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, None: 2},
        {"c": 3},
        {"b": None, "a": 4},
        {"b": 5, None: None},
    ]
    for batch in batches:
        table.upsert(
            create_df(spark, *batch.items()).withColumn(
                TOMBSTONE_COLUMN, F.col("value").isNull()
            )
        )
        expected |= batch
        assert_rows_equal(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    superseded_folders = list_superseded_folders(spark, table.location)
    assert len(superseded_folders) == 3
    assert not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


def test_partitioned_table_reads_and_compacts_only_affected_buckets(
    spark, tmp_path, settings
):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        hash_partitioner("key"),
        max_change_sets=1,
    )
    expected = {str(i): 1 for i in range(40)}
    table.replace(create_df(spark, *expected.items()))
    settings({KEY_BUCKETS_SETTING: "3"})
    for batch in ({"0": 2, None: 2}, {"0": None}, {"0": 4}, {"0": 5}):
        table.upsert(
            create_df(spark, *batch.items()).withColumn(
                TOMBSTONE_COLUMN, F.col("value").isNull()
            )
        )
        expected |= batch
        assert_rows_equal(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    (bucket,) = {
        Path(file).parent.name
        for file in table.read(near=create_df(spark, ("0", 0))).inputFiles()
    }
    assert (
        bucket.endswith("-of-8")
        and [path.name for path in tmp_path.glob("*-folded/part=*")] == [bucket] * 2
    )
    superseded_folders = list_superseded_folders(spark, table.location)
    assert superseded_folders and not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


def test_failed_folder_replacement_preserves_existing_data(spark, tmp_path):
    prepare_replacement(create_df(spark, ("a", 1)), str(tmp_path), "rows")()
    with pytest.raises(Exception, match="lost"):
        prepare_replacement(create_failing_df(spark), str(tmp_path), "rows")
    commit = prepare_replacement(create_df(spark, ("b", 2)), str(tmp_path), "rows")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rows"), [("a", 1)])
    commit()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rows"), [("b", 2)])
    assert_rows_equal(
        spark.read.parquet(*list_superseded_folders(spark, str(tmp_path))), [("a", 1)]
    )


def test_release_deletes_files_only_for_staged_dataframes(spark):
    staged_df = stage(create_df(spark, ("a", 1)))
    files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
    with pytest.raises(KeyError):
        release_staged(spark.read.parquet(str(files[0].parent)))
    release_staged(staged_df)
    assert not any(file.exists() for file in files)


def test_replace_table_does_not_affect_existing_readers(spark, tmp_path):
    snapshot_df = replace_table(
        create_df(spark, ("a", 1)), str(tmp_path), partition_by="key"
    )
    replace_table(create_df(spark, ("b", 2)), str(tmp_path), partition_by="key")
    assert_rows_equal(VersionedTable(spark, str(tmp_path), SCHEMA).read(), [("b", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_append_table_accepts_new_loads_after_replace(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(create_df(spark, ("a", 1)), "old")
    assert list_superseded_folders(spark, table.location) == []
    table.replace(table.read().withColumn("value", F.lit(2)))
    table.append(create_df(spark, ("b", 3)), "new")
    assert_rows_equal(table.read(), [("a", 2), ("b", 3)])
    assert list_superseded_folders(spark, table.location) == [f"{tmp_path}/load=old"]


def test_failed_or_replayed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_df(spark, ("a", 1)), "batch-1")
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="lost"):
            write(create_failing_df(spark))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert_rows_equal(table.upsert(create_df(spark, ("a", 9)), "batch-1"), [("a", 1)])
    assert_rows_equal(table.read(), [("a", 2)])


def test_reading_plain_parquet_as_versioned_table_raises(spark, tmp_path):
    create_df(spark, ("a", 1)).write.parquet(str(tmp_path), "append")
    with pytest.raises(ValueError, match="other files"):
        VersionedTable(spark, str(tmp_path), SCHEMA).read()


def test_staging_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    staged_df = stage(create_df(spark, ("a", 1)))
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for file in staged_df.inputFiles()
    )
    assert_rows_equal(staged_df, [("a", 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "stage")


def test_redeclaring_table_preserves_files_and_rejects_managed_tables(spark, tmp_path):
    old_location = str(tmp_path / "old")
    new_location = str(tmp_path / "new")
    for location, value in ((old_location, 1), (new_location, 2)):
        create_df(spark, ("a", value)).write.parquet(location)
        declare_table(spark, "external_rows", location)
        assert_rows_equal(spark.table("external_rows"), [("a", value)])
    assert_rows_equal(spark.read.parquet(old_location), [("a", 1)])
    create_df(spark, ("kept", 0)).write.saveAsTable("managed_rows")
    with pytest.raises(ValueError, match="not an external table"):
        declare_table(spark, "managed_rows", new_location)


def test_kafka_credentials_are_escaped_and_hidden_from_repr():
    # These are dummy credentials.
    topic = kafka_topic("broker.example:9093", "telemetry", ("user", 'made"up\\'))
    assert topic.options["kafka.security.protocol"] == "SASL_SSL"
    assert topic.options["kafka.sasl.jaas.config"].endswith(
        'username="user" password="made\\"up\\\\";'
    )
    assert "made" not in repr(topic)
