import os
from contextlib import ExitStack

import pytest

from fleetfolio.operators.ordered import MIN_SLICE_ROWS_SETTING
from fleetfolio.session import build_session, temporary_settings
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and a tiny slice size to expose time zone and slicing bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        MIN_SLICE_ROWS_SETTING: "2",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    """Create a dirty copy of the tiny sample with extra nulls, duplicates, and hot keys holding a third of all rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request, settings):
    """Parametrize over the unmodified sample and the dirty copy, forcing large-table query plans for the latter."""
    if request.param == "rough_dir":
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            }
        )
    return request.getfixturevalue(request.param)
