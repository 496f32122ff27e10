"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from holdfast.session import build_session, default_settings
from tests.odd_rows import write_edge_case_data


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "holdfast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Otherwise RocksDB preallocates 70 MB of disk for every state partition of every stream.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            # Without Hadoop's native library, the default manager spawns several processes for every local rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that results must be combined across tasks."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset with 700 customers."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset with 7,000 customers, enough for model evaluation."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows added to every table."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_data(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
