import os
from pathlib import Path

import pytest

from rowsmith.session import build_session
from rowsmith.sources.tables import TABLES
from tests.helpers import write_tables
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            # Without its native library, Hadoop spawns a process for every checksum file and link.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = spark.conf.getAll
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in reversed(changed_keys):
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ()))
