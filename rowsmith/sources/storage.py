"""Scratch space and atomically committed output directories on any Hadoop file system.

Outputs are never overwritten, renamed or deleted. Every write goes to a new version directory that
becomes visible when its commit marker is created. A job that fails partway therefore leaves the
previous version current, even on object stores, which have no atomic rename.
"""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Version kinds: a full snapshot supersedes all earlier versions, while a delta adds to them.
FULL = "full"
DELTA = "delta"

# Optional per-version manifest. Its "parts" key names all the versions this one depends on.
MANIFEST = "_MANIFEST.json"

_MARKER = "_COMMITTED"
_LISTED_VERSION = re.compile(rf"/((\d+)-({FULL}|{DELTA})-[0-9a-f]+)[,}}]")
_TEMPORARY_FOLDER_LOCK = Lock()


class Version(NamedTuple):
    """A numbered version directory of an output."""

    number: int
    kind: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        with _TEMPORARY_FOLDER_LOCK:
            root = f"file://{_get_temp_dir().name}"
    return f"{root.rstrip('/')}/rowsmith-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    path = scratch_dir(spark, label)
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage with a scratch table, which survives executor loss and has a known size."""
    return store(rows, scratch_dir(rows.sparkSession, label))


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield a new directory path and commit it as the current version of ``output_dir`` on success.

    Without an ``output_dir`` the version is published in scratch space.
    """
    root = output_dir or scratch_dir(spark, "output")
    latest = next(versions(spark, root), None)
    with new_version(spark, root, latest.number + 1 if latest else 1, FULL) as path:
        yield path
    logger.info("Published %s", path)


def get_current_version(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest committed version in ``output_dir``."""
    latest = next(versions(spark, output_dir), None)
    if latest is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")
    return latest.path


@contextmanager
def new_version(
    spark: SparkSession, root: str, number: int, kind: str
) -> Iterator[str]:
    """Yield a new version path under ``root`` and commit it if the context exits without error."""
    file_system, hadoop_path = _resolve_path(
        spark, f"{root}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
    )
    yield hadoop_path.toString()
    file_system.create(hadoop_path.suffix(f"/{_MARKER}"), False).close()


def versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions under ``root``, newest first, checking commit markers lazily."""
    file_system, _ = _resolve_path(spark, root)
    for version in _list_version_folders(spark, root):
        if file_system.exists(
            spark._jvm.org.apache.hadoop.fs.Path(version.path, _MARKER)
        ):
            yield version


def list_live_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the latest full version and all subsequent deltas, oldest first."""
    live_versions = []
    for version in versions(spark, root):
        live_versions.append(version)
        if version.kind == FULL:
            break
    return live_versions[::-1]


def list_obsolete_folders(spark: SparkSession, root: str) -> list[str]:
    """List superseded and abandoned directories under ``root`` for a retention job to delete."""
    live_versions = list_live_versions(spark, root)
    # A directory numbered above the latest version may belong to a run still in progress.
    latest_number = live_versions[-1].number if live_versions else -1
    if live_versions and is_file(spark, f"{live_versions[-1].path}/{MANIFEST}"):
        referenced_names = {live_versions[-1].name}.union(
            *read_manifest(spark, live_versions[-1])["parts"].values()
        )
        live_versions = [
            version for version in live_versions if version.name in referenced_names
        ]
    candidates = {
        version
        for version in _list_version_folders(spark, root)
        if version.number <= latest_number
    }
    return sorted(version.path for version in candidates.difference(live_versions))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def read_manifest(spark: SparkSession, version: Version) -> dict:
    """Read and parse a version's ``MANIFEST`` file."""
    file_system, hadoop_path = _resolve_path(spark, f"{version.path}/{MANIFEST}")
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small payload to a new file and return its fully qualified path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return hadoop_path.toString()


def _list_version_folders(spark: SparkSession, root: str) -> list[Version]:
    """List all version directories under ``root``, committed or not, newest first."""
    file_system, hadoop_path = _resolve_path(spark, root)
    if not file_system.exists(hadoop_path):
        return []
    # Fetching the listing as a single string takes one JVM call instead of several per directory.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    matches = _LISTED_VERSION.findall(
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    )
    parent = hadoop_path.toString()
    all_versions = [
        Version(int(number), kind, f"{parent}/{name}") for name, number, kind in matches
    ]
    return sorted(all_versions, reverse=True)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="rowsmith-", ignore_cleanup_errors=True)
