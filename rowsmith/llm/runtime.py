"""Spark runtime helpers for intermediate tables, partitioning and shipping code to executors."""

import io
import math
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import rowsmith
from rowsmith.sources.sizes import estimate_size_bytes, get_max_partition_bytes
from rowsmith.sources.storage import scratch_dir, write_bytes

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes in size. Small row groups keep read batches small and the files splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def save_step(df: DataFrame, step_name: str, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to shared scratch space, or under ``folder``, and read it back.

    Downstream steps recover from this table if an executor is lost, so upstream shuffle files are
    cleaned up immediately and a job needs local disk for only one step at a time.
    """
    spark = df.sparkSession
    path = f"{folder}/{step_name}" if folder else scratch_dir(spark, step_name)
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that fits in one input split, so expensive work runs in parallel."""
    if estimate_size_bytes(df) > get_max_partition_bytes(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the shard count for a target ``shard_size``, with at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / shard_size),
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    _upload_library(spark.sparkContext)


@cache
def _upload_library(context: SparkContext) -> None:
    package_dir = Path(rowsmith.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from a --py-files archive, which Spark already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{scratch_dir(spark, 'code')}/rowsmith-library.zip"
    context.addPyFile(write_bytes(spark, path, buffer.getvalue()))
