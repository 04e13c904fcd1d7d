"""Idempotent Parquet sinks for ``foreachBatch`` that write each micro-batch exactly once.

Each batch is written to its own directory and becomes visible only once committed under its batch
ID. After a restart, Spark replays the last batch, and a table that already committed it skips it.
Each table has a single writer, which lists the directories once and then tracks commits in memory.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod
from pyspark.sql.types import IntegralType, StructType

from rowsmith.functions.aggregates import sum_columns
from rowsmith.operators.skew import top_n_per_key, filter_by_keys
from rowsmith.sources.records import from_records
from rowsmith.sources.storage import (
    DELTA,
    FULL,
    MANIFEST,
    Version,
    get_current_version,
    list_live_versions,
    new_version,
    read_manifest,
    versions,
    write_bytes,
)


class _BatchTable:
    """A versioned table at ``path``. Readers may omit ``schema`` once a batch is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        schema = schema or self._stored_schema()
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._scan(
            *[version.path for version in list_live_versions(self._spark, self._path)]
        )

    @cached_property
    def _latest(self) -> Version | None:
        return next(versions(self._spark, self._path), None)

    def _stored_schema(self) -> StructType | str:
        return self._spark.read.parquet(
            get_current_version(self._spark, self._path)
        ).schema

    def _is_replay(self, rows: DataFrame, batch_id: int) -> bool:
        latest = self._latest
        if latest is None or latest.number < batch_id:
            return False
        if latest.number > batch_id:
            raise RuntimeError(
                f"{self._path} is ahead of its checkpoint; use a new output folder"
            )
        # Force evaluation: a stateful query commits its state only if the batch is computed.
        rows.write.format("noop").mode("append").save()
        return True

    @contextmanager
    def _new_version(self, batch_id: int, kind: str) -> Iterator[Version]:
        with new_version(self._spark, self._path, batch_id, kind) as version_dir:
            yield Version(batch_id, kind, version_dir)
        self._latest = Version(batch_id, kind, version_dir)

    def _commit(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        with self._new_version(batch_id, kind) as version:
            rows.select(*self._schema.names).write.parquet(version.path)

    def _last_written(self) -> DataFrame:
        return self._scan(self._latest.path) if self._latest else self._scan()

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return from_records(self._spark, [], self._schema.toNullable().toDDL())
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows unless the batch is already committed."""
        if not self._is_replay(rows, batch_id):
            self._commit(rows, batch_id, DELTA)

    def last_batch(self) -> DataFrame:
        """Read the last committed batch from storage."""
        return self._last_written()


class TotalsTable(_BatchTable):
    """A small table of running totals per key, fully rewritten by each batch."""

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add a batch's increments to the totals unless the batch is already committed."""
        if not self._is_replay(increments, batch_id):
            measures = sum_columns(
                *[name for name in self._schema.names if name not in self._keys]
            )
            rows = increments.select(*self._schema.names).union(self._last_written())
            self._commit(rows.groupBy(*self._keys).agg(*measures), batch_id, FULL)


class KeyedTable(_BatchTable):
    """A merge-on-read table that supports upserts, with one row per non-null key.

    Keys are bucketed into ranges of ``BUCKET_WIDTH`` if the first key is an integer, otherwise by
    hash. A batch reads and writes only the buckets that contain its keys. It adds a delta, sorted
    by key, to each of them and compacts any that have accumulated ``MAX_DELTAS`` deltas.
    """

    BUCKET_WIDTH = 2**24
    HASH_BUCKETS = 8
    MAX_DELTAS = 16

    def read(self) -> DataFrame:
        """Read the latest row per key. The large base layers are anti-joined but never ranked."""
        parts = self._parts(next(versions(self._spark, self._path), None))
        base = self._layers({bucket: names[:1] for bucket, names in parts.items()})
        delta_parts = {
            bucket: names[1:] for bucket, names in parts.items() if names[1:]
        }
        if not delta_parts:
            return base
        deltas = self._layers(delta_parts)
        return self._newest(deltas).unionByName(
            base.join(deltas, self._keys, "left_anti")
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``batch_df``."""
        parts = self._parts(self._latest)
        buckets = self._buckets_of(batch_df) & parts.keys() if parts else ()
        if not buckets:
            return self._scan()
        stored = self._layers({bucket: parts[bucket] for bucket in buckets})
        return self._newest(stored, batch_df.select(*self._keys))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless the batch is already committed."""
        if self._is_replay(rows, batch_id):
            return
        # Spark fails to cache a batch that still has the sort order of a streaming aggregation.
        with persisted(
            rows.select(*self._schema.names).repartition(*self._keys)
        ) as rows:
            parts, buckets = self._parts(self._latest), self._buckets_of(rows)
            to_compact = [
                bucket
                for bucket in buckets
                if len(parts.get(bucket, ())) > self.MAX_DELTAS
            ]
            if to_compact:
                stored = self._newest(
                    self._layers({bucket: parts.pop(bucket) for bucket in to_compact})
                )
                rows = rows.unionByName(stored.join(rows, self._keys, "left_anti"))
            with self._new_version(batch_id, DELTA) as version:
                bucketed = rows.withColumn("bucket", self._bucket()).hint(
                    "rebalance", "bucket"
                )
                sorted_rows = bucketed.sortWithinPartitions("bucket", *self._keys)
                sorted_rows.write.partitionBy("bucket").parquet(version.path)
                parts |= {
                    bucket: [*parts.get(bucket, ()), version.name] for bucket in buckets
                }
                manifest = json.dumps({"schema": self._schema.toDDL(), "parts": parts})
                write_bytes(
                    self._spark, f"{version.path}/{MANIFEST}", manifest.encode()
                )

    def _stored_schema(self) -> str:
        if self._latest is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._path}")
        return read_manifest(self._spark, self._latest)["schema"]

    def _parts(self, version: Version | None) -> dict[str, list[str]]:
        """Map each bucket to the versions that contain its data, oldest first."""
        return read_manifest(self._spark, version)["parts"] if version else {}

    def _bucket(self) -> Column:
        if isinstance(self._schema[self._keys[0]].dataType, IntegralType):
            return expr(f"`{self._keys[0]}` div {self.BUCKET_WIDTH}")
        return pmod(F.hash(*self._keys), lit(self.HASH_BUCKETS))

    def _buckets_of(self, rows: DataFrame) -> set[str]:
        return {
            str(bucket)
            for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def _layers(self, parts: Mapping[str, Sequence[str]]) -> DataFrame:
        bucket_dirs = [
            f"{name}/bucket={bucket}" for bucket in parts for name in parts[bucket]
        ]
        return self._scan(*[f"{self._path}/{bucket_dir}" for bucket_dir in bucket_dirs])

    def _newest(self, layers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, limited to ``keys`` if set. Paths sort in batch order."""
        rows = layers.withColumn("_file", col("_metadata.file_path"))
        rows = rows if keys is None else filter_by_keys(rows, keys)
        latest = top_n_per_key(rows, self._keys, [desc("_file")], 1, "_place")
        return latest.select(*self._schema.names)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block to avoid recomputing it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
