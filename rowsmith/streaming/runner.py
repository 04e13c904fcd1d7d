"""Shared output paths, session setup and query execution for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowsmith.session import create_child_session
from rowsmith.sources.storage import scratch_dir
from rowsmith.sources.tables import Table

# Late data must not be dropped, so state is never evicted. RocksDB keeps it off-heap, and changelog
# checkpointing makes commit cost scale with the batch's changes. Caller settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """A single run of a streaming job, with its tables and checkpoints stored under ``output_dir``.

    Declare the sinks with :meth:`append_to` and :meth:`for_each_batch`, then call :meth:`process`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
        interval: str | None,
    ) -> None:
        session_conf = spark.conf.getAll
        settings = {
            key: session_conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }
        self._session = create_child_session(spark, settings)
        self._data_dir = data_dir
        self._root = output_dir or scratch_dir(spark, "stream")
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._writers: dict[str, DataStreamWriter] = {}

    def path(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self._root}/{name}"

    def read(self, table: Table) -> DataFrame:
        """Read an input table as a stream."""
        return table.read_stream(self._session, self._data_dir, self._files_per_batch)

    def append_to(self, name: str, df: DataFrame) -> None:
        """Append a stream to a Parquet table. Spark's file sink guarantees exactly-once writes."""
        self._writers[name] = df.writeStream.format("parquet").option(
            "path", self.path(name)
        )

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each batch's new or updated rows to ``handler``. A restart may replay a batch."""
        self._writers[name] = df.writeStream.outputMode("update").foreachBatch(handler)

    def process(self) -> None:
        """Process all available input, or run until interrupted if ``interval`` is set."""
        queries = []
        try:
            for name, writer in self._writers.items():
                writer = writer.option(
                    "checkpointLocation", self.path(f"checkpoints/{name}")
                )
                queries.append(writer.trigger(**self._trigger).start())
            # Poll each query with a short timeout so that a failure in any of them is raised.
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
