"""Run untrusted SQL queries concurrently against named tables, read-only and with a timeout.

This guards against mistakes and attempted writes. It does not replace access control:
a query can still read whatever the cluster's catalog lets the application read.
"""

import logging
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, wait
from functools import partial
from itertools import islice
from queue import SimpleQueue
from threading import Thread
from typing import TypeVar

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.errors import ParseException, PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, Row, SparkSession

from rowsmith.functions.text import WHITE_SPACE
from rowsmith.session import create_child_session, run_in_parallel
from rowsmith.sources.records import from_records
from rowsmith.sources.storage import scratch_dir
from rowsmith.sources.tables import Table

T = TypeVar("T")

# Timeout per query, and the grace period for its cancelled jobs to stop, in seconds.
DEFAULT_TIME_LIMIT = 3600.0
_GRACE_PERIOD = 5.0
# Polling interval for a running query, in seconds.
_POLL_PERIOD = 0.2
# Session config key for the maximum number of concurrent queries.
TEXTS_AT_ONCE = "spark.rowsmith.sql.textsAtOnce"
_TEXTS_PER_BATCH = 1000
_THREAD_NAME = "rowsmith-sql"

_SETTINGS = {
    # Use ANSI SQL regardless of the caller's session config.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.caseSensitive": "false",
    # Queries may not read files by path, or config and environment variables through ${...}.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    # Submitted SQL cannot be salted manually, so let AQE split any skewed join it detects.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Ways a read-only query can execute arbitrary code: Java reflection and TRANSFORM ... USING.
_JAVA_CALLS = ("reflect", "try_reflect", "java_method")
_SCRIPT_NODE = (
    '"class":"org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation"'
)

# Matches SQL whose first semicolon outside quotes and comments is followed only by comments.
_COMMENT = r"--[^\r\n]*+|/\*.*?(?:\*/|\Z)"
_QUOTED = r"""(?:\b[rR])?'[^']*+'?|"[^"]*+"?|`[^`]*+`?"""
_TERMINATED = re.compile(
    rf"((?:{_QUOTED}|{_COMMENT}|[^;])*+);(?:[\s;]|{_COMMENT})*+", re.DOTALL
)

# SQLSTATE classes caused by the query: unsupported feature, cardinality, data, syntax, raise_error.
_OWN_FAULT = re.compile(r"SQLSTATE: (?:0A|21|22|42|P0)")
# Storage and cluster failures, which affect correct and incorrect queries alike.
_STORAGE_ERRORS = ("[FAILED_READ_FILE", "[PATH_NOT_FOUND", "[PATH_ALREADY_EXISTS")
_CLUSTER_FAULT = re.compile(
    r"SQLSTATE: (?:08|58)|FetchFailed|ExecutorLostFailure|TaskResultLost|SparkContext"
    r"|Master removed our application"
)


class QueryError(Exception):
    """A failure caused by the query itself rather than by storage or the cluster."""


class SqlRunner:
    """Runs queries in an isolated session with only the given tables from ``data_dir`` registered.

    ``aliases`` maps additional view names to tables. Concurrent queries share the cluster, so
    lower ``at_once`` to give each query more resources within its time limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[Table],
        time_limit: float = DEFAULT_TIME_LIMIT,
        aliases: Mapping[str, Table] | None = None,
        at_once: int | None = None,
    ) -> None:
        PySparkLogger.getLogger("SQLQueryContextLogger").addFilter(_should_log)
        self._spark = spark
        self._time_limit = time_limit
        self._at_once = at_once or int(spark.conf.get(TEXTS_AT_ONCE, "8"))
        # The fair scheduler shares the cluster between pools, so each running query acquires one.
        self._pools = SimpleQueue()
        for index in range(self._at_once):
            self._pools.put(f"sql-{index}")
        self._borrowed: set[str] = set()
        self._session = create_child_session(spark, _SETTINGS)
        self._state = self._session._jsparkSession.sessionState()
        for name in _JAVA_CALLS:
            self._state.catalog().dropTempFunction(name, True)
        for table in tables:
            table.register(self._session, data_dir)
        for alias, table in (aliases or {}).items():
            self._session.table(table.name).createTempView(alias)

    def run(self, text: str | None, action: Callable[[DataFrame], T]) -> T:
        """Apply ``action`` to the query's DataFrame and return its result, or raise :class:`QueryError`.

        The time limit covers both planning and the action. Under the fair scheduler, it excludes
        time spent waiting for cores held by other queries.
        """
        pool = self._pools.get()
        job_tag = f"sql-{uuid.uuid4().hex}"
        future = Future()

        @inheritable_thread_target(self._spark)
        def execute_query() -> None:
            try:
                self._set_up_thread(pool, job_tag)
                future.set_result(action(self._session.sql(self._single_query(text))))
            except (PySparkException, Py4JJavaError) as error:
                future.set_exception(_translate_error(error))
            except Exception as error:
                future.set_exception(error)

        try:
            self._borrowed.add(pool)
            Thread(target=execute_query, name=_THREAD_NAME, daemon=True).start()
            if self._ends_in_time(pool, future):
                return future.result()
            Thread(target=self._cancel, args=(job_tag, future), daemon=True).start()
            wait([future], _GRACE_PERIOD)
            raise QueryError(f"Stopped at the limit of {self._time_limit:g} seconds")
        finally:
            self._borrowed.discard(pool)
            self._pools.put(pool)

    def run_each(
        self, tasks: Sequence[tuple[str | None, Callable[[DataFrame], T]]]
    ) -> list[T | QueryError]:
        """:meth:`run` each ``(text, action)`` concurrently, returning query errors as results.

        Queries are not retried. Storage and cluster failures are raised rather than returned.
        """

        def try_run(
            text: str | None, action: Callable[[DataFrame], T]
        ) -> T | QueryError:
            try:
                return self.run(text, action)
            except QueryError as error:
                return error

        return run_in_parallel(
            self._spark, [partial(try_run, *task) for task in tasks], self._at_once
        )

    def _set_up_thread(self, pool: str, job_tag: str) -> None:
        """Make the current thread's Spark jobs run in ``pool`` and be cancellable by ``job_tag``."""
        sc = self._session.sparkContext
        sc.setLocalProperty("spark.scheduler.pool", pool)
        sc.addJobTag(job_tag)
        sc.setInterruptOnCancel(True)
        # The parser reads its dialect settings from the thread's active session.
        jvm_session_cls = sc._jvm.org.apache.spark.sql.SparkSession
        jvm_session_cls.setActiveSession(self._session._jsparkSession)

    def _ends_in_time(self, pool: str, future: Future) -> bool:
        """Return whether the query finishes within its limit, excluding time starved of cores.

        Spark does not preempt running tasks, so a runaway query can block the others.
        """
        remaining_seconds = self._time_limit
        while remaining_seconds > 0:
            start = time.monotonic()
            if wait([future], min(remaining_seconds, _POLL_PERIOD)).done:
                return True
            if not self._is_crowded_out(pool):
                remaining_seconds -= time.monotonic() - start
        return False

    def _is_crowded_out(self, pool: str) -> bool:
        """Return whether a query is starved of cores by another, whose timeout bounds the wait."""
        return self._cores_of(pool) == 0 and any(
            map(self._cores_of, self._borrowed - {pool})
        )

    def _cores_of(self, pool: str) -> int | None:
        """Return the number of running tasks in a pool, or None if it has nothing to schedule."""
        pool_option = self._session.sparkContext._jsc.sc().getPoolForName(pool)
        if pool_option.isEmpty() or pool_option.get().schedulableQueue().isEmpty():
            return None
        return pool_option.get().runningTasks()

    def _cancel(self, job_tag: str, future: Future) -> None:
        """Cancel the query's jobs until it ends, as one cancellation may fall between two jobs."""
        while not future.done():
            self._session.sparkContext.cancelJobsWithTag(job_tag)
            wait([future], 0.2)

    def _single_query(self, text: str | None) -> str:
        """Validate that ``text`` is one read-only query and return it without a trailing semicolon.

        ``spark.sql`` executes commands eagerly, even after a WITH clause, so the SQL must first
        pass the rule in Spark's grammar that accepts only queries.
        """
        query = (text or "").strip(WHITE_SPACE)
        if match := _TERMINATED.fullmatch(query):
            query = match[1]
        if not query:
            raise QueryError("The text is blank")
        query = re.sub(
            f"{_QUOTED}|{_COMMENT}", _escape_backslashes, query, flags=re.DOTALL
        )
        try:
            plan = self._state.sqlParser().parseQuery(query)
        except ParseException as error:
            raise QueryError(
                f"Not a single read-only query: {_translate_error(error)}"
            ) from None
        if _SCRIPT_NODE in plan.toJSON():
            raise QueryError("Queries may not run scripts")
        return query


def run_requests_in_batches(
    requests_df: DataFrame,
    answer: Callable[[Sequence[Row]], list[Mapping]],
    schema: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Apply ``answer`` to batches of distinct SQL requests and return its records as a DataFrame.

    SQL can only be submitted from the driver, not from executors. Requests are fetched, processed
    and written one batch at a time, so their number is not limited by driver memory.
    """
    spark = requests_df.sparkSession
    request_iter = requests_df.toLocalIterator()
    records, spill_dir = [], None
    while batch := list(islice(request_iter, batch_size or _TEXTS_PER_BATCH)):
        if records:
            spill_dir = spill_dir or scratch_dir(spark, "answers")
            from_records(spark, records, schema).write.mode("append").parquet(spill_dir)
        records = answer(batch)
    last_batch_df = from_records(spark, records, schema)
    return (
        last_batch_df
        if spill_dir is None
        else spark.read.schema(schema).parquet(spill_dir).union(last_batch_df)
    )


def _should_log(record: logging.LogRecord) -> bool:
    """Suppress PySpark's stack traces on query threads, where failures are expected results."""
    return record.threadName != _THREAD_NAME


def _escape_backslashes(token: re.Match) -> str:
    """Escape backslashes in string literals so Spark reads them literally, as standard SQL does."""
    return token[0].replace("\\", "\\\\") if token[0].startswith("'") else token[0]


def _translate_error(error: PySparkException | Py4JJavaError) -> Exception:
    """Convert a Spark error to a one-line QueryError; return infrastructure errors unchanged."""
    causes, cause = [], getattr(
        error, "java_exception", getattr(error, "_origin", None)
    )
    while cause is not None:
        causes.append(cause)
        cause = cause.getCause()
    messages = [cause.getMessage() or cause.toString() for cause in causes] or [
        str(error)
    ]
    if any(message.startswith(_STORAGE_ERRORS) for message in messages):
        return error
    query_errors = [message for message in messages if _OWN_FAULT.search(message)]
    if not query_errors and (
        any(map(_CLUSTER_FAULT.search, messages)) or any(map(_is_io_error, causes))
    ):
        return error
    return QueryError((query_errors or messages)[-1].strip().partition("\n")[0])


def _is_io_error(cause: JavaObject) -> bool:
    return is_instance_of(SparkContext._gateway, cause, "java.io.IOException")
