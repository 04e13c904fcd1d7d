"""Grade SQL answers by comparing their results with those of trusted queries.

Agents often submit equivalent queries, so the cost scales with distinct query plans rather than
submissions. Each trusted query runs once and is materialized. Results stay on the cluster; only
the summary metrics of each comparison are collected to the driver.
"""

from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, sha2, when

from rowsmith.functions.scores import MAX_SCORE, MIN_SCORE, overlap_score
from rowsmith.operators.comparison import Comparison
from rowsmith.operators.skew import lookup_join
from rowsmith.operators.sql_results import count_evaluated, with_unique_names
from rowsmith.operators.sql_runner import QueryError, SqlRunner, run_requests_in_batches
from rowsmith.sources.storage import materialize

# Scores for partially correct results.
SAME_COLUMNS_SCORE = 0.5
ONE_EXTRA_COLUMN_SCORE = 0.87
MORE_EXTRA_COLUMNS_SCORE = 0.74

_FINDINGS = """
    exercise_id long, answer_digest string, answer_error string, trusted_error string,
    actual_rows long, expected_rows long, returned_columns string,
    extra_columns long, missing_columns long, rows_equal boolean, overlap double
"""


class _TrustedResult(NamedTuple):
    """A trusted query with its materialized result."""

    query: DataFrame
    stored: DataFrame
    row_count: int


class _AnswerEvaluator:
    """Evaluates answers against one trusted result, caching the metrics by query plan.

    Queries that differ only in formatting, comments or table aliases have the same plan, and an
    answer with the same plan as the trusted query does not need to run.
    """

    def __init__(self, trusted: _TrustedResult | QueryError) -> None:
        self._trusted = trusted
        self._measured: dict[tuple, tuple[Lock, list[tuple[DataFrame, dict]]]] = {}

    def measure(self, answer: DataFrame) -> dict:
        cache_key = (answer.semanticHash(), *answer.columns)
        lock, cache_entries = self._measured.setdefault(cache_key, (Lock(), []))
        with lock:
            for cached_answer, metrics in cache_entries:
                if answer.sameSemantics(cached_answer):
                    return metrics
            cache_entries.append((answer, _compare(answer, self._trusted)))
            return cache_entries[-1][1]


def compare_answers(
    answers: DataFrame, exercises: DataFrame, runner: SqlRunner
) -> DataFrame:
    """Add comparison metrics to each row of ``answers`` whose ``exercise_id`` is in ``exercises``.

    The result of the row's ``answer`` is compared with that of the exercise's ``trusted_sql``.
    Numbers are compared at two decimal places, since floating-point sums depend on row order.

    * ``answer_error``, ``trusted_error``: the error message if the query failed, else null.
    * ``actual_rows``, ``expected_rows``, ``returned_columns``: null if the query failed.
    * ``extra_columns``, ``missing_columns``: the number of columns present on only one side.
    * ``rows_equal``: whether the answer has all trusted columns and the rows match on them.
    * ``overlap``: the fraction of distinct trusted rows returned, if the columns match.
    """
    trusted: dict[str | None, _TrustedResult | QueryError] = {}

    def evaluate_batch(batch: Sequence[Row]) -> list[dict]:
        trusted_queries = {row.trusted_sql for row in batch}
        uncached = list(trusted_queries - trusted.keys())
        trusted.update(
            zip(
                uncached,
                runner.run_each(
                    [(sql, _materialize_trusted_result) for sql in uncached]
                ),
                strict=True,
            )
        )
        evaluators = {sql: _AnswerEvaluator(trusted[sql]) for sql in trusted_queries}
        results = runner.run_each(
            [(row.answer, evaluators[row.trusted_sql].measure) for row in batch]
        )
        return [
            _build_result_record(row, result, trusted[row.trusted_sql])
            for row, result in zip(batch, results, strict=True)
        ]

    digest = sha2("answer", 256)
    trusted_sql_df = exercises.select("exercise_id", "trusted_sql")
    requests_df = (
        answers.select("exercise_id", "answer")
        .distinct()
        .join(trusted_sql_df, "exercise_id")
    )
    metrics_df = run_requests_in_batches(
        requests_df.withColumn("answer_digest", digest), evaluate_batch, _FINDINGS
    )
    keyed_df = answers.withColumn("answer_digest", digest)
    return lookup_join(keyed_df, metrics_df, ["exercise_id", "answer_digest"]).drop(
        "answer_digest"
    )


def score_exact(compared: DataFrame) -> DataFrame:
    """Add ``verdict``, ``score`` and ``feedback``. Matching only the columns earns half credit."""
    same_columns = (col("extra_columns") == 0) & (col("missing_columns") == 0)
    verdict = (
        when(_error_message().isNotNull(), "failed")
        .when((col("actual_rows") == 0) & (col("expected_rows") > 0), "empty")
        .when(same_columns & col("rows_equal"), "equal")
        .when(same_columns, "same_columns")
        .otherwise("other_columns")
    )
    score = (
        when(verdict == "equal", MAX_SCORE)
        .when(verdict == "same_columns", SAME_COLUMNS_SCORE)
        .otherwise(MIN_SCORE)
    )
    return compared.withColumns(
        {"verdict": verdict, "score": score, "feedback": _feedback_message()}
    )


def score_partial(compared: DataFrame) -> DataFrame:
    """Add ``score`` and ``feedback``, with partial credit for extra columns or overlapping rows."""
    rows_equal = col("rows_equal")
    extra_columns = col("extra_columns")
    score = (
        when(rows_equal & (extra_columns == 0), MAX_SCORE)
        .when(rows_equal & (extra_columns == 1), ONE_EXTRA_COLUMN_SCORE)
        .when(rows_equal, MORE_EXTRA_COLUMNS_SCORE)
        .otherwise(overlap_score(col("overlap")))
    )
    return compared.withColumns({"score": score, "feedback": _feedback_message()})


def _materialize_trusted_result(query: DataFrame) -> _TrustedResult:
    materialized_df = materialize(with_unique_names(query), "trusted").toDF(
        *query.columns
    )
    return _TrustedResult(query, materialized_df, materialized_df.count())


def _compare(answer: DataFrame, trusted: _TrustedResult | QueryError) -> dict:
    """Compute an answer's metrics, short-circuiting where its columns or query plan allow."""
    metrics = {"returned_columns": ", ".join(answer.columns)}
    if isinstance(trusted, QueryError):
        return metrics | {"actual_rows": count_evaluated(answer)}

    comparison = Comparison(answer, trusted.stored, places=2)
    metrics |= {
        "extra_columns": len(comparison.extra),
        "missing_columns": len(comparison.missing),
    }
    if answer.columns == trusted.query.columns and answer.sameSemantics(trusted.query):
        overlap = 1.0 if trusted.row_count else 0.0
        return metrics | {
            "actual_rows": trusted.row_count,
            "rows_equal": True,
            "overlap": overlap,
        }
    if comparison.extra or comparison.missing:
        row_count = count_evaluated(answer)
        if comparison.missing or row_count != trusted.row_count:
            return metrics | {"actual_rows": row_count, "rows_equal": False}

    summary = comparison.summary().first()
    return metrics | {
        "actual_rows": summary.actual_rows,
        "rows_equal": summary.surplus_rows == summary.missing_rows == 0,
        "overlap": None if comparison.extra else summary.overlap,
    }


def _build_result_record(
    request: Row, result: dict | QueryError, trusted: _TrustedResult | QueryError
) -> dict:
    record = {
        "exercise_id": request.exercise_id,
        "answer_digest": request.answer_digest,
    }
    if isinstance(trusted, QueryError):
        record["trusted_error"] = str(trusted)
    else:
        record["expected_rows"] = trusted.row_count
    return record | (
        {"answer_error": str(result)} if isinstance(result, QueryError) else result
    )


def _error_message() -> Column:
    trusted_error = concat(lit("The trusted query failed: "), "trusted_error")
    return coalesce("answer_error", trusted_error)


def _feedback_message() -> Column:
    row_count_message = format_string(
        "Returned %d rows of (%s); expected %d rows",
        "actual_rows",
        "returned_columns",
        "expected_rows",
    )
    return coalesce(_error_message(), row_count_message)
