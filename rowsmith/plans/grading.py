"""Score agents' answers on the three tasks, per submission and per run.

``time_limit`` is the timeout per SQL query in seconds. A query that exceeds it counts as failed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from rowsmith.functions.replies import payload
from rowsmith.operators import attempts, csv_grading, sql_grading
from rowsmith.operators.skew import top_n_per_key, lookup_join
from rowsmith.operators.sql_runner import DEFAULT_TIME_LIMIT, SqlRunner
from rowsmith.session import run_in_parallel
from rowsmith.sources.records import from_records
from rowsmith.sources.storage import materialize, publish, store
from rowsmith.sources.tables import (
    BUSINESS_TABLES,
    CSV_SUBMISSIONS,
    EXERCISES,
    ORDER_FILES,
    SALE_RECORDS,
    SHOP_TABLES,
    SQL_SUBMISSIONS,
    Table,
)

# Attempt limit per run for each task.
MAX_ATTEMPTS = {"csv_cleaning": 5, "sql_fix": 5, "query_reverse": 7}

_RUN_KEYS = ["task_id", "run_id"]
_SORT_COLUMNS = ["submitted_at", "submission_id"]


@dataclass(frozen=True)
class SqlTask:
    """A SQL exercise type, with the tables its queries may read and its scoring function."""

    task_id: str
    tables: Sequence[Table]
    score: Callable[[DataFrame], DataFrame]

    def grade(
        self, submissions: DataFrame, data_dir: str, time_limit: float
    ) -> DataFrame:
        """Score this task's submissions from the ``submit`` channel."""
        spark = submissions.sparkSession
        exercises = EXERCISES.read(spark, data_dir).filter(
            col("task_id") == self.task_id
        )
        runner = SqlRunner(spark, data_dir, self.tables, time_limit)
        answers = submissions.filter(col("channel") == "submit")
        return self.score(sql_grading.compare_answers(answers, exercises, runner))


SQL_FIX = SqlTask("sql_fix", SHOP_TABLES, sql_grading.score_exact)
QUERY_REVERSE = SqlTask("query_reverse", [SALE_RECORDS], sql_grading.score_partial)


def grade_csv_answers(
    spark: SparkSession,
    files_path: str,
    submissions_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each CSV answer against its file's cleaned reference data and publish ``scores``.

    The score is based on row count, nulls, numeric types and casing. An unparseable or empty
    answer, or one for a file without reference rows, has null points and the reason in ``problem``.
    """
    files = spark.read.schema(ORDER_FILES.schema).parquet(files_path)
    submissions = spark.read.schema(CSV_SUBMISSIONS.schema).parquet(submissions_path)
    return _publish_scores(csv_grading.grade(submissions, files), output_dir)


def grade_csv_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the CSV answers in a data directory using :func:`grade_csv_answers`."""
    paths = ORDER_FILES.path(data_dir), CSV_SUBMISSIONS.path(data_dir)
    return grade_csv_answers(spark, *paths, output_dir).drop("problem")


def submission_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submitted CSVs that get the maximum score despite incorrect values.

    Scoring does not compare values, so this checks each answer's rows against the reference rows.
    An answer is ``suspect`` if it has the maximum score but matches fewer than half of them.
    """
    files = ORDER_FILES.read(spark, data_dir)
    return csv_grading.audit_values(CSV_SUBMISSIONS.read(spark, data_dir), files)


def grade_sql_exact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Score each submitted SQL fix against the reference result and publish ``scores``.

    The ``verdict`` is ``equal`` (0.99) or ``same_columns`` (0.5), or else ``failed``, ``empty`` or
    ``other_columns`` (0.01). ``feedback`` contains the error or the actual and expected row counts.
    """
    scores = SQL_FIX.grade(
        SQL_SUBMISSIONS.read(spark, data_dir), data_dir, time_limit
    ).select(
        "submission_id",
        "exercise_id",
        "verdict",
        "score",
        "actual_rows",
        "expected_rows",
        "feedback",
    )
    return _publish_scores(scores, output_dir)


def grade_sql_partial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Score each submitted sales query with partial credit and publish ``scores``.

    Matching the reference rows scores 0.99, or 0.87 with one extra column and 0.74 with more.
    Matching only the columns scores 0.4 for a row ``overlap`` of at least half, and 0.2 for a
    smaller non-zero overlap.
    """
    submissions = SQL_SUBMISSIONS.read(spark, data_dir)
    scores = QUERY_REVERSE.grade(submissions, data_dir, time_limit).select(
        "submission_id",
        "exercise_id",
        "extra_columns",
        "missing_columns",
        "overlap",
        "score",
        "actual_rows",
        "expected_rows",
        "feedback",
    )
    return _publish_scores(scores, output_dir)


def query_regression_suite(
    spark: SparkSession, data_dir: str, time_limit: float = DEFAULT_TIME_LIMIT
) -> DataFrame:
    """Compare each faulty query in the catalog with its reference query, one verdict per pair.

    An ``equal`` verdict means the data does not expose the bug, so the exercise passes unfixed.
    """
    pairs = EXERCISES.read(spark, data_dir).dropna(subset=["faulty_sql", "trusted_sql"])
    candidates = pairs.select(
        "exercise_id", "variant", col("faulty_sql").alias("answer")
    )
    runner = SqlRunner(spark, data_dir, SHOP_TABLES, time_limit)
    scores = sql_grading.score_exact(
        sql_grading.compare_answers(candidates, pairs, runner)
    )
    return scores.select(
        "exercise_id", "variant", "verdict", "score", "actual_rows", "expected_rows"
    )


def compare_queries(
    spark: SparkSession,
    data_dir: str,
    candidate: str,
    trusted: str,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Score a query against a reference query using both exact-match and partial-credit rules."""
    record = {"exercise_id": 0, "answer": candidate, "trusted_sql": trusted}
    pair = from_records(
        spark, [record], "exercise_id long, answer string, trusted_sql string"
    )
    runner = SqlRunner(spark, data_dir, BUSINESS_TABLES, time_limit)
    exact_scores = sql_grading.score_exact(
        sql_grading.compare_answers(pair, pair, runner)
    )
    return sql_grading.score_partial(
        exact_scores.withColumnRenamed("score", "exact_score")
    ).select(
        "verdict",
        "exact_score",
        col("score").alias("partial_score"),
        "extra_columns",
        "missing_columns",
        "overlap",
        "feedback",
    )


def evaluate_agent_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Evaluate agent runs on all three tasks by extracting and scoring each answer's payload.

    A run ends once it reaches the maximum score or the attempt limit; later rows are ``ignored``.
    Publishes one record per run to ``runs``, and one per counted attempt to ``attempts``, where
    ``feedback`` explains the score. Rows past the attempt limit are not graded.
    """
    answer_payload = coalesce(payload(col("answer")), lit(""))
    files = ORDER_FILES.read(spark, data_dir)
    csv_submissions = CSV_SUBMISSIONS.read(spark, data_dir)
    sql_submissions = SQL_SUBMISSIONS.read(spark, data_dir)
    submitted_attempts = _get_submitted_attempts(
        csv_submissions, sql_submissions, EXERCISES.read(spark, data_dir)
    )
    max_attempts = max(MAX_ATTEMPTS.values())
    ranked_attempts = materialize(
        top_n_per_key(
            submitted_attempts, _RUN_KEYS, _SORT_COLUMNS, max_attempts, "attempts_used"
        ),
        "attempts",
    )

    def score_task(
        task_id: str, submissions: DataFrame, grade_fn: Callable
    ) -> DataFrame:
        limit = MAX_ATTEMPTS[task_id]
        allowed_attempts = ranked_attempts.filter(
            (col("task_id") == task_id) & (col("attempts_used") <= limit)
        )
        answers = submissions.join(allowed_attempts, "submission_id", "left_semi")
        scores = grade_fn(
            materialize(answers.withColumn("answer", answer_payload), "answers")
        )
        scored_attempts = allowed_attempts.join(
            scores.select("submission_id", "score", "feedback"), "submission_id"
        )
        return materialize(
            scored_attempts.withColumn("max_attempts", lit(limit)), "scores"
        )

    tasks = [
        partial(
            score_task,
            "csv_cleaning",
            csv_submissions,
            partial(_grade_csv_attempts, files),
        )
    ]
    for task in (SQL_FIX, QUERY_REVERSE):
        grade_fn = partial(task.grade, data_dir=data_dir, time_limit=time_limit)
        tasks.append(partial(score_task, task.task_id, sql_submissions, grade_fn))
    scored_attempts = reduce(DataFrame.union, run_in_parallel(spark, tasks))
    with publish(spark, output_dir) as publish_dir:
        counted_attempts = store(
            attempts.track_progress(scored_attempts, _RUN_KEYS),
            f"{publish_dir}/attempts",
        )
        runs = (
            counted_attempts.groupBy(*_RUN_KEYS)
            .agg(*attempts.final_state_aggregates())
            .join(submitted_attempts.groupBy(*_RUN_KEYS).count(), _RUN_KEYS)
            .withColumn("ignored", col("count") - col("attempts_used"))
            .select(
                *_RUN_KEYS,
                "attempts_used",
                "ignored",
                "scores",
                "best_score",
                "done",
                "solved",
                "success",
            )
        )
        return store(runs, f"{publish_dir}/runs")


def _get_submitted_attempts(
    csv_submissions: DataFrame, sql_submissions: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Return the task, run, timestamp and ID of every answer submitted for scoring."""
    sql_exercises = exercises.filter(
        col("task_id").isin(SQL_FIX.task_id, QUERY_REVERSE.task_id)
    )
    submitted = sql_submissions.filter(col("channel") == "submit").drop("answer")
    sql_attempts = lookup_join(
        submitted, sql_exercises.select("exercise_id", "task_id"), "exercise_id"
    )
    csv_attempts = csv_submissions.withColumn("task_id", lit("csv_cleaning"))
    return csv_attempts.select(*_RUN_KEYS, *_SORT_COLUMNS).union(
        sql_attempts.select(*_RUN_KEYS, *_SORT_COLUMNS)
    )


def _grade_csv_attempts(files: DataFrame, answers: DataFrame) -> DataFrame:
    scores = csv_grading.grade(answers, files)
    point_columns = [name for name in scores.columns if name.endswith("_points")]
    breakdown = format_string(
        ", ".join(f"{name} %.3f" for name in point_columns), *point_columns
    )
    return scores.withColumn("feedback", coalesce("problem", breakdown))


def _publish_scores(scores: DataFrame, output_dir: str | None) -> DataFrame:
    with publish(scores.sparkSession, output_dir) as publish_dir:
        return store(scores, f"{publish_dir}/scores")
