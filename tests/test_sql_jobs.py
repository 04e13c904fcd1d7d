"""Test SQL jobs against DuckDB query results and a pure-Python reference grader."""

import csv
import json
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache
from pathlib import Path

import pytest

from rowsmith.operators import sql_grading
from rowsmith.operators.sql_runner import QueryError, SqlRunner
from rowsmith.plans import grading, queries
from rowsmith.plans.grading_sql import GRADE_CSV_SUBMISSIONS
from rowsmith.sources.storage import get_current_version, versions
from rowsmith.sources.tables import SALE_RECORDS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    connect,
    make_df,
    query,
    to_records,
    rows_of,
    write_tables,
)

SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders")
TASK_TABLES = {"sql_fix": SHOP_TABLES, "query_reverse": ("sale_records",)}
ALL_TABLES = (*SHOP_TABLES, "sale_records")
SUBMISSIONS_SQL = (
    "FROM sql_submissions JOIN exercises USING (exercise_id) WHERE channel = 'submit'"
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@cache
def result_of(data_dir, tables, text):
    with connect(data_dir, tables) as connection:
        return brute_force.run_sql(connection, text)


@cache
def assess(data_dir, task_id, answer, trusted):
    results = [
        result_of(data_dir, TASK_TABLES[task_id], sql) for sql in (answer, trusted)
    ]
    return brute_force.compare_results(*results)


def expected_grades(data_dir, task_id, *metric_names):
    for row in to_records(
        query(data_dir, f"{SUBMISSIONS_SQL} AND task_id = '{task_id}'")
    ):
        metrics = assess(data_dir, task_id, row["answer"], row["trusted_sql"])
        yield (
            row["submission_id"],
            row["exercise_id"],
            *[metrics[name] for name in metric_names],
        )


def test_exact_grades(spark, data_dir):
    grades_df = grading.grade_sql_exact(spark, data_dir)
    metric_names = ("verdict", "exact", "actual_rows", "expected_rows")
    assert_same_rows(
        grades_df.drop("feedback"), expected_grades(data_dir, "sql_fix", *metric_names)
    )
    for row in to_records(grades_df):
        reports_row_count = f"Returned {row['actual_rows']} rows" in row["feedback"]
        assert reports_row_count == (row["verdict"] != "failed")


def test_partial_grades(spark, data_dir):
    grades_df = grading.grade_sql_partial(spark, data_dir).drop("feedback")
    metric_names = ("extra_columns", "missing_columns", "overlap", "partial")
    metric_names += ("actual_rows", "expected_rows")
    assert_same_rows(
        grades_df, expected_grades(data_dir, "query_reverse", *metric_names)
    )


def test_edge_case_answers_cover_all_score_tiers(odd_dir):
    verdicts = {row[2] for row in expected_grades(odd_dir, "sql_fix", "verdict")}
    assert verdicts == {"failed", "empty", "equal", "same_columns", "other_columns"}
    scores = {row[2] for row in expected_grades(odd_dir, "query_reverse", "partial")}
    assert scores == {0.01, 0.2, 0.4, 0.74, 0.87, 0.99}


def test_regression_suite(spark, data_dir):
    expected = []
    exercises_sql = (
        "FROM exercises WHERE faulty_sql IS NOT NULL AND trusted_sql IS NOT NULL"
    )
    for row in to_records(query(data_dir, exercises_sql)):
        # DuckDB allows a select alias in WHERE, which standard SQL does not.
        faulty_sql = "" if row["variant"] == "alias_in_where" else row["faulty_sql"]
        metrics = assess(data_dir, "sql_fix", faulty_sql, row["trusted_sql"])
        values = [
            metrics[name]
            for name in ("verdict", "exact", "actual_rows", "expected_rows")
        ]
        expected.append((row["exercise_id"], row["variant"], *values))
    assert_same_rows(grading.query_regression_suite(spark, data_dir), expected)


def scored_attempts(data_dir, tmp_path):
    """Yield each submission with its task ID and the score of its extracted answer payload."""
    submissions = rows_of(query(data_dir, "FROM csv_submissions"))
    payload_tables = {
        "csv_submissions": [
            (*row[:-1], brute_force.payload(row[-1]) or "") for row in submissions
        ],
        "order_files": rows_of(query(data_dir, "FROM order_files")),
    }
    grades_sql = f"FROM ({GRADE_CSV_SUBMISSIONS}) JOIN csv_submissions USING (submission_id, file_id)"
    for row in to_records(query(write_tables(tmp_path, payload_tables), grades_sql)):
        yield row | {"task_id": "csv_cleaning"}
    for row in to_records(query(data_dir, SUBMISSIONS_SQL)):
        if row["task_id"] in TASK_TABLES:
            answer = brute_force.payload(row["answer"])
            metrics = assess(data_dir, row["task_id"], answer, row["trusted_sql"])
            yield row | {
                "score": metrics["exact" if row["task_id"] == "sql_fix" else "partial"]
            }


def test_evaluates_agent_runs_end_to_end(spark, data_dir, tmp_path):
    scores_by_run = defaultdict(list)
    attempts = scored_attempts(data_dir, tmp_path / "unwrapped")
    for row in sorted(
        attempts, key=lambda row: (row["submitted_at"], row["submission_id"])
    ):
        scores_by_run[row["task_id"], row["run_id"]].append(row["score"])
    expected = []
    for run_key, scores in scores_by_run.items():
        max_attempts = 7 if run_key[0] == "query_reverse" else 5
        counted = scores[: min(max_attempts, [*scores, 0.99].index(0.99) + 1)]
        best = max(counted)
        history = ",".join(f"{score:.3f}" for score in counted)
        outcome = (
            best == 0.99 or len(counted) == max_attempts,
            best == 0.99,
            best > 0.01,
        )
        expected.append(
            (
                *run_key,
                len(counted),
                len(scores) - len(counted),
                history,
                best,
                *outcome,
            )
        )

    output_dir = str(tmp_path / "out")
    assert_same_rows(grading.evaluate_agent_runs(spark, data_dir, output_dir), expected)
    attempts_df = spark.read.parquet(
        f"{get_current_version(spark, output_dir)}/attempts"
    )
    assert attempts_df.count() == sum(row[2] for row in expected)


def test_sandbox_previews(spark, data_dir):
    submitted = query(
        data_dir, "SELECT answer FROM sql_submissions WHERE channel = 'sandbox'"
    )
    previews = to_records(queries.sql_sandbox_preview(spark, data_dir))
    assert {(row["answer"],): row["requests"] for row in previews} == Counter(
        rows_of(submitted)
    )
    for row in previews:
        is_allowed = row["answer"].strip().lower().startswith(("select", "with"))
        result = is_allowed and result_of(data_dir, ALL_TABLES, row["answer"])
        if not result:
            assert (
                row["status"] == ("failed" if is_allowed else "refused")
                and row["error"]
            )
            assert {row[name] for name in ("column_names", "row_count", "preview")} == {
                None
            }
            continue
        columns, rows = result
        preview_rows = json.loads(row["preview"])
        assert (row["status"], row["error"], row["column_names"]) == (
            "ok",
            None,
            ",".join(columns),
        )
        assert (row["row_count"], row["preview_rows"]) == (
            len(rows),
            min(len(rows), 50),
        )
        assert len(preview_rows) == row["preview_rows"]
        if "order by" in row["answer"].lower():
            for actual, expected in zip(preview_rows, rows, strict=False):
                assert_same_rows(
                    [tuple(actual)],
                    [tuple("NULL" if c is None else c for c in expected)],
                )


def test_expected_results(spark, data_dir, tmp_path):
    expected, results = [], {}
    exercises_sql = (
        "SELECT exercise_id, trusted_sql FROM exercises WHERE trusted_sql IS NOT NULL"
    )
    for exercise_id, sql in rows_of(query(data_dir, exercises_sql)):
        if not (result := result_of(data_dir, ALL_TABLES, sql)):
            expected.append((exercise_id, 0, None, None, None, None))
            continue
        columns, rows = result
        results[exercise_id] = (sql, columns, rows)
        for index, column in enumerate(columns):
            values = [row[index] for row in rows if row[index] is not None]
            is_numeric = values and isinstance(values[0], int | float | Decimal)
            total = float(sum(values)) if is_numeric else None
            null_count = len(rows) - len(values)
            expected.append(
                (exercise_id, index + 1, column, len(rows), null_count, total)
            )
    assert_same_rows(
        queries.build_expected_results(spark, data_dir, str(tmp_path)), expected
    )

    version_dir = Path(get_current_version(spark, str(tmp_path)).removeprefix("file:"))
    manifest_df = spark.read.parquet(str(version_dir / "manifest")).filter(
        "position = 1"
    )
    for exercise_id, result_dir in rows_of(manifest_df.select("exercise_id", "folder")):
        sql, columns, rows = results[exercise_id]
        [preview_path] = (version_dir / result_dir / "preview").glob("*.csv")
        with preview_path.open(newline="", encoding="utf-8") as file:
            header, *preview_rows = csv.reader(file)
        assert header == columns and len(preview_rows) == min(len(rows), 8)
        if " LIMIT " in sql:
            assert preview_rows == [[str(value) for value in row] for row in rows[:8]]


def test_adhoc_query_writes_full_result(spark, sample_dir, tmp_path):
    [report] = rows_of(
        queries.run_adhoc_sql(spark, sample_dir, output_dir=str(tmp_path))
    )
    columns, rows = result_of(sample_dir, ALL_TABLES, queries.UNITS_BY_SEGMENT)
    assert report == ("ok", ",".join(columns), len(rows), None)
    assert_same_rows(
        spark.read.parquet(f"{get_current_version(spark, str(tmp_path))}/result"), rows
    )


def test_adhoc_query_supports_duplicate_unnamed_and_dotted_columns(spark, odd_dir):
    sql = "SELECT region, region, NULL, COUNT(*), array(1) AS `a.b` FROM sale_records GROUP BY 1"
    report = queries.run_adhoc_sql(spark, odd_dir, sql).first()
    assert (report.status, report.row_count) == ("ok", 5)


def test_failed_adhoc_query_reports_error_without_publishing(spark, odd_dir, tmp_path):
    sql = "SELECT revenue / units_sold FROM sale_records"
    report = queries.run_adhoc_sql(spark, odd_dir, sql, str(tmp_path)).first()
    assert (report.status, report.row_count) == ("failed", None)
    assert "DIVIDE_BY_ZERO" in report.error
    assert list(versions(spark, str(tmp_path))) == []


def test_adhoc_query_supports_short_table_names(spark, odd_dir):
    sql = (
        "SELECT MAX(order_id) AS last_id FROM orders JOIN customers USING (customer_id)"
    )
    expanded_sql = sql.replace("orders", "shop_orders").replace(
        "customers", "shop_customers"
    )
    assert rows_of(queries.sql_query(spark, odd_dir, sql)) == rows_of(
        query(odd_dir, expanded_sql)
    )
    with pytest.raises(QueryError, match="read-only"):
        queries.sql_query(spark, odd_dir, "DROP VIEW sales")


def test_preview_serializes_mixed_data_types(spark, odd_dir):
    literals = "NULL, 1.50, 9007199254740993, double('NaN'), DATE '2024-01-02', array(1), true, 'é'"
    report = queries.sql_preview(
        spark, odd_dir, f"SELECT {literals} FROM sales"
    ).first()
    assert (report.status, report.row_count, report.preview_rows) == ("ok", 603, 50)
    expected = ["NULL", 1.5, 2**53 + 1, "nan", "2024-01-02", "[1]", True, "é"]
    assert json.loads(report.preview) == [expected] * 50


def test_compares_single_query_pair(spark, odd_dir):
    trusted_sql = "SELECT DISTINCT region FROM sale_records"
    [actual] = rows_of(
        grading.compare_queries(spark, odd_dir, f"{trusted_sql} LIMIT 3", trusted_sql)
    )
    feedback = "Returned 3 rows of (region); expected 5 rows"
    assert actual == ("same_columns", 0.5, 0.4, 0, 0, 0.6, feedback)


def test_queries_with_same_plan_are_compared_once(spark, odd_dir, monkeypatch):
    original_compare, calls = sql_grading._compare, []

    def compare_spy(answer, trusted):
        calls.append(answer)
        return original_compare(answer, trusted)

    monkeypatch.setattr(sql_grading, "_compare", compare_spy)
    trusted_sql = "SELECT sale_id FROM sale_records WHERE sale_id < 0"
    verdicts = {
        "SELECT sale_id FROM sale_records WHERE sale_id < 1": "same_columns",
        "select s.sale_id\nfrom sale_records s where s.sale_id < 1; -- again": "same_columns",
        "SELECT sale_id AS id FROM sale_records WHERE sale_id < 1": "other_columns",
        "SELECT sale_id FROM sale_records WHERE region = 'Fees'": "equal",
        "SELECT sale_id FROM sale_records WHERE region = 'FEES'": "empty",
    }
    compared_df = sql_grading.compare_answers(
        make_df(
            spark, [(1, sql) for sql in verdicts], "exercise_id long, answer string"
        ),
        make_df(spark, [(1, trusted_sql)], "exercise_id long, trusted_sql string"),
        SqlRunner(spark, odd_dir, [SALE_RECORDS]),
    )
    assert (
        dict(rows_of(sql_grading.score_exact(compared_df).select("answer", "verdict")))
        == verdicts
    )
    assert len(calls) == len(verdicts) - 1
