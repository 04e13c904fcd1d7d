"""Test jobs on small synthetic tables against hand-computed expected rows."""

from datetime import UTC, datetime, timedelta

import pytest

from rowsmith.operators import csv_grading
from rowsmith.operators.profiles import profile_text_columns
from rowsmith.plans import (
    cleaning,
    csv_exchange,
    episodes,
    grading,
    loading,
    orders,
    reconciliation,
    sales,
)
from rowsmith.sources.storage import get_current_version
from rowsmith.sources.tables import CSV_SUBMISSIONS, ORDER_COLUMNS, ORDER_FILES
from tests.helpers import assert_same_rows, make_df, rows_of, write_tables

T0 = datetime(2024, 1, 1, tzinfo=UTC)
ORDERS_CSV_HEADER = ",".join(ORDER_COLUMNS)
TRUSTED_SQL = "SELECT order_id FROM shop_orders"
ORDER_CSV_LINE = "1,Ann,Uk,Pen,2.5,2,2024-01-05"


def make_event(event_id, episode_id, minute, score, reply=None, action="submit_query"):
    return (
        event_id,
        episode_id,
        T0 + timedelta(minutes=minute),
        T0,
        action,
        score,
        reply,
    )


INPUT_TABLES = {
    "exercises": [(1, "sql_fix", "ids", "submit_query", 3, TRUSTED_SQL, None)],
    "episodes": [
        (1, 1, "ant", T0),
        (2, 1, "ant", T0),
        (3, 1, "bee", T0),
        (4, 1, "cat", T0),
    ]
    + [(5, 1, None, T0)],
    "attempts": [
        make_event(11, 1, 0, 0.5, "```sql\nSELECT 1\n```"),
        make_event(12, 1, 0, 1.7, "SELECT 1"),
        make_event(12, 1, 0, 1.7, "SELECT 1"),
        make_event(13, 1, 1, 0.2, "SELECT 1"),
        make_event(21, 2, 5, 0.4),
        make_event(22, 2, 1, None),
        make_event(23, 2, 9, 1.0, action="clean_csv"),
        make_event(31, 3, 0, 0.3),
        make_event(41, 4, 0, float("nan")),
        make_event(42, 4, 1, 1.0, action="dance"),
        make_event(91, 9, 0, 1.0),
    ],
    "shop_customers": [
        (1, "Ann", "ann@example.org", "Canada"),
        (2, " Bo  b\t", " BO@example.org", "d'or-sud"),
        (3, "Cy", None, "Canada"),
        (4, " ", "", None),
    ],
    "shop_products": [(1, "Pen", "Office", 2.0), (2, "MONITOR arm", None, None)],
    "shop_orders": [
        (1, 1, 1, 3, 2.0, "2024-01-05", "completed"),
        (2, 3, 1, 2, 3.0, "2024-01-06", "completed"),
        (3, 4, 2, 0, 9.0, "2024-02-01", "completed"),
        (4, 1, 2, 3, 50.0, "2024-03-01", "Completed"),
        (5, 2, 2, 5, 20.0, "2024-03-02", "pending"),
    ],
    "order_replica": [
        (1, 1, 1, "003", "200e-2", "2024-01-05", "completed", T0),
        (1, 1, 1, "3", "2", "2024-01-05", "completed", T0),
        (3, 4, 2, " 0", "9.", "2024-02-01", "completed", T0),
        (4, 1, 2, "3", "50", None, "Completed", T0),
    ],
    "dirty_orders": [
        (1, "Ann", "uk", "Pen", "1,000", "2", "2024-01-05", "a", T0),
        (1, "Ann", "uk", "Pen", "1,000", "2", "2024-01-05", "b", T0),
        (1, " Ann", "UK", "Pen", "1000", "2.0", "2024-01-05", "a", T0),
        (2, "Bo", "uk", "Ink", "-5", "1", "2024-02-29", "a", T0),
        (2, "Bo", None, "Ink", "7", "1", "2024-02-29", "a", T0),
        (3, "Cy", "uk", "Ink", "7", "1", "2024-02-30", "a", T0),
    ],
    "sale_records": [
        (1, "North", "Ann", "Electronics", 1e12, 4, "10", 2024),
        (2, "South", "Bo", "Software", 1e12 - 4999, 0, "2", 2024),
        (3, "South", "Ann", "Software", 5000.0, 0, "2", 2023),
    ],
    "order_files": [
        (1, "standard", T0, f'{ORDERS_CSV_HEADER}\n2,"open\n\n{ORDER_CSV_LINE}'),
        (2, "standard", T0, ""),
    ],
    "csv_submissions": [
        (submission_id, submission_id, 1, T0, answer)
        for submission_id, answer in enumerate(
            [" \n", 'a,"b\n1,2', ORDERS_CSV_HEADER, 'a\n"1', "a\n1\n1,2", "a\n1"]
        )
    ],
    "sql_submissions": [
        (1, 1, 1, "submit", T0, "SELECT nothing"),
        (2, 1, 1, "submit", T0, "SELECT 1 AS order_id"),
    ],
}

EXPECTED_ROWS = {
    episodes.attempt_progress: [
        (11, 1, 1, 0.5, 0.5, 2, False),
        (12, 1, 2, 0.99, 0.99, 1, True),
        (22, 2, 1, 0.01, 0.01, 2, False),
        (21, 2, 2, 0.4, 0.4, 1, False),
        (23, 2, 3, 0.01, 0.4, 0, True),
        (31, 3, 1, 0.3, 0.3, 2, False),
        (41, 4, 1, 0.01, 0.01, 2, False),
    ],
    episodes.episode_summary: [
        (1, "sql_fix", 2, 0.99, 0.99, "0.500,0.990", True, True, True),
        (2, "sql_fix", 3, 0.01, 0.4, "0.010,0.400,0.010", True, False, True),
        (3, "sql_fix", 1, 0.3, 0.3, "0.300", False, False, True),
        (4, "sql_fix", 1, 0.01, 0.01, "0.010", False, False, False),
        (5, "sql_fix", 0, 0.0, 0.01, "", False, False, False),
    ],
    episodes.agent_leaderboard: [
        ("sql_fix", "ant", 2, 1, 0.5, 0.695, 2.0, 1),
        ("sql_fix", "bee", 1, 0, 0.0, 0.3, None, 2),
        ("sql_fix", "cat", 1, 0, 0.0, 0.01, None, 2),
    ],
    episodes.solve_rate_by_attempt: [
        (1, 1, 4, 4, 0, 0.0, 0.205),
        (1, 2, 4, 2, 1, 0.25, 0.425),
        (1, 3, 4, 1, 0, 0.25, 0.425),
    ],
    episodes.repeated_payloads: [(12, 1, 2, 11, 2)],
    cleaning.clean_customers: [
        (1, "Ann", "ann@example.org", "Canada", False),
        (2, "Bo  b", "bo@example.org", "D'Or-Sud", True),
        (3, "Cy", None, "Canada", False),
    ],
    cleaning.residual_duplicate_orders: [
        (1, 2, 1, "respelt", ""),
        (2, 2, 2, "conflicting", "country,price"),
    ],
    cleaning.clean_revenue_by_country: [
        ("UK", "2024-01", 2, 4, 4000.0, 4000.0),
        ("UK", "2024-02", 1, 1, -5.0, 3995.0),
        ("UNKNOWN", "2024-02", 1, 1, 7.0, 7.0),
    ],
    csv_exchange.order_file_previews: [
        (1, "standard", 1, 1, f"{ORDERS_CSV_HEADER}\n{ORDER_CSV_LINE}"),
        (2, "standard", 0, 0, ORDERS_CSV_HEADER),
    ],
    orders.top_customers_per_market: [
        ("Canada", "Office", 1, 1, "Ann", 6.0, 0.5),
        ("Canada", "Office", 2, 3, "Cy", 6.0, 0.5),
        ("unknown", "unknown", 1, 4, " ", 0.0, None),
    ],
    orders.completed_revenue_by_customer: [("Ann", 6.0), ("Cy", 6.0), (" ", 0.0)],
    orders.completed_orders_by_customer: [("Ann", 1), ("Cy", 1), (" ", 1)],
    orders.customers_over_quantity: [("Ann", 6)],
    orders.customers_missing_country: [(" ",)],
    orders.products_name_like: [(2, "MONITOR arm", None, None)],
    orders.top_customers_by_spend: [(1, 156.0), (2, 100.0), (3, 6.0)],
    orders.quantity_by_category: [("Office", 5), (None, 8)],
    orders.line_totals_over: [(150.0,)],
    orders.unique_buyers: [(4,)],
    orders.order_status_projection: [
        (1, "completed"),
        (2, "completed"),
        (3, "completed"),
        (4, "Completed"),
        (5, "pending"),
    ],
    orders.orders_with_status: INPUT_TABLES["shop_orders"][:3],
    orders.customers_in_country: [
        (1, "Ann", "ann@example.org", "Canada"),
        (3, "Cy", None, "Canada"),
    ],
    orders.order_product_names: [(1, "Pen"), (2, "Pen")]
    + [(n, "MONITOR arm") for n in (3, 4, 5)],
    reconciliation.reconcile_orders_by_month: [
        ("2024-01", 2, 2, 1, 1, 0.5, 0.4),
        ("2024-02", 1, 1, 0, 0, 1.0, 0.99),
        ("2024-03", 0, 2, 0, 2, 0.0, 0.01),
        ("unknown", 1, 0, 1, 0, 0.0, 0.01),
    ],
    sales.above_average_categories: [("Software", 1e12 + 1)],
    sales.top_revenue_by_region: [("North", 1e12, 4)],
    sales.revenue_per_unit_by_region: [("North", 2.5e11), ("South", None)],
    sales.cumulative_running_total: [
        ("10", 1e12, 1e12),
        ("2", 1e12 - 4999, 2e12 - 4999),
    ],
    sales.yoy_growth: [("North", 0.0, 1e12), ("South", 5000.0, 1e12 - 4999)],
    sales.high_ticket_sales: [
        (1, "Ann", "North", 1e12),
        (2, "Bo", "South", 1e12 - 4999),
    ],
    sales.year_over_year_overall: [(2023, 0, 5000.0), (2024, 4, 2e12 - 4999)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), EXPECTED_ROWS[job])


def test_validates_events_and_quarantines_invalid_rows(spark, data_dir, tmp_path):
    validated_df = episodes.attempt_validate(spark, data_dir).filter(
        "event_id IN (12, 22, 23, 42, 91)"
    )
    rejected = [(42, "bad_request"), (91, "unknown_episode")]
    accepted = [(12, "ok", 0.99), (22, "ok", 0.01), (23, "wrong_action", 0.01)]
    expected = accepted + [(*row, None) for row in rejected]
    assert_same_rows(validated_df.select("event_id", "status", "score"), expected)
    episodes.episode_summary(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        f"{get_current_version(spark, str(tmp_path))}/set_aside"
    )
    assert_same_rows(quarantined_df.select("event_id", "status"), rejected)


def test_profile_counts_numeric_values_of_any_magnitude(spark):
    df = make_df(
        spark, [("1e999",), ("9" * 400,), ("2",), ("1e-999",), ("inf",)], "v string"
    )
    assert rows_of(profile_text_columns(df, ["v"])["numeric_count", "whole_count"]) == [
        (4, 3)
    ]


def test_malformed_csv_answer_reports_parse_error(spark, data_dir):
    files_df = ORDER_FILES.read(spark, data_dir)
    scores_df = csv_grading.grade(CSV_SUBMISSIONS.read(spark, data_dir), files_df)
    assert [row.problem for row in scores_df.orderBy("submission_id").collect()] == [
        "The answer is blank",
        "The answer has a stray or unclosed quote in its header",
        "The answer has a header but no rows",
        "The answer has a stray or unclosed quote in a row",
        "The answer has a row with more fields than its header",
        None,
    ]


def test_stored_attempts_include_grading_feedback(spark, data_dir, tmp_path):
    grading.evaluate_agent_runs(spark, data_dir, str(tmp_path))
    attempts = spark.read.parquet(
        f"{get_current_version(spark, str(tmp_path))}/attempts"
    ).collect()
    feedback = {(row.task_id, row.submission_id): row.feedback for row in attempts}
    assert "UNRESOLVED_COLUMN" in feedback["sql_fix", 1]
    assert feedback["sql_fix", 2] == "Returned 1 rows of (order_id); expected 5 rows"
    assert feedback["csv_cleaning", 0] == "The answer is blank"
    assert feedback["csv_cleaning", 5].startswith("row_points 0.250, null_points")


def test_paginates_orders_and_filters_active_orders_by_country(spark, tmp_path):
    customers = [(1, "Ann", None, "Australia"), (2, "Bo", None, "australia")]
    order_specs = [
        (1, "completed"),
        (1, "pending"),
        (1, "Pending"),
        (2, "pending"),
        (9, "pending"),
    ]
    order_specs += [(1, "cancelled")] * 12
    rows = [
        (n, customer_id, 1, 1, 2.0, "2024-01-05", status)
        for n, (customer_id, status) in enumerate(order_specs, 1)
    ]
    input_dir = write_tables(
        tmp_path, {"shop_customers": customers, "shop_orders": rows}, files=2
    )
    assert [row[0] for row in rows_of(orders.orders_page(spark, input_dir))] == [
        7,
        6,
        5,
        4,
        3,
    ]
    expected = [(*row, "Ann", None, "Australia") for row in rows[:2]]
    assert_same_rows(orders.active_orders_in_country(spark, input_dir), expected)


def test_sales_rankings_break_ties_lexicographically_by_name_and_month(spark, tmp_path):
    records = [
        (1, "North", "Bo", "Software", 30.0, 1, "2", 2024),
        (2, "North", "Ann", "Software", 10.0, 1, "10", 2024),
        (3, "North", "Ann", "Hardware", 20.0, 1, "10", 2024),
        (4, "South", "Di", "software", 30.0, 1, "3", 2024),
        (5, "South", "Cy", "Software", 50.0, 1, "1", 2023),
        (6, "South", "Cy", "Software", -5.0, -1, "1", 2023),
    ]
    input_dir = write_tables(tmp_path, {"sale_records": records}, files=2)
    top_salespersons = [("Cy", 45.0, 1), ("Ann", 30.0, 2), ("Bo", 30.0, 1)]
    assert rows_of(sales.top_salespersons(spark, input_dir)) == top_salespersons
    bottom_months = [(2024, "10", 30.0), (2024, "2", 30.0), (2024, "3", 30.0)]
    assert rows_of(sales.bottom_3_months(spark, input_dir)) == bottom_months
    software_totals = [
        ("1", 2023, 2, 45.0),
        ("2", 2024, 1, 30.0),
        ("10", 2024, 1, 10.0),
    ]
    assert rows_of(sales.monthly_software_totals(spark, input_dir)) == software_totals
    top_per_region = [("North", "Ann", 30.0), ("South", "Cy", 45.0)]
    assert_same_rows(sales.top_salesperson_per_region(spark, input_dir), top_per_region)
    matrix = [
        ("Ann", 20.0, 10.0),
        ("Bo", 0.0, 30.0),
        ("Cy", 0.0, 45.0),
        ("Di", 0.0, 0.0),
    ]
    assert_same_rows(sales.salesperson_category_matrix(spark, input_dir), matrix)


def test_table_head_limits_feed_to_ten_lines_with_nulls_first_and_duplicates(
    spark, tmp_path
):
    later = T0 + timedelta(minutes=1)
    rows = [
        *[(1, "Ann", "Uk", "Pen", "2.5", "2", "2024-01-05", "a", later)] * 9,
        (7, ' Bo "B"', "", "Ink", "1,000", None, "x\ny", "a", T0),
        (None, " Cy ", None, None, None, None, None, "a", T0),
        (2, None, None, None, None, None, None, "A", later),
    ]
    head_df = csv_exchange.table_head(
        spark, write_tables(tmp_path, {"dirty_orders": rows}, files=2)
    )
    lines = [
        ORDERS_CSV_HEADER,
        ", Cy ,,,,,",
        '7," Bo ""B""",,Ink,"1,000",,"x\ny"',
        *[ORDER_CSV_LINE] * 8,
    ]
    expected = [("a", line_number, line) for line_number, line in enumerate(lines)]
    assert_same_rows(
        head_df, [*expected, ("A", 0, ORDERS_CSV_HEADER), ("A", 1, "2,,,,,,")]
    )


def test_constraint_violations_count_rows_and_distinct_keys(spark, tmp_path):
    keys = [(1, 1, 1), (1, 1, 1), (1, 8, 1), (2, 8, 7), (None, 9, 1), (None, None, 1)]
    replica_rows = [(*ids, "", None, "2024-01-05", "pending", T0) for ids in keys]
    input_dir = write_tables(tmp_path, INPUT_TABLES | {"order_replica": replica_rows})
    report = rows_of(loading.constraint_violations(spark, input_dir))
    assert len(report) == 20
    assert {row[3:] for row in report if row[0] == "shop_orders"} == {(0, 0, 5)}
    assert sorted(row[1:] for row in report if row[3]) == [
        ("foreign_key", "customer_id", 3, 2, 6),
        ("foreign_key", "product_id", 1, 1, 6),
        ("not_null", "customer_id", 1, 0, 6),
        ("not_null", "order_id", 2, 0, 6),
        ("not_null", "unit_price", 6, 0, 6),
        ("primary_key", "order_id", 2, 1, 6),
    ]


def test_submissions_over_attempt_limit_are_not_graded(spark, tmp_path, monkeypatch):
    graded_ids = []
    original_compare = grading.sql_grading.compare_answers

    def compare_spy(answers_df, *args):
        graded_ids.extend(row.submission_id for row in answers_df.collect())
        return original_compare(answers_df, *args)

    monkeypatch.setattr(grading.sql_grading, "compare_answers", compare_spy)
    submissions = [
        (0, 1, 1, "sandbox", T0, TRUSTED_SQL),
        (6, 1, 1, "submit", T0, TRUSTED_SQL),
    ]
    submissions += [
        (n, 1, 1, "submit", T0, "SELECT 1 AS order_id") for n in range(1, 6)
    ]
    input_dir = write_tables(
        tmp_path, INPUT_TABLES | {"sql_submissions": submissions, "csv_submissions": []}
    )
    expected_run = (
        "sql_fix",
        1,
        5,
        1,
        "0.500,0.500,0.500,0.500,0.500",
        0.5,
        True,
        False,
        True,
    )
    assert rows_of(grading.evaluate_agent_runs(spark, input_dir)) == [expected_run]
    assert sorted(graded_ids) == [1, 2, 3, 4, 5]
