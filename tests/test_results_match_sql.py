"""Check that each job with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rowsmith.cli import find_jobs
from rowsmith.session import create_child_session
from tests.helpers import assert_matches_sql, assert_same_rows, query, rows_of


def _find_jobs_with_sql():
    for name, job in find_jobs().items():
        module_name = f"{job.__module__}_sql"
        sql = find_spec(module_name) and getattr(
            import_module(module_name), name.upper(), None
        )
        if sql:
            yield name, (job, sql)


SQL_PARITY_CASES = dict(_find_jobs_with_sql())


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, odd_dir, empty_dir):
    """Submit all selected parity checks up front and yield their futures.

    The checks run concurrently because a single small job leaves most cores idle.
    """
    # Disable auto-broadcast on the edge-case data so joins are planned as if both sides were large.
    no_broadcast_session = create_child_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    setups = {
        "sample": (spark, sample_dir),
        "odd": (no_broadcast_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_parity(name, tables):
        (job, sql), (session, data_dir) = SQL_PARITY_CASES[name], setups[tables]
        assert tables != "sample" or query(data_dir, sql).num_rows > 0
        assert_matches_sql(job(session, data_dir), data_dir, sql)

    selected = [
        i.callspec.params for i in request.session.items if "checks" in i.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(check_parity, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_PARITY_CASES)
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "above_average_categories",
        "bottom_3_months",
        "high_ticket_sales",
        "monthly_software_totals",
        "orders_page",
        "revenue_per_unit_by_region",
        "salesperson_category_matrix",
        "top_customers_by_spend",
        "top_revenue_by_region",
        "top_salespersons",
        "year_over_year_overall",
        "yoy_growth",
    ],
)
def test_sorted_reports_match_sql_row_order(spark, sample_dir, name):
    job, sql = SQL_PARITY_CASES[name]
    expected = rows_of(query(sample_dir, sql))
    for actual_row, expected_row in zip(
        rows_of(job(spark, sample_dir)), expected, strict=True
    ):
        assert_same_rows([actual_row], [expected_row])


def test_customer_revenue_is_sorted_descending(spark, sample_dir):
    job, _ = SQL_PARITY_CASES["completed_revenue_by_customer"]
    revenues = [revenue for _, revenue in rows_of(job(spark, sample_dir))]
    assert revenues == sorted(revenues, reverse=True)


@pytest.mark.parametrize(
    "other", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (None, 0.5)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
