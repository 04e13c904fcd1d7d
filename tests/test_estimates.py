"""Check that approximate results are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from rowsmith.operators.comparison import Comparison
from rowsmith.plans import estimates, reconciliation
from rowsmith.plans.common_sql import ORDER_COLUMNS
from rowsmith.plans.reconciliation_sql import RECONCILE_ORDERS, normalized_orders_sql
from tests.helpers import query, to_records, rows_of


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def paired(approx_df, data_dir, sql):
    return zip(
        sorted(rows_of(approx_df)), sorted(rows_of(query(data_dir, sql))), strict=True
    )


def test_unique_buyers(spark, data_dir):
    sql = """
        SELECT coalesce(month, 'all months'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, left(order_date, 7) AS month FROM shop_orders) GROUP BY ROLLUP (month)
    """
    for estimate, exact in paired(
        estimates.approx_unique_buyers(spark, data_dir), data_dir, sql
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2] == pytest.approx(exact[2], rel=0.02, abs=2)


def test_duplicate_rate(spark, data_dir):
    distinct_count_sql = f"count(DISTINCT row({ORDER_COLUMNS}))"
    sql = f"SELECT feed, count(*), {distinct_count_sql} FROM dirty_orders GROUP BY feed"
    for estimate, exact in paired(
        estimates.approx_duplicate_rate(spark, data_dir), data_dir, sql
    ):
        assert estimate[:2] == exact[:2] and 1 <= estimate[2] <= estimate[1]
        assert estimate[2] == pytest.approx(exact[2], rel=0.02, abs=2)
        assert estimate[3] == 1 - estimate[2] / estimate[1]


def test_revenue_percentiles(spark, data_dir):
    sql = "SELECT region, product_category, count(*), list_sort(list(revenue)) FROM sale_records"
    approx_df = estimates.approx_revenue_percentiles(spark, data_dir)
    for estimate, (*group, revenues) in paired(
        approx_df, data_dir, f"{sql} GROUP BY ALL"
    ):
        assert list(estimate[:3]) == group and list(estimate[3:]) == sorted(
            estimate[3:]
        )
        tolerance = 0.002 * len(revenues) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(revenues, value) + 1
            max_rank = bisect_right(revenues, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(revenues)
                <= max_rank + tolerance
            )


def test_row_overlap(spark, data_dir):
    [estimate] = to_records(reconciliation.approx_row_overlap(spark, data_dir))
    [exact] = to_records(query(data_dir, RECONCILE_ORDERS))
    distinct_sql = f"SELECT DISTINCT * EXCLUDE (synced_at, month) FROM ({normalized_orders_sql('order_replica')})"
    assert estimate == {
        "actual_rows": exact["actual_rows"],
        "expected_rows": exact["expected_rows"],
        "actual_distinct": pytest.approx(
            query(data_dir, distinct_sql).num_rows, rel=0.03, abs=2
        ),
        "overlap": pytest.approx(exact["overlap"], abs=0.02),
    }


@pytest.mark.parametrize(
    ("actual", "expected", "overlap"),
    [
        ((16_000, 2_000_000), (0, 40_000), 0.6),
        ((40, 2_000_000), (0, 100), 0.6),
        ((0, 100), (0, 500_000), 0.0),
        ((0, 0), (0, 9), 0.0),
        ((0, 100_000), (0, 0), 0.0),
        ((100_000, 500_000), (0, 400_000), 0.75),
    ],
)
def test_overlap_estimate_is_accurate_for_imbalanced_table_sizes(
    spark, actual, expected, overlap
):
    estimate = (
        Comparison(spark.range(*actual), spark.range(*expected)).estimate().first()
    )
    assert estimate.overlap == pytest.approx(overlap, abs=0.02)
