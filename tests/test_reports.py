"""Tests for tie-breaking, rounding and physical plans in the order and sales reports."""

import csv
from pathlib import Path

import pytest

from rowsmith.plans import (
    csv_exchange,
    episodes,
    orders,
    quality,
    reconciliation,
    sales,
)
from rowsmith.sources.storage import get_current_version
from tests.helpers import assert_same_rows, get_physical_plan, rows_of, write_tables


def write_sales_dir(tmp_path, *sale_values):
    """Write a sales table and return its data directory.

    Each sale is given as ``(salesperson, category, revenue, month, year)``.
    """
    rows = [(n, "North", *sale[:3], 1, *sale[3:]) for n, sale in enumerate(sale_values)]
    return write_tables(tmp_path, {"sale_records": rows})


def test_totals_tie_when_equal_after_rounding_to_cents(spark, tmp_path):
    split_sales = [("b", "B", revenue, "10", 2024) for revenue in (0.1, 0.2)]
    data_dir = write_sales_dir(tmp_path, *split_sales, ("a", "A", 0.3, "2", 2024))
    assert sales.top_salespersons(spark, data_dir, 1).first().salesperson == "a"
    assert sales.top_salesperson_per_region(spark, data_dir).first().salesperson == "a"
    assert sales.bottom_3_months(spark, data_dir, 1).first().sale_month == "10"
    assert sales.above_average_categories(spark, data_dir).isEmpty()


def test_running_totals_round_to_cents_and_compare_only_consecutive_years(
    spark, tmp_path
):
    amounts = [
        (1.005, "3", 2021),
        (-0.125, "03", 2021),
        (1.76, "3", 2022),
        (5.0, "3", 2024),
    ]
    data_dir = write_sales_dir(tmp_path, *[("a", "A", *amount) for amount in amounts])
    assert_same_rows(
        sales.calendar_running_totals(spark, data_dir),
        [
            ("a", 2021, 3, 0.88, 0.88, None, None),
            ("a", 2022, 3, 1.76, 1.76, 0.88, 1.0),
            ("a", 2024, 3, 5.0, 5.0, None, None),
        ],
    )


def test_published_report_preserves_sort_order_across_files(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sales.publish_sales_reports(spark, sample_dir, str(tmp_path))
    version_dir = Path(get_current_version(spark, str(tmp_path)).removeprefix("file:"))
    files = sorted((version_dir / "high_ticket_sales").glob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    expected = rows_of(sales.high_ticket_sales(spark, sample_dir))
    assert len(files) > 1
    assert [int(row["sale_id"]) for row in rows] == [row[0] for row in expected]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(sales.top_revenue_by_region(spark, sample_dir))
    assert "EqualTo(product_category,Electronics), EqualTo(sale_year,2024)" in plan
    assert "salesperson" not in plan


def test_orders_are_aggregated_before_join(spark, sample_dir, no_broadcast):
    join_inputs = get_physical_plan(
        orders.customers_over_quantity(spark, sample_dir)
    ).split("Join")[1]
    assert "partial_sum(quantity" in join_inputs


@pytest.mark.parametrize("job", [orders.orders_page, orders.top_customers_by_spend])
def test_top_n_avoids_global_sort(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        csv_exchange.csv_scan_inferred,
        episodes.solve_rate_by_attempt,
        episodes.attempt_validate,
        orders.order_product_names,
        quality.quality_score_tables,
        reconciliation.reconcile_order_differences,
        sales.above_average_categories,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, sample_dir, no_broadcast, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert [node for node in ("Python", "Cartesian", "Broadcast") if node in plan] == []
