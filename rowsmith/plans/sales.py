"""Standard sales reports, run individually or published together."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowsmith.functions.aggregates import total
from rowsmith.operators import sales_reports as reports
from rowsmith.session import run_in_parallel
from rowsmith.sources.csv_files import write_csv
from rowsmith.sources.storage import materialize, publish
from rowsmith.sources.tables import SALE_RECORDS

# Default report parameters.
YEAR = 2024
TOP_N = 3
HIGH_TICKET_THRESHOLD = 5000.0
REGIONAL_CATEGORY = "Electronics"
MONTHLY_CATEGORY = "Software"
MATRIX_CATEGORIES = ("Hardware", "Software")


def top_revenue_by_region(
    spark: SparkSession,
    data_dir: str,
    category: str = REGIONAL_CATEGORY,
    year: int = YEAR,
) -> DataFrame:
    """Return revenue and units per region for one category and year, highest revenue first."""
    return reports.revenue_by_region(SALE_RECORDS.read(spark, data_dir), category, year)


def monthly_software_totals(
    spark: SparkSession, data_dir: str, category: str = MONTHLY_CATEGORY
) -> DataFrame:
    """Return transaction count and revenue per year and month for a category (default Software)."""
    return reports.monthly_totals(SALE_RECORDS.read(spark, data_dir), category)


def top_salespersons(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the top salespeople by all-time revenue, with their distinct category counts."""
    return reports.best_sellers(SALE_RECORDS.read(spark, data_dir), count)


def revenue_per_unit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per unit sold in each region, highest first."""
    return reports.revenue_per_unit(SALE_RECORDS.read(spark, data_dir))


def top_salesperson_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single salesperson with the highest revenue in each region."""
    return reports.best_seller_per_region(SALE_RECORDS.read(spark, data_dir))


def cumulative_running_total(
    spark: SparkSession, data_dir: str, year: int = YEAR, calendar: bool = False
) -> DataFrame:
    """Return one year's monthly revenue and running total, in lexicographic or calendar order."""
    return reports.running_total(SALE_RECORDS.read(spark, data_dir), year, calendar)


def bottom_3_months(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the months with the lowest revenue across all years."""
    return reports.worst_months(SALE_RECORDS.read(spark, data_dir), count)


def above_average_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories whose revenue is above the mean of all category totals."""
    return reports.categories_above_mean(SALE_RECORDS.read(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Pivot each region's revenue into columns for ``year`` and the previous year."""
    return reports.pivot_revenue_by_year(
        SALE_RECORDS.read(spark, data_dir), year - 1, year
    )


def salesperson_category_matrix(
    spark: SparkSession, data_dir: str, categories: tuple[str, ...] = MATRIX_CATEGORIES
) -> DataFrame:
    """Pivot each salesperson's revenue into one column per requested category."""
    return reports.pivot_revenue_by_category(
        SALE_RECORDS.read(spark, data_dir), *categories
    )


def high_ticket_sales(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_TICKET_THRESHOLD
) -> DataFrame:
    """Return individual sales with revenue above ``threshold``, highest first."""
    return reports.sales_above(SALE_RECORDS.read(spark, data_dir), threshold)


def year_over_year_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units and revenue per year."""
    return reports.yearly_totals(SALE_RECORDS.read(spark, data_dir))


def calendar_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's monthly revenue, year-to-date total and year-over-year growth."""
    return reports.monthly_revenue_by_seller(SALE_RECORDS.read(spark, data_dir))


def publish_sales_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the twelve standard reports as CSV directories, with a manifest of control totals.

    Each report is read back to record its columns, row count and the sum of its double columns in
    the manifest. Ten reports are derived from two small rollups, so the sales table is scanned
    four times instead of twelve.
    """
    sales_df = SALE_RECORDS.read(spark, data_dir)
    rollups = [
        reports.rollup(
            sales_df, "region", "product_category", "sale_year", "sale_month"
        ),
        reports.rollup(sales_df, "region", "product_category", "salesperson"),
    ]
    monthly_df, seller_df = run_in_parallel(
        spark, [partial(materialize, df, "rollup") for df in rollups]
    )
    report_dfs = {
        "high_ticket_sales": reports.sales_above(sales_df, HIGH_TICKET_THRESHOLD),
        "top_revenue_by_region": reports.revenue_by_region(
            monthly_df, REGIONAL_CATEGORY, YEAR
        ),
        "monthly_software_totals": reports.monthly_totals(monthly_df, MONTHLY_CATEGORY),
        "revenue_per_unit_by_region": reports.revenue_per_unit(monthly_df),
        "cumulative_running_total": reports.running_total(monthly_df, YEAR),
        "bottom_3_months": reports.worst_months(monthly_df, TOP_N),
        "above_average_categories": reports.categories_above_mean(sales_df),
        "yoy_growth": reports.pivot_revenue_by_year(monthly_df, YEAR - 1, YEAR),
        "year_over_year_overall": reports.yearly_totals(monthly_df),
        "top_salespersons": reports.best_sellers(seller_df, TOP_N),
        "top_salesperson_per_region": reports.best_seller_per_region(seller_df),
        "salesperson_category_matrix": reports.pivot_revenue_by_category(
            seller_df, *MATRIX_CATEGORIES
        ),
    }
    with publish(spark, output_dir) as folder:
        manifest_entries = run_in_parallel(
            spark,
            [
                partial(_write_report, df, name, folder)
                for name, df in report_dfs.items()
            ],
        )
        return write_csv(
            reduce(DataFrame.union, manifest_entries).coalesce(1), f"{folder}/manifest"
        )


def _write_report(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a report as CSV and return its manifest row."""
    written_df = write_csv(rows, f"{folder}/{name}")
    totals = [
        total(column)
        for column, data_type in written_df.dtypes
        if data_type == "double"
    ]
    return written_df.agg(
        lit(name).alias("report"),
        lit(",".join(written_df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        sum(totals, lit(0.0)).alias("control_total"),
    )
