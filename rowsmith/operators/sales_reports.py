"""Sales reports.

Most use only additive aggregates, so they also run on a :func:`rollup` that keeps their grouping
columns. Floating-point sums vary slightly with row order, so rankings treat totals that are equal
to the cent as tied and break ties by name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    first,
    struct,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from rowsmith.functions.aggregates import sum_columns, total_where
from rowsmith.functions.numbers import to_cents
from rowsmith.operators.skew import top_n_per_key


def rollup(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue and units by ``keys``, with the number of sales per group in ``sale_count``."""
    sale_count = count("*").alias("sale_count")
    return sales.groupBy(*keys).agg(*sum_columns("revenue", "units_sold"), sale_count)


def revenue_by_region(sales: DataFrame, category: str, year: int) -> DataFrame:
    """Return revenue and units per region for one category and year, highest revenue first."""
    return (
        sales.filter((col("product_category") == category) & (col("sale_year") == year))
        .groupBy("region")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
        )
        .orderBy(desc("total_revenue"), "region")
    )


def monthly_totals(sales: DataFrame, category: str) -> DataFrame:
    """Return a category's monthly transactions and revenue, by year and then descending revenue."""
    transaction_count = (
        F.sum("sale_count") if "sale_count" in sales.columns else count("*")
    )
    return (
        sales.filter(col("product_category") == category)
        .groupBy("sale_month", "sale_year")
        .agg(
            transaction_count.alias("num_transactions"),
            F.sum("revenue").alias("monthly_revenue"),
        )
        .orderBy("sale_year", desc("monthly_revenue"), "sale_month")
    )


def best_sellers(sales: DataFrame, limit: int) -> DataFrame:
    """Return the top sellers by revenue, with the number of distinct categories each sold."""
    return (
        sales.groupBy("salesperson")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            count_distinct("product_category").alias("categories_sold"),
        )
        .orderBy(F.round("total_revenue", 2).desc(), "salesperson")
        .limit(limit)
    )


def revenue_per_unit(sales: DataFrame) -> DataFrame:
    """Return each region's revenue per unit, highest first; null if its units sum to 0."""
    return (
        sales.groupBy("region")
        .agg(
            try_divide(F.sum("revenue"), F.sum("units_sold")).alias(
                "avg_revenue_per_unit"
            )
        )
        .orderBy(desc_nulls_last("avg_revenue_per_unit"), "region")
    )


def best_seller_per_region(sales: DataFrame) -> DataFrame:
    """Return the single highest-revenue seller in each region."""
    totals = sales.groupBy("region", "salesperson").agg(F.sum("revenue").alias("rev"))
    sort_keys = [F.round("rev", 2).desc(), "salesperson"]
    return top_n_per_key(totals, ["region"], sort_keys, 1).drop("place")


def running_total(sales: DataFrame, year: int, calendar: bool = False) -> DataFrame:
    """Return one year's monthly revenue with its running total.

    Months are stored as strings and accumulate in lexicographic order (1, 10, 11, 12, 2, ...)
    unless ``calendar`` is set.
    """
    sort_keys = (
        [col("sale_month").try_cast("int"), "sale_month"]
        if calendar
        else ["sale_month"]
    )
    cumulative_revenue = F.sum("monthly_rev").over(
        Window.partitionBy("sale_year").orderBy(*sort_keys)
    )
    return (
        sales.filter(col("sale_year") == year)
        .groupBy("sale_year", "sale_month")
        .agg(F.sum("revenue").alias("monthly_rev"))
        .select(
            "sale_month", "monthly_rev", cumulative_revenue.alias("cumulative_revenue")
        )
    )


def worst_months(sales: DataFrame, limit: int) -> DataFrame:
    """Return the months with the lowest revenue, in ascending order of revenue."""
    return (
        sales.groupBy("sale_year", "sale_month")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.round("total_revenue", 2), "sale_year", "sale_month")
        .limit(limit)
    )


def categories_above_mean(sales: DataFrame) -> DataFrame:
    """Return categories whose revenue exceeds the mean of all category totals, highest first.

    Floating-point sums depend on row order, so decimal sums are compared unless they overflow.
    """
    decimal_revenue = col("revenue").try_cast("decimal(28, 6)")
    totals = sales.groupBy("product_category").agg(
        F.sum("revenue").alias("cat_rev"),
        when(F.max(F.abs("revenue")) < 1e21, try_sum(decimal_revenue)).alias("exact"),
    )
    overall_stats = struct(
        count("cat_rev").alias("categories"),
        when(count("exact") == count("cat_rev"), try_sum("exact")).alias("exact"),
        avg("cat_rev").alias("mean"),
    )
    exceeds_exact_mean = try_multiply("exact", "overall.categories") > col(
        "overall.exact"
    )
    return (
        totals.withColumn("overall", totals.agg(overall_stats).scalar())
        .filter(coalesce(exceeds_exact_mean, col("cat_rev") > col("overall.mean")))
        .select("product_category", "cat_rev")
        .orderBy(desc("cat_rev"), "product_category")
    )


def pivot_revenue_by_year(sales: DataFrame, *years: int) -> DataFrame:
    """Pivot each region's revenue into ``rev_<year>`` columns, with 0 for years without sales."""
    revenue_cols = [
        total_where(col("sale_year") == year, "revenue").alias(f"rev_{year}")
        for year in years
    ]
    return sales.groupBy("region").agg(*revenue_cols).orderBy("region")


def pivot_revenue_by_category(sales: DataFrame, *categories: str) -> DataFrame:
    """Pivot seller revenue into ``<category>_rev`` columns, sorted descending by the first."""
    column_names = [f"{category.lower()}_rev" for category in categories]
    revenue_cols = [
        total_where(col("product_category") == category, "revenue").alias(name)
        for category, name in zip(categories, column_names, strict=True)
    ]
    return (
        sales.groupBy("salesperson")
        .agg(*revenue_cols)
        .orderBy(desc(column_names[0]), "salesperson")
    )


def sales_above(sales: DataFrame, threshold: float) -> DataFrame:
    """Return individual sales with revenue above ``threshold``, highest first."""
    return (
        sales.filter(col("revenue") > threshold).select(
            "sale_id", "salesperson", "region", "revenue"
        )
        # Including the ID avoids skewed sort partitions when many sales have the same revenue.
        .orderBy(desc("revenue"), "sale_id")
    )


def yearly_totals(sales: DataFrame) -> DataFrame:
    """Return total units and revenue per year, earliest first."""
    return (
        sales.groupBy("sale_year")
        .agg(
            F.sum("units_sold").alias("total_volume"),
            F.sum("revenue").alias("gross_revenue"),
        )
        .orderBy("sale_year")
    )


def monthly_revenue_by_seller(sales: DataFrame) -> DataFrame:
    """Return each seller's monthly revenue, year-to-date total and year-over-year growth.

    Revenue is summed in exact cents. Sales whose month is not a number from 1 to 12 are excluded.
    """
    monthly = (
        sales.filter(col("sale_month").rlike(r"^(?:0?[1-9]|1[0-2])\z"))
        .groupBy(
            "salesperson", "sale_year", col("sale_month").cast("long").alias("month")
        )
        .agg(F.sum(to_cents(col("revenue"))).alias("cents"))
        .repartition("salesperson")
    )
    ytd_window = Window.partitionBy("salesperson", "sale_year").orderBy("month")
    same_month_window = Window.partitionBy("salesperson", "month").orderBy("sale_year")
    prior_year_window = same_month_window.rangeBetween(-1, -1)
    cents = col("cents")
    prior_year_cents = col("previous")
    return monthly.withColumn("previous", first(cents).over(prior_year_window)).select(
        "salesperson",
        "sale_year",
        "month",
        (cents / 100).alias("monthly_rev"),
        (F.sum(cents).over(ytd_window) / 100).alias("year_to_date"),
        (prior_year_cents / 100).alias("previous_rev"),
        when(prior_year_cents > 0, (cents - prior_year_cents) / prior_year_cents).alias(
            "growth"
        ),
    )
