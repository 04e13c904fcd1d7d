"""Analytical queries over the shop's customers, products and orders.

String comparisons are case- and whitespace-sensitive. Orders with an unknown customer or product
are dropped by any job that joins that table. Totals are pre-aggregated by id before names are
joined, so the join sees one row per customer or product regardless of order skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, isnull, try_divide

from rowsmith.functions.aggregates import sum_columns
from rowsmith.functions.numbers import to_cents
from rowsmith.functions.text import contains_ignoring_case
from rowsmith.operators.skew import top_n_per_key, lookup_join
from rowsmith.sources.storage import materialize
from rowsmith.sources.tables import SHOP_CUSTOMERS, SHOP_ORDERS, SHOP_PRODUCTS, Table


def order_status_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and status of every order."""
    return SHOP_ORDERS.read(spark, data_dir).select("order_id", "status")


def orders_with_status(
    spark: SparkSession, data_dir: str, status: str = "completed"
) -> DataFrame:
    """Return the orders with the given status."""
    return SHOP_ORDERS.read(spark, data_dir).filter(col("status") == status)


def orders_page(
    spark: SparkSession, data_dir: str, skip: int = 10, size: int = 5
) -> DataFrame:
    """Return one page of orders, sorted by descending id."""
    return (
        SHOP_ORDERS.read(spark, data_dir)
        .orderBy(desc("order_id"))
        .offset(skip)
        .limit(size)
    )


def line_totals_over(
    spark: SparkSession, data_dir: str, threshold: float = 100.0
) -> DataFrame:
    """Return the order line totals that exceed ``threshold``."""
    totals = SHOP_ORDERS.read(spark, data_dir).select(
        _order_value().alias("total_price")
    )
    return totals.filter(col("total_price") > threshold)


def unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct customers who placed an order."""
    orders = SHOP_ORDERS.read(spark, data_dir)
    return orders.agg(count_distinct("customer_id").alias("unique_buyers"))


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top customer ids by spend. Ties at cent precision are broken by lowest id."""
    return (
        SHOP_ORDERS.read(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.sum(_order_value()).alias("total"))
        .orderBy(F.round("total", 2).desc(), "customer_id")
        .limit(count)
    )


def customers_in_country(
    spark: SparkSession, data_dir: str, country: str = "Canada"
) -> DataFrame:
    """Return the customers in the given country."""
    return SHOP_CUSTOMERS.read(spark, data_dir).filter(col("country") == country)


def customers_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers whose country is null."""
    return (
        SHOP_CUSTOMERS.read(spark, data_dir)
        .filter(isnull("country"))
        .select("customer_name")
    )


def products_name_like(
    spark: SparkSession, data_dir: str, word: str = "Monitor"
) -> DataFrame:
    """Return the products whose name contains ``word``, ignoring case."""
    products = SHOP_PRODUCTS.read(spark, data_dir)
    return products.filter(contains_ignoring_case(col("product_name"), word))


def order_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name for each order."""
    orders = SHOP_ORDERS.read(spark, data_dir).select("order_id", "product_id")
    product_names = SHOP_PRODUCTS.read(spark, data_dir).select(
        "product_id", "product_name"
    )
    return lookup_join(orders, product_names, "product_id").select(
        "order_id", "product_name"
    )


def active_orders_in_country(
    spark: SparkSession,
    data_dir: str,
    country: str = "Australia",
    statuses: Sequence[str] = ("completed", "pending"),
) -> DataFrame:
    """Return orders filtered by status and customer country, enriched with customer details."""
    orders = SHOP_ORDERS.read(spark, data_dir).filter(col("status").isin(*statuses))
    joined_df = lookup_join(
        orders, customers_in_country(spark, data_dir, country), "customer_id"
    )
    return joined_df.select(*SHOP_ORDERS.columns, "customer_name", "email", "country")


def completed_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completed order revenue by customer name, highest first, merging same-name customers."""
    orders = orders_with_status(spark, data_dir, "completed")
    totals = _sum_by_attribute(
        orders, data_dir, SHOP_CUSTOMERS, "customer_name", rev=F.sum(_order_value())
    )
    return totals.orderBy(desc("rev"), "customer_name")


def completed_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed orders by customer name, merging same-name customers."""
    orders = orders_with_status(spark, data_dir, "completed")
    return _sum_by_attribute(
        orders, data_dir, SHOP_CUSTOMERS, "customer_name", cnt=F.count("*")
    )


def customers_over_quantity(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return customer names whose total quantity across all statuses exceeds ``threshold``."""
    orders = SHOP_ORDERS.read(spark, data_dir)
    totals = _sum_by_attribute(
        orders, data_dir, SHOP_CUSTOMERS, "customer_name", q=F.sum("quantity")
    )
    return totals.filter(col("q") > threshold)


def quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units ordered by product category. Null categories form a single group."""
    orders = SHOP_ORDERS.read(spark, data_dir)
    return _sum_by_attribute(
        orders, data_dir, SHOP_PRODUCTS, "category", total_quantity=F.sum("quantity")
    )


def top_customers_per_market(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top customers by spend per country and category, with their market share.

    Spend is summed over completed orders in exact cents. A null country or category is reported as
    ``unknown``.
    """
    orders = orders_with_status(spark, data_dir, "completed").select(
        "customer_id", "product_id", "quantity", "unit_price"
    )
    categories = SHOP_PRODUCTS.read(spark, data_dir).select("product_id", "category")
    customers = SHOP_CUSTOMERS.read(spark, data_dir).drop("email")
    market_keys = ["country", "category"]
    customer_spend = materialize(
        lookup_join(orders, categories.fillna({"category": "unknown"}), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum(col("quantity") * to_cents(col("unit_price"))).alias("cents"))
        .join(customers.fillna({"country": "unknown"}), "customer_id"),
        "spend",
    )
    top_customers = top_n_per_key(
        customer_spend, market_keys, [desc("cents"), "customer_id"], count
    )
    market_totals = customer_spend.groupBy(*market_keys).agg(
        F.sum("cents").alias("market_cents")
    )
    return top_customers.join(market_totals, market_keys).select(
        *market_keys,
        "place",
        "customer_id",
        "customer_name",
        (col("cents") / 100).alias("spend"),
        try_divide("cents", "market_cents").alias("share"),
    )


def _order_value() -> Column:
    return col("quantity") * col("unit_price")


def _sum_by_attribute(
    orders: DataFrame,
    data_dir: str,
    dimension: Table,
    attribute: str,
    **measures: Column
) -> DataFrame:
    """Pre-aggregate ``measures`` by the dimension's primary key, then sum them by ``attribute``."""
    join_key = dimension.primary_key
    totals = orders.groupBy(join_key).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    joined_df = totals.join(dimension.read(orders.sparkSession, data_dir), join_key)
    return joined_df.groupBy(attribute).agg(*sum_columns(*measures))
