"""Publish reproducible synthetic datasets.

The ``generate_*`` jobs take their sizes as arguments. The ``gen_*`` jobs match the row counts of
the source tables in a data directory, for testing at production scale without real data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.order_recipes import ORDER_RECIPES
from rowsmith.operators.skew import lookup_join
from rowsmith.session import run_in_parallel
from rowsmith.sources import generators
from rowsmith.sources.csv_files import write_csv
from rowsmith.sources.storage import publish
from rowsmith.sources.tables import (
    DIRTY_ORDERS,
    ORDER_FILES,
    SALE_RECORDS,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)

DEFAULT_SEED = 42


def generate_dirty_orders(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish ``size`` synthetic dirty orders as CSV to ``orders``."""
    with publish(spark, output_dir) as publish_dir:
        return write_csv(
            generators.dirty_orders(spark, size, seed), f"{publish_dir}/orders"
        )


def generate_order_files(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a data directory of cleaning exercises: dirty CSV documents, each with a recipe."""
    files = generators.order_files(spark, size, seed, list(ORDER_RECIPES))
    with publish(spark, output_dir) as publish_dir:
        return ORDER_FILES.write(files, publish_dir)


def generate_sales(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a data directory with a synthetic sales table of ``size`` rows."""
    with publish(spark, output_dir) as publish_dir:
        return SALE_RECORDS.write(generators.sales(spark, size, seed), publish_dir)


def generate_shop_tables(
    spark: SparkSession,
    customer_count: int,
    order_count: int,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a data directory of customers, products and orders with valid foreign keys.

    Returns the stored orders joined with their customer and product columns.
    """
    datasets = [
        (SHOP_CUSTOMERS, generators.customers(spark, customer_count, seed)),
        (SHOP_PRODUCTS, generators.products(spark)),
        (SHOP_ORDERS, generators.orders(spark, order_count, customer_count, seed)),
    ]
    with publish(spark, output_dir) as publish_dir:
        customers, products, orders = run_in_parallel(
            spark, [partial(table.write, df, publish_dir) for table, df in datasets]
        )
    with_customers = lookup_join(orders, customers, "customer_id")
    return lookup_join(with_customers, products, "product_id", keys_like=orders).select(
        *orders.columns, *customers.columns[1:], *products.columns[1:]
    )


def gen_dirty_orders(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish synthetic dirty orders matching the row count of the source feeds."""
    size = DIRTY_ORDERS.read(spark, data_dir).count()
    return generate_dirty_orders(spark, size, seed, output_dir)


def gen_order_files(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish synthetic cleaning exercises matching the number of uploaded files."""
    return generate_order_files(
        spark, ORDER_FILES.read(spark, data_dir).count(), seed, output_dir
    )


def gen_sales(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a synthetic sales table matching the row count of the source table."""
    return generate_sales(
        spark, SALE_RECORDS.read(spark, data_dir).count(), seed, output_dir
    )


def gen_shop_tables(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish synthetic shop tables matching the source customer and order counts."""
    sizes = [
        table.read(spark, data_dir).count() for table in (SHOP_CUSTOMERS, SHOP_ORDERS)
    ]
    return generate_shop_tables(spark, *sizes, seed, output_dir)
