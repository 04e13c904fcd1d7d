"""Load tables and enforce their declared schemas and constraints.

A published version is itself a data directory, so any other job can use it as input. Tables are
registered only once the version is complete: as session views, or as catalog tables if
``database`` is given.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from rowsmith.functions.numbers import parse_double, parse_long
from rowsmith.operators.constraints import (
    ConstraintError,
    count_violations,
    flag_known_keys,
    require_constraints,
    require_types,
)
from rowsmith.operators.skew import mark_first
from rowsmith.session import run_in_parallel
from rowsmith.sources.storage import publish, store
from rowsmith.sources.tables import (
    ORDER_REPLICA,
    SALE_RECORDS,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    SHOP_TABLES,
    Table,
    get_table,
)


def table_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load and register a declared table, failing on type mismatches, nulls or duplicate keys."""
    table_def = get_table(table)
    with publish(spark, output_dir) as folder:
        stored_df = _load_and_validate(spark, table_def, data_dir, folder)
    table_def.register(spark, folder, database)
    return stored_df


def load_shop_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load customers, products and the raw order feed, quarantining invalid orders.

    A feed row goes to ``rejected_orders`` if it has a null, an unparseable number, or the same id
    as an earlier valid row. Invalid customers or products fail the load. Foreign keys are not
    enforced: the loaded orders are returned with ``known_customer`` and ``known_product`` flags.
    """
    with publish(spark, output_dir) as folder:
        run_in_parallel(
            spark,
            [
                partial(_load_order_feed, spark, data_dir, folder),
                partial(_load_and_validate, spark, SHOP_CUSTOMERS, data_dir, folder),
                partial(_load_and_validate, spark, SHOP_PRODUCTS, data_dir, folder),
            ],
        )
    for table in SHOP_TABLES:
        table.register(spark, folder, database)

    parent_keys = {
        "known_customer": SHOP_CUSTOMERS.read(spark, folder).select("customer_id"),
        "known_product": SHOP_PRODUCTS.read(spark, folder).select("product_id"),
    }
    return flag_known_keys(SHOP_ORDERS.read(spark, folder), parent_keys)


def load_sales_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the sales records unchanged and return monthly control totals for the stored table.

    A type mismatch, null, duplicate id or control total mismatch with the input fails the load,
    and the previous version stays current.
    """
    with publish(spark, output_dir) as folder:
        stored_df = _load_and_validate(spark, SALE_RECORDS, data_dir, folder)
        _validate_control_totals(SALE_RECORDS.read(spark, data_dir), stored_df)
    SALE_RECORDS.register(spark, folder, database)
    return _compute_control_totals(stored_df, "sale_year", "sale_month")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the order table and its replica that violate the order constraints.

    Returns one row per table for each primary key, NOT NULL and foreign key constraint, even if it
    is satisfied. ``bad_values`` counts the distinct keys among the ``violations``.
    """
    parent_dfs = {
        table.name: table.read(spark, data_dir)
        for table in SHOP_ORDERS.foreign_keys.values()
    }
    source_violations, replica_violations = (
        count_violations(table.read(spark, data_dir), SHOP_ORDERS, parent_dfs).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (SHOP_ORDERS, ORDER_REPLICA)
    )
    return source_violations.union(replica_violations)


def _load_and_validate(
    spark: SparkSession, table: Table, data_dir: str, folder: str
) -> DataFrame:
    """Copy a table and validate the copy, so the checks run on exactly the data to be published."""
    source_df = table.read_as_stored(spark, data_dir)
    require_types(source_df, table)
    stored_df = table.write(source_df, folder)
    require_constraints(stored_df, table)
    return stored_df


def _load_order_feed(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Split the feed into the order table and the rejected rows, which keep their raw values."""
    feed_df = ORDER_REPLICA.read(spark, data_dir)
    parsers = {"quantity": parse_long, "unit_price": parse_double}
    typed_columns = [
        f"typed_{name}" if name in parsers else name for name in SHOP_ORDERS.columns
    ]
    error_exprs = [when(isnull(name), f"null {name}") for name in SHOP_ORDERS.columns]
    error_exprs += [
        when(isnull(f"typed_{name}"), f"invalid {name}") for name in parsers
    ]
    checked_df = feed_df.withColumns(
        {f"typed_{name}": parse(col(name)) for name, parse in parsers.items()}
    ).withColumn("fault", coalesce(*error_exprs))

    dedup_order = [isnotnull("fault"), "synced_at", *typed_columns]
    flagged_df = mark_first(checked_df, ["order_id"], dedup_order, "first")
    reason = coalesce("fault", when(~col("first"), "repeated order_id"))
    valid_df = (
        flagged_df.filter(reason.isNull())
        .select(*typed_columns)
        .toDF(*SHOP_ORDERS.columns)
    )
    rejected_df = flagged_df.filter(reason.isNotNull()).select(
        *feed_df.columns, reason.alias("reason")
    )
    run_in_parallel(
        spark,
        [
            partial(SHOP_ORDERS.write, valid_df, folder),
            partial(store, rejected_df, f"{folder}/rejected_orders"),
        ],
    )


def _compute_control_totals(sales: DataFrame, *group_keys: str) -> DataFrame:
    return sales.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        F.min("sale_id").alias("first_sale_id"),
        F.max("sale_id").alias("last_sale_id"),
        F.sum("units_sold").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def _validate_control_totals(source_df: DataFrame, stored_df: DataFrame) -> None:
    expected, actual = run_in_parallel(
        source_df.sparkSession,
        [_compute_control_totals(df).fillna(0).first for df in (source_df, stored_df)],
    )
    revenue_matches = math.isclose(
        expected.revenue, actual.revenue, rel_tol=1e-9, abs_tol=0.005
    )
    if expected[:-1] != actual[:-1] or not revenue_matches:
        raise ConstraintError(
            f"The stored sales total {actual}, but the input totals {expected}"
        )
