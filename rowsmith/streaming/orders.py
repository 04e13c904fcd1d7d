"""Streaming jobs that clean, aggregate and validate orders.

No job uses a watermark. Late rows are never dropped, so the results do not depend on
batch boundaries, arrival order or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    struct,
)

from rowsmith.functions.dates import extract_year_month, utc_day
from rowsmith.functions.numbers import parse_amount, parse_long
from rowsmith.functions.text import is_blank
from rowsmith.operators.cleaning import clean
from rowsmith.operators.keyed_comparison import find_mismatched_rows
from rowsmith.operators.order_recipes import get_recipe_steps
from rowsmith.operators.skew import filter_by_keys
from rowsmith.sources.tables import (
    DIRTY_ORDERS,
    ORDER_COLUMNS,
    ORDER_REPLICA,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from rowsmith.streaming.runner import StreamRun
from rowsmith.streaming.sinks import AppendTable, KeyedTable, TotalsTable, persisted


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    recipe: str = "standard",
) -> DataFrame:
    """Deduplicate incoming orders across all batches, clean them and append them to ``orders``."""
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    # Streaming dropDuplicates would send all duplicates of a row to one task, while an aggregation
    # combines them before the shuffle. In a stream, current_timestamp is the checkpointed batch
    # timestamp, so a row is new if it was first and last seen in the same batch.
    new_orders = (
        run.read(DIRTY_ORDERS)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*ORDER_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    cleaned = clean(new_orders.drop("is_new"), get_recipe_steps(recipe))
    orders = AppendTable(spark, run.path("orders"), cleaned.schema)
    run.for_each_batch("orders", cleaned, orders.append)
    run.process()
    return orders.read()


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest cleaned version of each order into ``orders`` as corrections arrive.

    The most recently received row replaces the entire record, with ties broken by the greatest
    column values. Rows with a null order ID go to ``quarantine``.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    raw_orders = run.read(DIRTY_ORDERS)
    value_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    latest = (
        clean(
            raw_orders.filter(isnotnull("order_id")),
            get_recipe_steps("uppercase_countries"),
        )
        .groupBy("order_id")
        .agg(
            F.max(struct("received_at", *value_columns)).alias("latest"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("order_id", "latest.*", "first_received_at")
        .select(*ORDER_COLUMNS, "received_at", "first_received_at")
    )
    orders = KeyedTable(spark, run.path("orders"), latest.schema, ["order_id"])
    run.for_each_batch("orders", latest, orders.upsert)
    run.append_to("quarantine", raw_orders.filter(isnull("order_id")))
    run.process()
    return orders.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of nulls, blank names and invalid prices and quantities per feed.

    The ``days`` table has one row per feed and UTC arrival date. ``sound_share`` is the fraction of
    rows that pass the name, price and quantity checks, so a drop indicates when a feed broke.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    error_flags = {
        "blank_names": is_blank(col("customer_name")),
        "bad_prices": parse_amount(col("price")).isNull(),
        "bad_quantities": parse_long(col("quantity")).isNull(),
    }
    daily_metrics = (
        run.read(DIRTY_ORDERS)
        .withColumns(error_flags)
        .groupBy("feed", utc_day(col("received_at")).alias("day"))
        .agg(
            count("*").alias("row_count"),
            F.sum(sum(isnull(name).cast("int") for name in ORDER_COLUMNS)).alias(
                "null_cells"
            ),
            *[count_if(flag).alias(flag) for flag in error_flags],
            (count_if(~greatest(*error_flags)) / count("*")).alias("sound_share"),
        )
    )
    daily_table = KeyedTable(
        spark, run.path("days"), daily_metrics.schema, ["feed", "day"]
    )
    run.for_each_batch("days", daily_metrics, daily_table.upsert)
    run.process()
    return daily_table.read()


def stream_completed_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain completed-order revenue by product category and month in ``revenue``.

    Backdated orders count toward the month of their order date. Orders for unknown products are
    excluded, and products with a null category are grouped under ``unknown``.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    products = SHOP_PRODUCTS.read(spark, data_dir).fillna({"category": "unknown"})
    schema = (
        "category string, month string, order_count long, units long, revenue double"
    )
    revenue = TotalsTable(spark, run.path("revenue"), schema, ["category", "month"])

    def update_revenue(orders: DataFrame, batch_id: int) -> None:
        # Unlike a stream, a batch can be aggregated before the join to avoid product key skew.
        month = extract_year_month(col("order_date")).alias("month")
        product_totals = orders.groupBy("product_id", month).agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("unit_price")).alias("revenue"),
        )
        revenue.add(product_totals.join(products, "product_id"), batch_id)

    completed_orders = run.read(SHOP_ORDERS).filter(col("status") == "completed")
    revenue_inputs = completed_orders.select(
        "product_id", "order_date", "quantity", "unit_price"
    )
    run.for_each_batch("revenue", revenue_inputs, update_revenue)
    run.process()
    return revenue.read()


def stream_replica_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reconcile incoming replica rows against the source orders and maintain daily counts.

    Rows that differ (``changed``) or have no source order (``unknown``) are written to ``repairs``.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    source = SHOP_ORDERS.read(spark, data_dir)
    repair_schema = f"{ORDER_REPLICA.schema.toDDL()}, fault string"
    repairs = AppendTable(spark, run.path("repairs"), repair_schema)
    daily_schema = "day date, row_count long, equal_rows long, changed_rows long, unknown_rows long"
    daily_table = TotalsTable(spark, run.path("days"), daily_schema, ["day"])

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            source_orders = filter_by_keys(source, batch_df.select("order_id"))
            repairs.append(
                find_mismatched_rows(batch_df, source_orders, "order_id"), batch_id
            )
            daily_table.add(_count_per_day(batch_df, repairs.last_batch()), batch_id)

    run.for_each_batch("days", run.read(ORDER_REPLICA), reconcile_batch)
    run.process()
    return daily_table.read()


def _count_per_day(batch_df: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Compute daily counts, reusing the stored mismatches to avoid reconciling the batch twice."""
    day = utc_day(col("synced_at")).alias("day")
    mismatch_counts = mismatches.groupBy(day).agg(
        count_if(col("fault") == "changed").alias("changed_rows"),
        count_if(col("fault") == "unknown").alias("unknown_rows"),
    )
    equal_rows = col("row_count") - col("changed_rows") - col("unknown_rows")
    totals = batch_df.groupBy(day).agg(count("*").alias("row_count"))
    return (
        totals.join(mismatch_counts, "day", "left")
        .fillna(0)
        .withColumn("equal_rows", equal_rows)
    )
