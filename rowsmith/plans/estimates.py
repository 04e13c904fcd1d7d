"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from rowsmith.functions.aggregates import task_group, total
from rowsmith.functions.dates import extract_year_month
from rowsmith.functions.hashing import row_hash
from rowsmith.sources.tables import (
    DIRTY_ORDERS,
    ORDER_COLUMNS,
    SALE_RECORDS,
    SHOP_ORDERS,
)

# A HyperLogLog sketch of 2**16 buckets has a standard error of 0.4%.
_SKETCH_BITS = 16
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
# Cap the number of scan tasks because percentile summaries cannot be merged in stages.
_MAX_SUMMARIES = 16_384


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, merging the sketches for an ``all months`` total."""
    orders = SHOP_ORDERS.read(spark, data_dir).withColumn(
        "month", extract_year_month(col("order_date"))
    )
    monthly = _build_sketches(orders, "month", col("customer_id"))
    overall = monthly.agg(
        lit("all months"), total("row_count"), hll_union_agg("sketch")
    )
    return monthly.union(overall).select(
        "month",
        col("row_count").alias("order_count"),
        _estimate_distinct_count().alias("buyers"),
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of exact duplicate rows in each feed without deduplicating."""
    order_hash = row_hash(*map(col, ORDER_COLUMNS))
    return (
        _build_sketches(DIRTY_ORDERS.read(spark, data_dir), "feed", order_hash)
        .select("feed", "row_count", _estimate_distinct_count().alias("distinct_rows"))
        .withColumn("duplicate_share", 1 - col("distinct_rows") / col("row_count"))
    )


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale revenue per region and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "revenue", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        SALE_RECORDS.read(spark, data_dir)
        .coalesce(_MAX_SUMMARIES)
        .groupBy("region", "product_category")
        .agg(
            count("*").alias("sale_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _build_sketches(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of ``value`` for each key."""
    return (
        df.groupBy(key, task_group())
        .agg(
            count("*").alias("rows"), hll_sketch_agg(value, _SKETCH_BITS).alias("part")
        )
        .groupBy(key)
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("part").alias("sketch"))
    )


def _estimate_distinct_count() -> Column:
    """Return the sketch's distinct count estimate, capped at the row count."""
    return least(hll_sketch_estimate("sketch"), "row_count")
