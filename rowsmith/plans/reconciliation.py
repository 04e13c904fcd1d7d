"""Reconcile a replica with its source at the table, month and order level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from rowsmith.functions.dates import extract_year_month
from rowsmith.functions.scores import MAX_SCORE, overlap_score
from rowsmith.operators.comparison import Comparison
from rowsmith.operators.keyed_comparison import diff_by_key
from rowsmith.sources.tables import ORDER_REPLICA, SHOP_ORDERS


def reconcile_tables(
    spark: SparkSession, actual_path: str, expected_path: str, places: int | None = None
) -> DataFrame:
    """Compare two Parquet tables for column differences, unmatched rows, overlap and equality.

    ``surplus_rows`` and ``missing_rows`` count the unmatched actual and expected rows after equal
    rows are matched one-to-one. ``overlap`` is the fraction of distinct expected rows found in the
    actual table. If ``places`` is set, numbers are compared to that many decimal places.
    """
    actual_df = spark.read.parquet(actual_path)
    expected_df = spark.read.parquet(expected_path)
    return Comparison(actual_df, expected_df, places).report()


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the order replica with the order table and return a single-row report."""
    return reconcile_tables(
        spark, ORDER_REPLICA.path(data_dir), SHOP_ORDERS.path(data_dir)
    )


def reconcile_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the order replica by month to identify the months that need a resync.

    A month scores 0.99 if neither side has unmatched rows, 0.4 if the replica has at least half of
    the source rows, 0.2 if it has any, and 0.01 otherwise. Rows without a date are grouped under
    ``unknown``.
    """
    month = coalesce(extract_year_month(col("order_date")), lit("unknown"))
    is_exact_match = col("surplus_rows") + col("missing_rows") == 0
    score = when(is_exact_match, MAX_SCORE).otherwise(overlap_score(col("overlap")))
    monthly_summary = Comparison(*_read_replica_and_source(spark, data_dir)).summary(
        month=month
    )
    return monthly_summary.withColumn("score", score)


def reconcile_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between replica and source, with the mismatch type and columns.

    An order is ``missing`` if it is only in the source and ``unexpected`` if it is only in the
    replica. Otherwise it is ``repeated`` if its replica rows all match but are duplicated,
    ``conflicting`` if only some match, and ``changed`` if none do.
    """
    replica, source = _read_replica_and_source(spark, data_dir)
    return diff_by_key(replica, source, "order_id").withColumnRenamed(
        "copy_rows", "replica_rows"
    )


def approx_row_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the replica's coverage of the source, as a cheap check before a full comparison."""
    return Comparison(*_read_replica_and_source(spark, data_dir)).estimate()


def _read_replica_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDER_REPLICA.read(spark, data_dir), SHOP_ORDERS.read(spark, data_dir)
