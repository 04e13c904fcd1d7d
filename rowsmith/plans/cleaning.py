"""Clean raw orders and customers, and audit the effects of cleaning."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_sum, when

from rowsmith.functions.aggregates import varying_columns
from rowsmith.functions.dates import is_iso_date, extract_year_month
from rowsmith.operators.cleaning import RECIPE_COLUMN, Step, audit_recipes, clean
from rowsmith.operators.order_recipes import (
    ORDER_RECIPES,
    clean_order_lines,
    clean_orders,
    parse_order_files,
    require_recipe,
)
from rowsmith.session import run_in_parallel
from rowsmith.sources.csv_documents import read_file_lines, parse_lines
from rowsmith.sources.csv_files import write_csv
from rowsmith.sources.storage import materialize, publish, store
from rowsmith.sources.tables import (
    DIRTY_ORDERS,
    ORDER_COLUMNS,
    ORDER_FILES,
    RAW_ORDER_SCHEMA,
    SHOP_CUSTOMERS,
)

CUSTOMER_RECIPE = (
    Step("strip", "customer_name"),
    Step("drop_blank", "customer_name"),
    Step("strip", "email"),
    Step("lower_case", "email"),
    Step("strip", "country"),
    Step("title_case", "country"),
)


def clean_table(
    spark: SparkSession,
    input_path: str,
    steps: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Clean any Parquet table with steps such as ``strip:name`` or ``fill_blank:name:GUEST``.

    Publishes the cleaned table to ``rows``.
    """
    cleaned_df = clean(
        spark.read.parquet(input_path), [Step.parse(step) for step in steps]
    )
    with publish(spark, output_dir) as folder:
        return store(cleaned_df, f"{folder}/rows")


def clean_order_table(
    spark: SparkSession, data_dir: str, recipe: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw orders with a named recipe and publish them as CSV to ``orders``."""
    cleaned_df = clean_orders(DIRTY_ORDERS.read(spark, data_dir), recipe)
    with publish(spark, output_dir) as folder:
        return write_csv(cleaned_df, f"{folder}/orders")


def recipe_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean orders, dropping rows with a blank customer name and title-casing countries."""
    return clean_order_table(spark, data_dir, "standard", output_dir)


def recipe_uppercase_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean orders without filtering, filling blank names with GUEST and uppercasing countries."""
    return clean_order_table(spark, data_dir, "uppercase_countries", output_dir)


def recipe_lowercase_filter_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean orders, keeping those priced at 50 or more and lowercasing countries."""
    return clean_order_table(spark, data_dir, "lowercase_filter_price", output_dir)


def recipe_fill_quantity_zero(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean orders as the standard recipe does, but replace invalid quantities with zero."""
    return clean_order_table(spark, data_dir, "fill_quantity_zero", output_dir)


def recipe_upper_drop_quantity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean orders, dropping those with an invalid quantity and uppercasing countries."""
    return clean_order_table(spark, data_dir, "upper_drop_quantity", output_dir)


def clean_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every uploaded CSV document with the recipe it specifies.

    Publishes the cleaned rows as CSV to ``orders``, malformed lines to ``bad_lines`` and
    documents with an unknown recipe, unchanged, to ``unknown_recipes``.
    """
    files_df = ORDER_FILES.read(spark, data_dir)
    has_known_recipe = col(RECIPE_COLUMN).isin(*ORDER_RECIPES)
    with publish(spark, output_dir) as folder:
        cleaned_df, _ = run_in_parallel(
            spark,
            [
                partial(
                    _write_lines,
                    parse_order_files(files_df.filter(has_known_recipe)),
                    folder,
                ),
                partial(
                    store,
                    files_df.filter(~has_known_recipe),
                    f"{folder}/unknown_recipes",
                ),
            ],
        )
        return cleaned_df


def clean_order_folder(
    spark: SparkSession, input_dir: str, recipe: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each CSV file in a directory independently, using the same recipe.

    Publishes ``orders`` and ``bad_lines`` like :func:`clean_order_files`; a file's ID is its path.
    """
    require_recipe(recipe)
    lines = parse_lines(
        read_file_lines(spark, input_dir).withColumn(RECIPE_COLUMN, lit(recipe)),
        RAW_ORDER_SCHEMA,
    )
    with publish(spark, output_dir) as folder:
        return _write_lines(lines, folder)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names, emails and countries for exact-match filtering.

    Emails are lowercased and countries title-cased. Customers with a blank name are dropped, no
    accounts are merged, and ``changed`` flags the rows that differ from the input.
    """
    attributes = struct("customer_name", "email", "country")
    customers_df = SHOP_CUSTOMERS.read(spark, data_dir).withColumn("before", attributes)
    cleaned_df = clean(customers_df, CUSTOMER_RECIPE)
    return cleaned_df.select(
        *SHOP_CUSTOMERS.columns, (attributes != col("before")).alias("changed")
    )


def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders dropped and the values filled or left null by each recipe."""
    orders_df = DIRTY_ORDERS.read(spark, data_dir).select(*ORDER_COLUMNS)
    return audit_recipes(orders_df, ORDER_RECIPES).select(
        RECIPE_COLUMN,
        "input_rows",
        "dropped_repeats",
        col("dropped_customer_name").alias("dropped_names"),
        col("dropped_price").alias("dropped_prices"),
        col("dropped_quantity").alias("dropped_quantities"),
        "output_rows",
        col("filled_customer_name").alias("filled_names"),
        col("filled_quantity").alias("filled_quantities"),
        col("null_price").alias("null_prices"),
        col("null_quantity").alias("null_quantities"),
    )


def residual_duplicate_orders(
    spark: SparkSession, data_dir: str, recipe: str = "standard"
) -> DataFrame:
    """Find orders still duplicated after cleaning, which only deduplicates identical raw rows.

    An order is ``respelt`` if its rows are identical after cleaning, and ``conflicting`` otherwise.
    """
    orders_df = clean_orders(DIRTY_ORDERS.read(spark, data_dir), recipe)
    non_key_cols = [name for name in ORDER_COLUMNS if name != "order_id"]
    return (
        orders_df.filter(col("order_id").isNotNull())
        .groupBy(*ORDER_COLUMNS)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            when(count("*") == 1, "respelt").otherwise("conflicting").alias("kind"),
            varying_columns(non_key_cols).alias("differing_columns"),
        )
        .filter(col("row_count") > 1)
    )


def clean_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw orders and aggregate revenue by country and month, with a running total.

    Orders without a valid quantity, price or date are excluded. ``units`` is null if the sum of
    quantities overflows a 64-bit integer.
    """
    orders_df = clean_orders(DIRTY_ORDERS.read(spark, data_dir), "upper_drop_quantity")
    valid_df = clean(
        orders_df,
        [Step("drop_null", "price"), Step("fill_blank", "country", "UNKNOWN")],
    )
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("country").orderBy("month")
    )
    return (
        valid_df.filter(is_iso_date(col("order_date")))
        .groupBy("country", extract_year_month(col("order_date")).alias("month"))
        .agg(
            count("*").alias("order_rows"),
            try_sum("quantity").alias("units"),
            F.sum(col("price") * col("quantity")).alias("revenue"),
        )
        .withColumn("running_revenue", running_revenue)
    )


def _write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write cleaned and malformed lines separately, and return the cleaned rows as read back."""
    lines = materialize(lines, "lines")
    malformed_df = lines.filter(col("bad_line").isNotNull()).select(
        "file_id", "line_no", "bad_line"
    )
    cleaned_df, _ = run_in_parallel(
        lines.sparkSession,
        [
            partial(write_csv, clean_order_lines(lines), f"{folder}/orders"),
            partial(store, malformed_df, f"{folder}/bad_lines"),
        ],
    )
    return cleaned_df
