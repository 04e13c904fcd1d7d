"""Jobs that apply individual cleaning steps to the raw orders.

Use these to preview a step's effect on a feed before adding it to a recipe. Each returns the seven
order columns and leaves all but the target column unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.cleaning import DROP_DUPLICATES, Step, clean
from rowsmith.sources.tables import DIRTY_ORDERS, ORDER_COLUMNS


def clean_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders on all columns, treating nulls as equal."""
    return _run_cleaning_steps(spark, data_dir, DROP_DUPLICATES)


def clean_strip(
    spark: SparkSession, data_dir: str, column: str = "customer_name"
) -> DataFrame:
    """Strip leading and trailing whitespace from a column."""
    return _run_cleaning_steps(spark, data_dir, Step("strip", column))


def clean_drop_blank(
    spark: SparkSession, data_dir: str, column: str = "customer_name"
) -> DataFrame:
    """Strip a column and drop orders where it is blank."""
    return _run_cleaning_steps(
        spark, data_dir, Step("strip", column), Step("drop_blank", column)
    )


def clean_fill_blank(
    spark: SparkSession,
    data_dir: str,
    column: str = "customer_name",
    value: str = "GUEST",
) -> DataFrame:
    """Strip a column and fill blanks with ``value``."""
    return _run_cleaning_steps(
        spark, data_dir, Step("strip", column), Step("fill_blank", column, value)
    )


def clean_parse_number(
    spark: SparkSession, data_dir: str, column: str = "price"
) -> DataFrame:
    """Parse a column as numbers, ignoring thousands separators; invalid values become null."""
    return _run_cleaning_steps(spark, data_dir, Step("parse_number", column))


def clean_filter_min(
    spark: SparkSession, data_dir: str, column: str = "price", minimum: float = 50.0
) -> DataFrame:
    """Parse a column as numbers and keep orders where it is at least ``minimum``."""
    return _run_cleaning_steps(
        spark,
        data_dir,
        Step("parse_number", column),
        Step("drop_below", column, minimum),
    )


def clean_parse_int(
    spark: SparkSession, data_dir: str, column: str = "quantity"
) -> DataFrame:
    """Parse a column as integers; invalid values become null."""
    return _run_cleaning_steps(spark, data_dir, Step("parse_int", column))


def clean_parse_int_fill(
    spark: SparkSession, data_dir: str, column: str = "quantity", value: int = 0
) -> DataFrame:
    """Parse a column as integers, replacing null or invalid values with ``value``."""
    return _run_cleaning_steps(
        spark, data_dir, Step("parse_int", column), Step("fill_null", column, value)
    )


def clean_drop_invalid_int(
    spark: SparkSession, data_dir: str, column: str = "quantity"
) -> DataFrame:
    """Parse a column as integers and drop orders where it is null or invalid."""
    return _run_cleaning_steps(
        spark, data_dir, Step("parse_int", column), Step("drop_null", column)
    )


def clean_title_case(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Strip a column and convert it to title case."""
    return _run_cleaning_steps(
        spark, data_dir, Step("strip", column), Step("title_case", column)
    )


def clean_upper_case(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Strip a column and convert it to uppercase."""
    return _run_cleaning_steps(
        spark, data_dir, Step("strip", column), Step("upper_case", column)
    )


def clean_lower_case(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Strip a column and convert it to lowercase."""
    return _run_cleaning_steps(
        spark, data_dir, Step("strip", column), Step("lower_case", column)
    )


def _run_cleaning_steps(spark: SparkSession, data_dir: str, *steps: Step) -> DataFrame:
    return clean(DIRTY_ORDERS.read(spark, data_dir).select(*ORDER_COLUMNS), steps)
