"""Cleaning recipes for exported orders.

Rows are always deduplicated first, on their raw values. Rows that become duplicates only after
cleaning are therefore all kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowsmith.operators.cleaning import (
    DROP_DUPLICATES,
    RECIPE_COLUMN,
    Step,
    clean,
    clean_by_recipe,
)
from rowsmith.sources.csv_documents import split_document_lines, parse_lines
from rowsmith.sources.tables import ORDER_COLUMNS, RAW_ORDER_SCHEMA

_TYPE_CONVERSION_STEPS = (
    Step("strip", "customer_name"),
    Step("strip", "country"),
    Step("parse_number", "price"),
    Step("parse_int", "quantity"),
)

ORDER_RECIPES = {
    "standard": (
        *_TYPE_CONVERSION_STEPS,
        Step("drop_blank", "customer_name"),
        Step("title_case", "country"),
    ),
    "uppercase_countries": (
        *_TYPE_CONVERSION_STEPS,
        Step("fill_blank", "customer_name", "GUEST"),
        Step("upper_case", "country"),
    ),
    "lowercase_filter_price": (
        *_TYPE_CONVERSION_STEPS,
        Step("drop_below", "price", 50.0),
        Step("lower_case", "country"),
    ),
    "fill_quantity_zero": (
        *_TYPE_CONVERSION_STEPS,
        Step("drop_blank", "customer_name"),
        Step("fill_null", "quantity", 0),
        Step("title_case", "country"),
    ),
    "upper_drop_quantity": (
        *_TYPE_CONVERSION_STEPS,
        Step("drop_null", "quantity"),
        Step("upper_case", "country"),
    ),
}


def require_recipe(recipe: str) -> None:
    """Raise ``ValueError`` if the recipe name is unknown."""
    if recipe not in ORDER_RECIPES:
        raise ValueError(
            f"Unknown recipe {recipe!r}; choose from {list(ORDER_RECIPES)}"
        )


def get_recipe_steps(recipe: str) -> tuple[Step, ...]:
    """Return the steps that a recipe applies after deduplication."""
    require_recipe(recipe)
    return ORDER_RECIPES[recipe]


def clean_orders(orders: DataFrame, recipe: str) -> DataFrame:
    """Clean the seven order columns of a batch or streaming DataFrame."""
    return clean(
        orders.select(*ORDER_COLUMNS), [DROP_DUPLICATES, *get_recipe_steps(recipe)]
    )


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse uploads into ``file_id``, ``recipe``, ``line_no``, order columns and ``bad_line``."""
    return parse_lines(
        split_document_lines(files, "content", ["file_id", RECIPE_COLUMN]),
        RAW_ORDER_SCHEMA,
    )


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Clean the parsed lines of each file independently, using that file's recipe.

    Deduplication keeps the first occurrence within a file. Rows are shuffled by content rather
    than by file, so a large file is spread across many tasks.
    """
    deduplicated = (
        lines.filter(col("bad_line").isNull())
        .groupBy("file_id", RECIPE_COLUMN, *ORDER_COLUMNS)
        .agg(F.min("line_no").alias("line_no"))
    )
    cleaned = clean_by_recipe(deduplicated, ORDER_RECIPES)
    return cleaned.select("file_id", "line_no", RECIPE_COLUMN, *ORDER_COLUMNS)
