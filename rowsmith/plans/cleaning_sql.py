"""DuckDB reference queries for the cleaning jobs."""

from rowsmith.plans.common_sql import (
    ORDER_COLUMNS,
    parse_amount,
    strip,
    title,
    union_all,
    whole,
)
from rowsmith.plans.csv_exchange_sql import CSV_SCAN_TYPED

# Maps each recipe to its column replacements and filter predicate, applied after type conversion.
_RECIPES = {
    "standard": (f"{title('country')} AS country", "customer_name <> ''"),
    "uppercase_countries": (
        "upper(country) AS country, coalesce(nullif(customer_name, ''), 'GUEST') AS customer_name",
        "true",
    ),
    "lowercase_filter_price": ("lower(country) AS country", "price >= 50"),
    "fill_quantity_zero": (
        f"{title('country')} AS country, coalesce(quantity, 0) AS quantity",
        "customer_name <> ''",
    ),
    "upper_drop_quantity": ("upper(country) AS country", "quantity IS NOT NULL"),
}

_DISTINCT_ORDERS_SQL = f"SELECT DISTINCT {ORDER_COLUMNS} FROM dirty_orders"


def _typed_orders_sql(orders_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        {strip("customer_name")} AS customer_name, {strip("country")} AS country,
        {parse_amount("price")} AS price, {whole("quantity")} AS quantity
    )
    FROM ({orders_sql})
    """


def build_cleaning_sql(recipe: str, orders_sql: str = _DISTINCT_ORDERS_SQL) -> str:
    """Build a query that applies a recipe to the raw orders selected by ``orders_sql``."""
    replacements, predicate = _RECIPES[recipe]
    return f"SELECT * REPLACE ({replacements}) FROM ({_typed_orders_sql(orders_sql)}) WHERE {predicate}"


RECIPE_STANDARD = build_cleaning_sql("standard")
RECIPE_UPPERCASE_COUNTRIES = build_cleaning_sql("uppercase_countries")
RECIPE_LOWERCASE_FILTER_PRICE = build_cleaning_sql("lowercase_filter_price")
RECIPE_FILL_QUANTITY_ZERO = build_cleaning_sql("fill_quantity_zero")
RECIPE_UPPER_DROP_QUANTITY = build_cleaning_sql("upper_drop_quantity")
RECIPE_OUTPUTS = {recipe: build_cleaning_sql(recipe) for recipe in _RECIPES}

CLEAN_ORDER_FILES = f"""
WITH first_copies AS MATERIALIZED (
    SELECT file_id, min(line_no) AS line_no, recipe, {ORDER_COLUMNS}
    FROM ({CSV_SCAN_TYPED}) JOIN order_files USING (file_id)
    WHERE bad_line IS NULL
    GROUP BY ALL
)
{union_all(build_cleaning_sql(name, f"FROM first_copies WHERE recipe = '{name}'") for name in _RECIPES)}
"""

CLEAN_CUSTOMERS = f"""
WITH tidy AS (
    SELECT * REPLACE ({title("country")} AS country)
    FROM (
        SELECT customer_id, {strip("customer_name")} AS customer_name,
               lower({strip("email")}) AS email, {strip("country")} AS country
        FROM shop_customers
    )
)
SELECT tidy.*,
       tidy.customer_name <> c.customer_name OR tidy.email IS DISTINCT FROM c.email
           OR tidy.country IS DISTINCT FROM c.country AS changed
FROM tidy JOIN shop_customers c USING (customer_id)
WHERE tidy.customer_name <> ''
"""


def _step_audit_sql(recipe: str) -> str:
    """Build a recipe's audit query. Its filter (at most one) accounts for all filtered rows."""
    predicate = _RECIPES[recipe][1]
    dropped_count_sql = f"(SELECT count(*) FROM typed WHERE ({predicate}) IS NOT TRUE)"
    return f"""
    SELECT '{recipe}' AS recipe,
           (SELECT count(*) FROM dirty_orders) AS input_rows,
           (SELECT count(*) FROM dirty_orders) - (SELECT count(*) FROM typed) AS dropped_repeats,
           {dropped_count_sql if "customer_name" in predicate else "0::BIGINT"} AS dropped_names,
           {dropped_count_sql if "price" in predicate else "0::BIGINT"} AS dropped_prices,
           {dropped_count_sql if "quantity" in predicate else "0::BIGINT"} AS dropped_quantities,
           count(*) AS output_rows,
           count(nullif(customer_name, ''))
               - (SELECT count(nullif(customer_name, '')) FROM typed WHERE {predicate}) AS filled_names,
           count(quantity) - (SELECT count(quantity) FROM typed WHERE {predicate}) AS filled_quantities,
           count(*) - count(price) AS null_prices,
           count(*) - count(quantity) AS null_quantities
    FROM ({build_cleaning_sql(recipe)})
    """


CLEANING_STEP_AUDIT = f"""
WITH typed AS MATERIALIZED ({_typed_orders_sql(_DISTINCT_ORDERS_SQL)})
{union_all(map(_step_audit_sql, _RECIPES))}
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(ORDER_COLUMNS.split(", "))
)

RESIDUAL_DUPLICATE_ORDERS = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT row({ORDER_COLUMNS})) AS versions,
       CASE WHEN versions = 1 THEN 'respelt' ELSE 'conflicting' END AS kind,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM ({RECIPE_STANDARD})
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
"""

CLEAN_REVENUE_BY_COUNTRY = f"""
WITH months AS (
    SELECT coalesce(nullif(country, ''), 'UNKNOWN') AS country, left(order_date, 7) AS month,
           count(*) AS order_rows, try_cast(sum(quantity) AS BIGINT) AS units,
           fsum(price * quantity) AS revenue
    FROM ({RECIPE_UPPER_DROP_QUANTITY})
    WHERE price IS NOT NULL
      AND length(order_date) = 10 AND try_cast(order_date AS DATE)::VARCHAR = order_date
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY country ORDER BY month) AS running_revenue FROM months
"""
