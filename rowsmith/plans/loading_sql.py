"""DuckDB reference queries for the loading jobs."""

from rowsmith.plans.common_sql import number, union_all, whole

_COLUMNS = "order_id, customer_id, product_id, quantity, unit_price, order_date, status"

TABLE_LOAD = f"SELECT {_COLUMNS} FROM shop_orders"

LOAD_SHOP_DATABASE = f"""
WITH typed AS (
    SELECT * REPLACE ({whole("quantity")} AS quantity, {number("unit_price")} AS unit_price)
    FROM order_replica
)
SELECT {_COLUMNS},
       customer_id IN (SELECT customer_id FROM shop_customers) AS known_customer,
       product_id IN (SELECT product_id FROM shop_products) AS known_product
FROM typed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY synced_at, {_COLUMNS}) = 1
"""

LOAD_SALES_DATABASE = """
SELECT sale_year, sale_month, count(*) AS row_count, min(sale_id) AS first_sale_id,
       max(sale_id) AS last_sale_id, sum(units_sold)::BIGINT AS units, fsum(revenue) AS revenue
FROM sale_records
GROUP BY ALL
"""

# Each entry is (constraint type, column, violating row count SQL, distinct bad value count SQL).
_CONSTRAINT_RULES = [
    (
        "primary_key",
        "order_id",
        "count(order_id) - count(DISTINCT order_id)",
        "count(DISTINCT order_id) FILTER (copies > 1)",
    ),
    *[
        ("not_null", name, f"count(*) - count({name})", "0")
        for name in _COLUMNS.split(", ")
    ],
    *[
        (
            "foreign_key",
            key,
            f"count({key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent}))",
            f"count(DISTINCT {key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent}))",
        )
        for key, parent in (
            ("customer_id", "shop_customers"),
            ("product_id", "shop_products"),
        )
    ],
]

CONSTRAINT_VIOLATIONS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           {violations_sql} AS violations, {bad_values_sql} AS bad_values, count(*) AS checked_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM {table})
    """
    for table in ("shop_orders", "order_replica")
    for rule, column, violations_sql, bad_values_sql in _CONSTRAINT_RULES
)
