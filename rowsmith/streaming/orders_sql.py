"""Reference DuckDB queries that compute the order streams' final results from the full tables."""

from rowsmith.plans.cleaning_sql import RECIPE_STANDARD, build_cleaning_sql
from rowsmith.plans.common_sql import ORDER_COLUMNS, parse_amount, strip, whole
from rowsmith.plans.reconciliation_sql import (
    ORDER_MATCH_CONDITION,
    normalized_orders_sql,
)

STREAM_CLEAN_ORDERS = RECIPE_STANDARD

STREAM_UPSERT_ORDERS = f"""
SELECT {ORDER_COLUMNS}, received_at,
       min(received_at) OVER (PARTITION BY order_id) AS first_received_at
FROM ({build_cleaning_sql("uppercase_countries", "FROM dirty_orders WHERE order_id IS NOT NULL")})
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, {ORDER_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST
) = 1
"""

STREAM_FEED_QUALITY = f"""
WITH judged AS (
    SELECT *, coalesce({strip("customer_name")}, '') = '' AS blank_name,
           {parse_amount("price")} IS NULL AS bad_price, {whole("quantity")} IS NULL AS bad_quantity
    FROM dirty_orders
)
SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS row_count,
       7 * count(*) - {" - ".join(f"count({name})" for name in ORDER_COLUMNS.split(", "))}
           AS null_cells,
       count(*) FILTER (blank_name) AS blank_names, count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (bad_quantity) AS bad_quantities,
       count(*) FILTER (NOT (blank_name OR bad_price OR bad_quantity)) / count(*) AS sound_share
FROM judged
GROUP BY ALL
"""

STREAM_COMPLETED_REVENUE = """
SELECT coalesce(category, 'unknown') AS category, left(order_date, 7) AS month,
       count(*) AS order_count, sum(quantity)::BIGINT AS units,
       fsum(quantity * unit_price) AS revenue
FROM shop_orders JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY ALL
"""

STREAM_REPLICA_CHECK = f"""
SELECT make_timestamp(epoch_us(synced_at))::DATE AS day, count(*) AS row_count,
       count(s.order_id) FILTER ({ORDER_MATCH_CONDITION}) AS equal_rows,
       count(s.order_id) FILTER (NOT ({ORDER_MATCH_CONDITION})) AS changed_rows,
       count(*) - count(s.order_id) AS unknown_rows
FROM ({normalized_orders_sql("order_replica")}) r
LEFT JOIN ({normalized_orders_sql("shop_orders")}) s ON r.order_id = s.order_id
GROUP BY ALL
"""
