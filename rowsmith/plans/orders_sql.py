"""DuckDB reference queries for the order jobs."""

ORDER_STATUS_PROJECTION = "SELECT order_id, status FROM shop_orders"

ORDERS_WITH_STATUS = "FROM shop_orders WHERE status = 'completed'"

ORDERS_PAGE = """
FROM shop_orders
QUALIFY row_number() OVER (ORDER BY order_id DESC) BETWEEN 11 AND 15
ORDER BY order_id DESC
"""

LINE_TOTALS_OVER = """
FROM (SELECT quantity * unit_price AS total_price FROM shop_orders) WHERE total_price > 100
"""

UNIQUE_BUYERS = "SELECT count(DISTINCT customer_id) AS unique_buyers FROM shop_orders"

TOP_CUSTOMERS_BY_SPEND = """
SELECT customer_id, fsum(quantity * unit_price) AS total
FROM shop_orders
GROUP BY ALL
ORDER BY round(total, 2) DESC, customer_id
LIMIT 3
"""

CUSTOMERS_IN_COUNTRY = "FROM shop_customers WHERE country = 'Canada'"

CUSTOMERS_MISSING_COUNTRY = (
    "SELECT customer_name FROM shop_customers WHERE country IS NULL"
)

PRODUCTS_NAME_LIKE = """
FROM shop_products WHERE contains(translate(product_name, 'MONITR', 'monitr'), 'monitor')
"""

ORDER_PRODUCT_NAMES = """
SELECT order_id, product_name FROM shop_orders JOIN shop_products USING (product_id)
"""

ACTIVE_ORDERS_IN_COUNTRY = """
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status IN ('completed', 'pending') AND country = 'Australia'
"""

COMPLETED_REVENUE_BY_CUSTOMER = f"""
SELECT customer_name, fsum(quantity * unit_price) AS rev
FROM ({ORDERS_WITH_STATUS}) JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY rev DESC, customer_name
"""

COMPLETED_ORDERS_BY_CUSTOMER = f"""
SELECT customer_name, count(*) AS cnt
FROM ({ORDERS_WITH_STATUS}) JOIN shop_customers USING (customer_id)
GROUP BY ALL
"""

CUSTOMERS_OVER_QUANTITY = """
SELECT customer_name, sum(quantity)::BIGINT AS q
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
HAVING q > 5
"""

QUANTITY_BY_CATEGORY = """
SELECT category, sum(quantity)::BIGINT AS total_quantity
FROM shop_orders JOIN shop_products USING (product_id)
GROUP BY ALL
"""

TOP_CUSTOMERS_PER_MARKET = """
WITH spending AS (
    SELECT coalesce(country, 'unknown') AS country, coalesce(category, 'unknown') AS category,
           customer_id, customer_name, sum(quantity * unit_price::DECIMAL(18, 2)) AS cents
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT country, category, row_number() OVER (market ORDER BY cents DESC, customer_id) AS place,
       customer_id, customer_name, cents::DOUBLE AS spend,
       cents::DOUBLE / nullif(sum(cents) OVER market, 0)::DOUBLE AS share
FROM spending
WINDOW market AS (PARTITION BY country, category)
QUALIFY place <= 3
"""
