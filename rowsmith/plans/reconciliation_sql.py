"""DuckDB SQL reference queries for the reconciliation jobs."""

from rowsmith.plans.common_sql import normalize_numeric_text, exact, number

_COLUMNS = "order_id, customer_id, product_id, quantity, unit_price, order_date, status"


def normalized_orders_sql(table: str) -> str:
    """Build a query that normalizes replica or source orders for comparison and adds ``month``."""
    quantity = "quantity::VARCHAR"
    price = "unit_price::VARCHAR"
    return f"""
    SELECT * REPLACE (
        {normalize_numeric_text(quantity, exact(quantity))} AS quantity,
        {normalize_numeric_text(price, number(price))} AS unit_price,
        {normalize_numeric_text("order_date", exact("order_date"))} AS order_date,
        {normalize_numeric_text("status", exact("status"))} AS status
    ), coalesce(left(order_date, 7), 'unknown') AS month
    FROM {table}
    """


def _findings_ctes(columns: str) -> str:
    """Build the CTEs for ``findings``, which labels each row with the metric it counts toward."""
    return f"""
    actual AS MATERIALIZED (SELECT {columns} FROM ({normalized_orders_sql("order_replica")})),
    expected AS MATERIALIZED (SELECT {columns} FROM ({normalized_orders_sql("shop_orders")})),
    findings AS (
        SELECT 'actual' AS finding, * FROM actual
        UNION ALL SELECT 'expected', * FROM expected
        UNION ALL SELECT 'surplus', * FROM (FROM actual EXCEPT ALL FROM expected)
        UNION ALL SELECT 'missing', * FROM (FROM expected EXCEPT ALL FROM actual)
        UNION ALL SELECT 'shared', * FROM (FROM expected INTERSECT FROM actual)
        UNION ALL SELECT DISTINCT 'wanted', * FROM expected
    )
    """


_MEASURES = """
count(*) FILTER (finding = 'actual') AS actual_rows,
count(*) FILTER (finding = 'expected') AS expected_rows,
count(*) FILTER (finding = 'surplus') AS surplus_rows,
count(*) FILTER (finding = 'missing') AS missing_rows,
count(*) FILTER (finding = 'shared') / greatest(count(*) FILTER (finding = 'wanted'), 1) AS overlap
"""

RECONCILE_ORDERS = f"""
WITH {_findings_ctes(_COLUMNS)}
SELECT '{",".join(sorted(_COLUMNS.split(", ")))}' AS shared_columns,
       'synced_at' AS extra_columns, '' AS missing_columns, {_MEASURES},
       surplus_rows + missing_rows = 0 AS rows_equal, false AS tables_equal
FROM findings
"""

RECONCILE_ORDERS_BY_MONTH = f"""
WITH {_findings_ctes(f"month, {_COLUMNS}")}
SELECT month, {_MEASURES},
       CASE WHEN surplus_rows + missing_rows = 0 THEN 0.99
            WHEN overlap >= 0.5 THEN 0.4
            WHEN overlap > 0 THEN 0.2
            ELSE 0.01 END::DOUBLE AS score
FROM findings
GROUP BY month
"""

# Null-safe equality between a replica row `r` and a source row `s`.
ORDER_MATCH_CONDITION = " AND ".join(
    f"r.{c} IS NOT DISTINCT FROM s.{c}" for c in _COLUMNS.split(", ")
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(r.order_id = s.order_id AND r.{c} IS DISTINCT FROM s.{c}) THEN '{c}' END"
    for c in sorted(_COLUMNS.split(", "))
)

RECONCILE_ORDER_DIFFERENCES = f"""
WITH compared AS (
    SELECT coalesce(r.order_id, s.order_id) AS order_id, count(r.order_id) AS replica_rows,
           count(s.order_id) AS source_rows, count(*) FILTER ({ORDER_MATCH_CONDITION}) AS equal_rows,
           concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
    FROM ({normalized_orders_sql("order_replica")} WHERE order_id IS NOT NULL) r
    FULL JOIN ({normalized_orders_sql("shop_orders")}) s ON r.order_id = s.order_id
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN replica_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'unexpected'
            WHEN equal_rows = replica_rows THEN 'repeated'
            WHEN equal_rows > 0 THEN 'conflicting'
            ELSE 'changed' END AS kind,
       replica_rows, equal_rows, changed_columns
FROM compared
WHERE NOT (replica_rows = 1 AND equal_rows = 1)
"""
