"""DuckDB reference queries for the individual cleaning steps."""

from rowsmith.plans.common_sql import ORDER_COLUMNS, parse_amount, strip, title, whole


def _replace_column_sql(column: str, expr: str, predicate: str = "true") -> str:
    subquery = f"SELECT * REPLACE ({expr} AS {column}) FROM dirty_orders"
    return f"SELECT {ORDER_COLUMNS} FROM ({subquery}) WHERE {predicate}"


_STRIPPED_NAME = strip("customer_name")

CLEAN_DROP_DUPLICATES = f"SELECT DISTINCT {ORDER_COLUMNS} FROM dirty_orders"
CLEAN_STRIP = _replace_column_sql("customer_name", _STRIPPED_NAME)
CLEAN_DROP_BLANK = _replace_column_sql(
    "customer_name", _STRIPPED_NAME, "customer_name <> ''"
)
CLEAN_FILL_BLANK = _replace_column_sql(
    "customer_name", f"coalesce(nullif({_STRIPPED_NAME}, ''), 'GUEST')"
)
CLEAN_PARSE_NUMBER = _replace_column_sql("price", parse_amount("price"))
CLEAN_FILTER_MIN = _replace_column_sql("price", parse_amount("price"), "price >= 50")
CLEAN_PARSE_INT = _replace_column_sql("quantity", whole("quantity"))
CLEAN_PARSE_INT_FILL = _replace_column_sql(
    "quantity", f"coalesce({whole('quantity')}, 0)"
)
CLEAN_DROP_INVALID_INT = _replace_column_sql(
    "quantity", whole("quantity"), "quantity IS NOT NULL"
)
CLEAN_TITLE_CASE = _replace_column_sql("country", title(strip("country")))
CLEAN_UPPER_CASE = _replace_column_sql("country", f"upper({strip('country')})")
CLEAN_LOWER_CASE = _replace_column_sql("country", f"lower({strip('country')})")
