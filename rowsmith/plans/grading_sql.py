"""DuckDB reference queries for the CSV grading jobs."""

from rowsmith.plans.cleaning_sql import CLEAN_ORDER_FILES
from rowsmith.plans.common_sql import (
    ORDER_COLUMNS,
    normalize_numeric_text,
    exact,
    number,
)
from rowsmith.plans.csv_exchange_sql import ANSWER_CTES
from rowsmith.plans.quality_sql import (
    CASE_SHARES,
    POINTS_AND_SCORE,
    CASE_CONFORMANCE_SHARE,
    case_points,
    row_and_null_points_sql,
)

_ORDER_COLUMN_NAMES = ORDER_COLUMNS.split(", ")

_GRADING_SQL = f"""
{ANSWER_CTES},
trusted_rows AS MATERIALIZED ({CLEAN_ORDER_FILES}),
trusted_files AS (
    SELECT file_id, count(*) AS row_count, {CASE_SHARES},
           [{", ".join(f"count(*) - count({name})" for name in _ORDER_COLUMN_NAMES)}] AS null_counts
    FROM trusted_rows
    GROUP BY file_id
),
first_columns AS (
    FROM answer_columns
    QUALIFY position = min(position) OVER (PARTITION BY submission_id, column_name)
),
answer_values AS (
    SELECT submission_id, {CASE_SHARES},
           bool_and({number("cell")} % 1 = 0) FILTER (column_name = 'quantity') AS all_whole
    FROM (
        SELECT *, CASE WHEN column_name = 'country' AND column_type = 'string' THEN cell END
                      AS country
        FROM answer_cells JOIN first_columns USING (submission_id, position, column_name)
    )
    GROUP BY submission_id
),
answer_shapes AS (
    SELECT submission_id, file_id, max(a.row_count - t.row_count) AS extra_rows,
           coalesce(sum(null_count - null_counts[list_position({_ORDER_COLUMN_NAMES}, column_name)]), 0)
               AS extra_nulls,
           bool_or(column_name = 'price' AND column_type <> 'string') AS numeric_price,
           bool_or(column_name = 'quantity' AND column_type <> 'string') AS numeric_quantity
    FROM csv_submissions JOIN first_columns a USING (submission_id)
    JOIN trusted_files t USING (file_id)
    WHERE a.row_count > 0
    GROUP BY ALL
),
points AS (
    SELECT submission_id, {row_and_null_points_sql("extra_rows", "extra_nulls")},
           CASE WHEN numeric_price THEN 0.125 ELSE 0 END AS price_points,
           CASE WHEN NOT numeric_quantity THEN 0 WHEN all_whole THEN 0.125 ELSE 0.075 END
               AS quantity_points,
           {case_points(CASE_CONFORMANCE_SHARE)} AS case_points
    FROM answer_shapes JOIN answer_values c USING (submission_id)
    JOIN trusted_files t USING (file_id)
),
grades AS (
    SELECT submission_id, file_id, {POINTS_AND_SCORE}
    FROM csv_submissions LEFT JOIN points USING (submission_id)
)
"""

GRADE_CSV_SUBMISSIONS = f"WITH {_GRADING_SQL} FROM grades"


def _normalized_row_sql(cell_template: str) -> str:
    """Build SQL that converts an order to a list of normalized strings for row comparison."""
    parsers = {"order_id": exact, "price": number, "quantity": exact}
    cells = {name: cell_template.format(name) for name in _ORDER_COLUMN_NAMES}
    normalized_cells = [
        normalize_numeric_text(cell, parsers[name](cell)) if name in parsers else cell
        for name, cell in cells.items()
    ]
    return f"list_transform([{', '.join(normalized_cells)}], lambda v: coalesce(v, ''))"


SUBMISSION_VALUE_AUDIT = f"""
WITH {_GRADING_SQL},
audited AS (
    FROM grades JOIN headers USING (submission_id)
    WHERE row_points IS NOT NULL AND list_sort(header_names) = {sorted(_ORDER_COLUMN_NAMES)}
),
both_sides AS (
    SELECT submission_id, score, {_normalized_row_sql("cells[list_position(header_names, '{}')]")} AS r,
           1 AS sent, 0 AS wanted
    FROM audited JOIN answer_rows USING (submission_id)
    UNION ALL
    SELECT submission_id, score, {_normalized_row_sql("{}::VARCHAR")}, 0, 1
    FROM audited JOIN trusted_rows USING (file_id)
),
counted AS (
    SELECT submission_id, score, r, sum(sent) AS sent, sum(wanted) AS wanted
    FROM both_sides
    GROUP BY ALL
)
SELECT submission_id, score, sum(greatest(sent - wanted, 0))::BIGINT AS surplus_rows,
       sum(greatest(wanted - sent, 0))::BIGINT AS missing_rows,
       count(*) FILTER (sent > 0 AND wanted > 0) / count(*) FILTER (wanted > 0) AS overlap,
       score = 0.99 AND overlap < 0.5 AS suspect
FROM counted
GROUP BY submission_id, score
"""
