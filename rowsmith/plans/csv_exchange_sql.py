"""DuckDB reference queries for the CSV jobs."""

from rowsmith.plans.common_sql import ORDER_COLUMNS, number, strip

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Split `line` into unquoted fields; null if the line is malformed.
_FIELDS = f"""
CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
    regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
) END
"""

# Replace missing-value markers in `fields` with null.
_CELLS = """
list_transform(fields, lambda f:
    CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN f END)
"""

CSV_SCAN_TYPED = rf"""
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS parts FROM order_files)
),
data_lines AS (
    SELECT *, {_FIELDS} AS fields
    FROM lines
    WHERE {strip("line")} <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
),
judged AS (
    SELECT *, CASE WHEN len(cells) <= 7 AND (cells[1] IS NULL OR (
                        regexp_full_match(cells[1], '[+-]?[0-9]+')
                        AND try_cast(cells[1] AS BIGINT) IS NOT NULL))
                   THEN cells END AS good
    FROM (SELECT *, {_CELLS} AS cells FROM data_lines)
)
SELECT file_id, line_no, good[1]::BIGINT AS order_id, good[2] AS customer_name, good[3] AS country,
       good[4] AS product, good[5] AS price, good[6] AS quantity, good[7] AS order_date,
       CASE WHEN good IS NULL THEN line END AS bad_line
FROM judged
"""

# CTEs for the parseable answers: `headers`, data rows in `answer_rows`, and inferred column types
# with row and null counts in `answer_columns`.
ANSWER_CTES = rf"""
answer_lines AS (
    SELECT submission_id, line_no, {_FIELDS} AS fields
    FROM (
        SELECT submission_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
        FROM (
            SELECT submission_id, regexp_split_to_array({strip("answer")}, '\r?\n') AS parts
            FROM csv_submissions
        )
    )
    WHERE {strip("line")} <> ''
),
headers AS (
    SELECT submission_id, any_value(fields) FILTER (line_no = 1) AS header_names
    FROM answer_lines
    GROUP BY submission_id
    HAVING bool_and(fields IS NOT NULL) AND max(len(fields)) = len(header_names)
),
answer_rows AS (
    SELECT submission_id, line_no, {_CELLS} AS cells
    FROM answer_lines SEMI JOIN headers USING (submission_id)
    WHERE line_no > 1
),
answer_cells AS (
    SELECT submission_id, position, column_name, line_no, cells[position] AS cell
    FROM (
        SELECT submission_id, generate_subscripts(header_names, 1) AS position,
               unnest(header_names) AS column_name
        FROM headers
    )
    LEFT JOIN answer_rows USING (submission_id)
),
answer_columns AS (
    SELECT submission_id, position, column_name,
           CASE WHEN count(cell) = 0 THEN 'double'
                WHEN count(cell) = count(try_cast({strip("cell")} AS BIGINT))
                     FILTER (regexp_full_match({strip("cell")}, '[+-]?[0-9]+')) THEN 'bigint'
                WHEN count(cell) = count({number("cell")}) THEN 'double'
                ELSE 'string' END AS column_type,
           count(line_no) AS row_count, count(line_no) - count(cell) AS null_count
    FROM answer_cells
    GROUP BY ALL
)
"""

CSV_SCAN_INFERRED = f"""
WITH {ANSWER_CTES}
SELECT submission_id, coalesce(position, 0) AS position, column_name, column_type, row_count,
       null_count
FROM csv_submissions LEFT JOIN answer_columns USING (submission_id)
"""

CSV_SINK = "SELECT * FROM shop_orders"

CSV_ROUND_TRIP = f"SELECT {ORDER_COLUMNS} FROM dirty_orders"

_ORDER_LINE = r"""
array_to_string(list_transform(
    [order_id::VARCHAR, customer_name, country, product, price, quantity, order_date],
    lambda v: CASE WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                   ELSE coalesce(v, '') END
), ',')
"""
_HEADER_LINE = ORDER_COLUMNS.replace(" ", "")

TABLE_HEAD = f"""
SELECT feed,
       row_number() OVER (
           PARTITION BY feed
           ORDER BY received_at, {ORDER_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST
       ) AS line_no,
       {_ORDER_LINE} AS line
FROM dirty_orders
QUALIFY line_no <= 10
UNION ALL
SELECT DISTINCT feed, 0, '{_HEADER_LINE}' FROM dirty_orders
"""

ORDER_FILE_PREVIEWS = f"""
SELECT file_id, recipe, count(line_no) - count(bad_line) AS order_lines,
       count(bad_line) AS bad_lines,
       array_to_string(list_concat(
           ['{_HEADER_LINE}'],
           (list({_ORDER_LINE} ORDER BY line_no) FILTER (line_no > 0 AND bad_line IS NULL))[:10]
       ), chr(10)) AS preview
FROM order_files LEFT JOIN ({CSV_SCAN_TYPED}) USING (file_id)
GROUP BY file_id, recipe
"""
