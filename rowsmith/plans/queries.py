"""Run ad hoc, preview and exercise catalog SQL queries against the shop and sales tables.

All queries are read-only. A query that fails or exceeds ``time_limit`` seconds is reported without
stopping the others.
"""

import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from rowsmith.functions.text import WHITE_SPACE
from rowsmith.operators.sql_results import (
    rows_to_json,
    count_evaluated,
    read_first_stored_rows,
    compute_column_stats,
    normalize_result_columns,
    with_unique_names,
)
from rowsmith.operators.sql_runner import (
    DEFAULT_TIME_LIMIT,
    QueryError,
    SqlRunner,
    run_requests_in_batches,
)
from rowsmith.sources.csv_files import write_csv
from rowsmith.sources.records import from_records
from rowsmith.sources.storage import publish, store
from rowsmith.sources.tables import (
    BUSINESS_TABLES,
    EXERCISES,
    SALE_RECORDS,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    SQL_SUBMISSIONS,
)

# Cell values are never truncated, so limit how many previews are buffered before being written.
_PREVIEWS_IN_MEMORY = 32
# Preview row limits for sandbox queries and for an exercise's expected result, respectively.
SANDBOX_ROWS = 50
PREVIEW_ROWS = 8

# Aliases that ad hoc queries may use in addition to the actual table names.
TABLE_ALIASES = {
    "customers": SHOP_CUSTOMERS,
    "products": SHOP_PRODUCTS,
    "orders": SHOP_ORDERS,
    "sales": SALE_RECORDS,
}

# Default ad hoc query: units sold per segment, from both shop orders and sales records.
UNITS_BY_SEGMENT = """
WITH sold AS (
    SELECT 'shop country' AS kind, country AS segment, units
    FROM (SELECT customer_id, SUM(quantity) AS units FROM shop_orders GROUP BY customer_id) o
    JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop category', category, units
    FROM (SELECT product_id, SUM(quantity) AS units FROM shop_orders GROUP BY product_id) o
    JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'sales region', region, units_sold FROM sale_records
)
SELECT kind, segment, CAST(SUM(units) AS BIGINT) AS units
FROM sold
GROUP BY kind, segment
ORDER BY kind, segment NULLS LAST
"""

_QUERY_START = re.compile("select|with", re.IGNORECASE | re.ASCII)
_PREVIEW_SCHEMA = """
    status string, column_names string, row_count long, preview_rows long, preview string,
    error string
"""


def sql_query(
    spark: SparkSession, data_dir: str, text: str = UNITS_BY_SEGMENT
) -> DataFrame:
    """Return a lazy DataFrame for a read-only SQL query. Raises QueryError for any other input."""
    return _create_adhoc_runner(spark, data_dir, DEFAULT_TIME_LIMIT).run(
        text, lambda df: df
    )


def sql_preview(
    spark: SparkSession,
    data_dir: str,
    text: str = UNITS_BY_SEGMENT,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Return one row with a query's columns, row count and first rows, or with its error."""
    [outcome] = _create_adhoc_runner(spark, data_dir, time_limit).run_each(
        [(text, _build_preview)]
    )
    return from_records(spark, [_outcome_to_record(outcome)], _PREVIEW_SCHEMA)


def run_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = UNITS_BY_SEGMENT,
    output_dir: str | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Run a read-only SQL query and publish its full output to ``result``.

    Returns one row: ``ok`` with the result's columns and row count, or ``failed`` with the error.
    """

    def write_result(folder: str, result: DataFrame) -> dict:
        row_count = store(with_unique_names(result), f"{folder}/result").count()
        return {
            "status": "ok",
            "column_names": ",".join(result.columns),
            "row_count": row_count,
        }

    runner = _create_adhoc_runner(spark, data_dir, time_limit)
    try:
        with publish(spark, output_dir) as folder:
            outcome = runner.run(text, partial(write_result, folder))
    except QueryError as error:
        outcome = error
    schema = "status string, column_names string, row_count long, error string"
    return from_records(spark, [_outcome_to_record(outcome)], schema)


def sql_sandbox_preview(
    spark: SparkSession, data_dir: str, time_limit: float = DEFAULT_TIME_LIMIT
) -> DataFrame:
    """Run each distinct sandbox query and return its columns, row count and a JSON preview.

    A query that does not start with SELECT or WITH is marked ``refused`` and is not run.
    """
    runner = SqlRunner(spark, data_dir, BUSINESS_TABLES, time_limit)
    refusal = {
        "status": "refused",
        "error": "A scratch query must start with SELECT or WITH",
    }

    def preview_batch(batch: Sequence[Row]) -> list[dict]:
        queries = [
            row.answer
            for row in batch
            if _QUERY_START.match(row.answer.strip(WHITE_SPACE))
        ]
        outcomes = runner.run_each([(query, _build_preview) for query in queries])
        records_by_query = dict(
            zip(queries, map(_outcome_to_record, outcomes), strict=True)
        )
        return [
            row.asDict() | records_by_query.get(row.answer, refusal) for row in batch
        ]

    requests = (
        SQL_SUBMISSIONS.read(spark, data_dir)
        .filter(col("channel") == "sandbox")
        .groupBy("answer")
        .agg(count("*").alias("requests"))
    )
    schema = f"answer string, requests long, {_PREVIEW_SCHEMA}"
    return run_requests_in_batches(requests, preview_batch, schema, _PREVIEWS_IN_MEMORY)


def build_expected_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Run every trusted query in the catalog and publish its result with a short CSV preview.

    The published ``manifest`` has one row per exercise and result column, with statistics computed
    from the stored result and the ``folder`` containing its ``result`` and ``preview``. A failed
    query gets a single manifest row with position 0 and the ``error``.
    """
    runner = SqlRunner(spark, data_dir, BUSINESS_TABLES, time_limit)
    exercises = (
        EXERCISES.read(spark, data_dir).select("exercise_id", "trusted_sql").dropna()
    )
    schema = """
        exercise_id long, position long, column_name string, row_count long, null_count long,
        total double, folder string, error string
    """

    def process_batch(root: str, batch: Sequence[Row]) -> list[dict]:
        outcomes = runner.run_each(
            [
                (row.trusted_sql, partial(_store_result, root, row.exercise_id))
                for row in batch
            ]
        )
        records = []
        for row, outcome in zip(batch, outcomes, strict=True):
            if isinstance(outcome, QueryError):
                outcome = [{"position": 0, "error": str(outcome)}]
            records += [{"exercise_id": row.exercise_id} | entry for entry in outcome]
        return records

    with publish(spark, output_dir) as root:
        manifest = run_requests_in_batches(
            exercises, partial(process_batch, root), schema
        )
        return store(manifest, f"{root}/manifest").drop("folder", "error")


def _create_adhoc_runner(
    spark: SparkSession, data_dir: str, time_limit: float
) -> SqlRunner:
    return SqlRunner(spark, data_dir, BUSINESS_TABLES, time_limit, TABLE_ALIASES)


def _outcome_to_record(outcome: dict | QueryError) -> dict:
    if isinstance(outcome, QueryError):
        return {"status": "failed", "error": str(outcome)}
    return outcome


def _build_preview(result: DataFrame) -> dict:
    # Avoid take(): for a sorted query, every task would send its top rows to the driver.
    rows = normalize_result_columns(result).limit(SANDBOX_ROWS).coalesce(1).collect()
    return {
        "status": "ok",
        "column_names": ",".join(result.columns),
        "row_count": len(rows) if len(rows) < SANDBOX_ROWS else count_evaluated(result),
        "preview_rows": len(rows),
        "preview": rows_to_json(rows),
    }


def _store_result(root: str, exercise_id: int, result: DataFrame) -> list[dict]:
    """Write a result and its preview, and return column statistics for the stored data."""
    # The random suffix gives each query its own directory even if the catalog has duplicate ids.
    folder = f"exercise-{exercise_id}-{uuid.uuid4().hex[:8]}"
    stored_df = store(with_unique_names(result), f"{root}/{folder}/result")
    write_csv(
        read_first_stored_rows(stored_df, PREVIEW_ROWS), f"{root}/{folder}/preview"
    )
    column_stats = zip(result.columns, compute_column_stats(stored_df), strict=True)
    return [
        {"position": position, "column_name": name, "folder": folder} | stats
        for position, (name, stats) in enumerate(column_stats, start=1)
    ]
