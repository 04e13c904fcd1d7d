"""Utilities for query results with arbitrary column names and types."""

import json
import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, xxhash64
from pyspark.sql.types import BooleanType, NumericType


def with_unique_names(result: DataFrame) -> DataFrame:
    """Suffix duplicate or empty column names with their position so the result can be written."""
    unique_names, seen = [], set()
    for position, name in enumerate(result.columns, start=1):
        while not name or name.lower() in seen:
            name = f"{name}_{position}"
        unique_names.append(name)
        seen.add(name.lower())
    return result.toDF(*unique_names)


def normalize_result_columns(result: DataFrame) -> DataFrame:
    """Rename columns by position and cast all but numeric and boolean columns to string."""
    renamed_df = result.toDF(
        *[f"column{index}" for index in range(len(result.columns))]
    )
    preserved_types = (NumericType, BooleanType)
    cols_to_cast = [
        field.name
        for field in renamed_df.schema
        if not isinstance(field.dataType, preserved_types)
    ]
    return renamed_df.withColumns(
        {name: col(name).cast("string") for name in cols_to_cast}
    )


def count_evaluated(result: DataFrame) -> int:
    """Count rows, evaluating every column. Plain ``count`` would prune columns and hide errors."""
    normalized_df = normalize_result_columns(result)
    return normalized_df.agg(
        count("*"), F.max(xxhash64(*normalized_df.columns))
    ).first()[0]


def compute_column_stats(result: DataFrame) -> list[dict]:
    """Return each column's ``row_count``, ``null_count`` and, if it is numeric, ``total``."""
    normalized_df = normalize_result_columns(result)
    agg_exprs = []
    for field in normalized_df.schema:
        numeric_col = (
            col(field.name) if isinstance(field.dataType, NumericType) else lit(None)
        )
        stats = struct(
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            F.sum(numeric_col.cast("double")).alias("total"),
        )
        agg_exprs.append(stats)
    return [stats.asDict() for stats in normalized_df.agg(*agg_exprs).first()]


def read_first_stored_rows(stored_df: DataFrame, limit: int) -> DataFrame:
    """Return the first rows in write order, normalized. A plain scan does not keep file order."""
    metadata = stored_df.metadataColumn("_metadata")
    head_df = stored_df.orderBy(metadata["file_name"], metadata["row_index"]).limit(
        limit
    )
    return normalize_result_columns(head_df).toDF(*stored_df.columns)


def rows_to_json(rows: Iterable[Row]) -> str:
    """Serialize :func:`normalize_result_columns` rows to nested JSON arrays, nulls as ``NULL``."""
    return json.dumps([list(map(_json_cell, row)) for row in rows], ensure_ascii=False)


def _json_cell(cell: object) -> object:
    if cell is None:
        return "NULL"
    if isinstance(cell, Decimal):
        return int(cell) if cell.as_tuple().exponent >= 0 else float(cell)
    if isinstance(cell, float) and not math.isfinite(cell):
        return str(cell)
    return cell
