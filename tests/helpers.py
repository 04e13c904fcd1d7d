"""Helpers for building small test datasets and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.sources.tables import TABLES


def to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, StructType.fromDDL(schema)))


def add_file(data_dir: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to the named table in ``data_dir``."""
    table_dir = Path(TABLES[name].path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    pq.write_table(
        to_arrow(rows, TABLES[name].schema), table_dir / f"part-{index:03d}.parquet"
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write each table, distributing its rows round-robin across ``files`` part files."""
    for name, rows in tables.items():
        for index in range(files):
            add_file(data_dir, name, rows[index::files])
    return str(data_dir)


def connect(
    data_dir: Path | str, names: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in names:
        path = Path(TABLES[name].path(data_dir))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def query(data_dir: Path | str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that the column names, types and rows of ``df`` match those of a DuckDB query."""
    actual = df.toArrow()
    expected = query(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


def _cells_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [round(cell, 6) for cell in row if isinstance(cell, float)]
