"""Helpers for building expressions from dynamic column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, map_from_arrays


def column_named(name: str) -> Column:
    """Reference a column by its exact name. Plain ``col`` treats a dot as struct field access."""
    return col(f"`{name.replace('`', '``')}`")


def to_named_map(columns: Mapping[str, Column]) -> Column:
    """Build a map column from names to their column values."""
    return map_from_arrays(lit(list(columns)), array(*columns.values()))
