"""Aggregate expressions that extend Spark's built-ins."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    spark_partition_id,
    when,
)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def total_where(condition: Column, value: Column | str) -> Column:
    """Return the :func:`total` over the rows that match a condition."""
    return total(when(condition, col(value) if isinstance(value, str) else value))


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def task_group() -> Column:
    """Return a partition-based salt key for merging sketches in two stages.

    Each input task produces a sketch, and a single task cannot merge a million of them.
    """
    return (spark_partition_id() % 1024).alias("task_group")


def varying_columns(column_names: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of columns with multiple values in the group.

    Null counts as a distinct value. Comparing min and max needs constant state for any group size.
    """

    def is_varying(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return concat_ws(
        ",", *[when(is_varying(name), name) for name in sorted(column_names)]
    )
