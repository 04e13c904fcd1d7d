"""Compute data quality metrics for a table in a single aggregation.

For scoring, a table or document is summarised as a ``profile`` struct containing:

* ``rows``, the row count, and ``nulls``, a map of null counts by column;
* ``number_is_numeric``, ``integer_is_numeric`` and ``integer_is_whole``, for the two numeric
  columns named by a :class:`Rubric`;
* ``casing``, the result of :func:`~rowsmith.operators.casing.count_cases` on its text column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from rowsmith.functions.aggregates import total, total_where
from rowsmith.functions.columns import column_named, to_named_map
from rowsmith.functions.numbers import (
    is_number,
    is_whole,
    is_numeric_text,
    is_whole_number_text,
)
from rowsmith.functions.text import is_blank
from rowsmith.operators.casing import count_cases


@dataclass(frozen=True)
class Rubric:
    """The columns expected to contain numbers, whole numbers and consistently cased text."""

    number: str = "price"
    integer: str = "quantity"
    cased: str = "country"


ORDER_RUBRIC = Rubric()


def profile_table(
    df: DataFrame, keys: Sequence[str] = (), rubric: Rubric = ORDER_RUBRIC
) -> DataFrame:
    """Compute a typed table's ``profile``, optionally grouped by ``keys``. NaN counts as null."""
    types = {
        field.name: field.dataType for field in df.schema if field.name not in keys
    }
    columns = {name: column_named(name) for name in types}
    for name, data_type in types.items():
        if isinstance(data_type, (DoubleType, FloatType)):
            columns[name] = nanvl(columns[name], lit(None))

    def is_numeric(name: str) -> Column:
        if isinstance(types.get(name), StringType):
            return _all_numbers(columns[name])
        return lit(isinstance(types.get(name), NumericType))

    if isinstance(types.get(rubric.integer), FractionalType):
        all_whole_numbers = bool_and(columns[rubric.integer] % 1 == 0)
    else:
        all_whole_numbers = lit(isinstance(types.get(rubric.integer), IntegralType))
    has_text = isinstance(types.get(rubric.cased), StringType)
    profile = _profile(
        nulls={name: count_if(column.isNull()) for name, column in columns.items()},
        number_is_numeric=is_numeric(rubric.number),
        integer_is_numeric=is_numeric(rubric.integer),
        integer_is_whole=all_whole_numbers,
        casing=count_cases(
            columns[rubric.cased] if has_text else lit(None).cast("string")
        ),
    )
    return df.groupBy(*keys).agg(profile.alias("profile"))


def profile_documents(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rubric: Rubric = ORDER_RUBRIC,
) -> DataFrame:
    """Return the ``profile`` or first ``fault`` of each document from ``extract_named_columns``.

    A document has no declared types, so a column counts as numeric if all its values are numeric.
    """
    has_column = {
        name: bool_or(col("layout.position")[name].isNotNull()) for name in columns
    }
    integer_col = col(rubric.integer)
    text_col = col(rubric.cased)
    profile = _profile(
        nulls={
            name: when(has_column[name], count_if(isnull(name))) for name in columns
        },
        number_is_numeric=has_column[rubric.number] & _all_numbers(col(rubric.number)),
        integer_is_numeric=has_column[rubric.integer] & _all_numbers(integer_col),
        integer_is_whole=(count(integer_col) > 0)
        & (count_if(~is_whole(integer_col)) == 0),
        casing=when(~_all_numbers(text_col), count_cases(text_col)),
    )
    valid_profile = when(F.min("fault").isNull(), profile)
    return df.groupBy(*keys).agg(
        valid_profile.alias("profile"), F.min("fault").alias("fault")
    )


def profile_text_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls, distinct values, blanks, numbers and whole numbers in each text column."""
    value_counts = (
        df.unpivot(list(keys), list(columns), "column_name", "value")
        .groupBy(*keys, "column_name", "value")
        .count()
    )
    value = col("value")
    column_stats = value_counts.groupBy(*keys, "column_name").agg(
        total("count").alias("row_count"),
        total_where(value.isNull(), "count").alias("null_count"),
        count(value).alias("distinct_count"),
        total_where(value.isNotNull() & is_blank(value), "count").alias("blank_count"),
        total_where(is_numeric_text(value), "count").alias("numeric_count"),
        total_where(is_whole_number_text(value), "count").alias("whole_count"),
    )
    all_numeric = col("numeric_count") + col("null_count") == col("row_count")
    return column_stats.withColumn("all_numeric", all_numeric)


def _profile(nulls: Mapping[str, Column], **metrics: Column) -> Column:
    return struct(
        count("*").alias("rows"),
        to_named_map(nulls).alias("nulls"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )


def _all_numbers(column: Column) -> Column:
    return count_if(~is_number(column)) == 0
