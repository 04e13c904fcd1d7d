"""Reconcile a target table against a source table that has one row per key.

All source columns are compared, using the rules in :mod:`rowsmith.operators.comparison`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

from rowsmith.functions.evaluation import evaluate_once
from rowsmith.operators.comparison import cell_key
from rowsmith.operators.skew import lookup_join


def find_mismatched_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return mismatched target rows with a ``fault`` of ``changed`` or ``unknown`` (no such key)."""
    mismatch_type = when(~col("_known"), "unknown").when(
        _has_changes(source), "changed"
    )
    flagged = _flag_changes(target, source, key).select(
        *target.columns, evaluate_once(mismatch_type).alias("fault")
    )
    return flagged.filter(isnotnull("fault"))


def diff_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, omitting keys whose only target row matches the source.

    ``kind`` is ``missing`` or ``unexpected`` if one side lacks the key. Otherwise it shows how many
    of the key's ``copy_rows`` are ``equal_rows``: all (``repeated``), some (``conflicting``) or
    none (``changed``). ``changed_columns`` lists the columns that differ in any of those rows.
    """
    changed_columns = [
        when(bool_or(col("_changed")[name]), name) for name in sorted(source.columns)
    ]
    key_stats = (
        _flag_changes(target.filter(isnotnull(key)), source, key)
        .select(key, "_known", "_changed")
        .unionByName(
            source.select(key, lit(True).alias("_known")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            bool_or("_known").alias("_known"),
            count("_changed").alias("copy_rows"),
            count_if(col("_known") & ~_has_changes(source)).alias("equal_rows"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
    )
    row_count = col("copy_rows")
    match_count = col("equal_rows")
    kind = (
        when(row_count == 0, "missing")
        .when(~col("_known"), "unexpected")
        .when(match_count == row_count, "repeated")
        .when(match_count > 0, "conflicting")
        .otherwise("changed")
    )
    is_unique_match = (row_count == 1) & (match_count == 1)
    return key_stats.filter(~is_unique_match).select(
        key, kind.alias("kind"), row_count, match_count, "changed_columns"
    )


def _flag_changes(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add ``_known`` (key exists in the source) and ``_changed`` (a struct of per-column flags)."""
    source_aliases = {
        name: f"_source{index}" for index, name in enumerate(source.columns)
    }
    lookup = source.toDF(*source_aliases.values()).withColumn(
        key, col(source_aliases[key])
    )
    key_exists = isnotnull(source_aliases[key])
    change_flags = []
    for name, alias in source_aliases.items():
        types = target.schema[name].dataType, source.schema[name].dataType
        change_flags.append(
            (key_exists & ~_values_equal(col(name), col(alias), *types)).alias(name)
        )
    joined = lookup_join(target, lookup, key, "left")
    return joined.withColumns({"_known": key_exists, "_changed": struct(*change_flags)})


def _values_equal(
    left: Column, right: Column, left_type: DataType, right_type: DataType
) -> Column:
    normalized_equal = cell_key(left, left_type, right_type).eqNullSafe(
        cell_key(right, right_type, left_type)
    )
    return (
        left.eqNullSafe(right) | normalized_equal
        if left_type == right_type
        else normalized_equal
    )


def _has_changes(source: DataFrame) -> Column:
    return array_max(array(*[col("_changed")[name] for name in source.columns]))
