"""Validate a DataFrame against a table's schema and its key and NOT NULL constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from rowsmith.functions.aggregates import total, total_where
from rowsmith.operators.skew import lookup_join
from rowsmith.sources.sizes import can_broadcast
from rowsmith.sources.storage import materialize
from rowsmith.sources.tables import Table


class ConstraintError(ValueError):
    """Raised when data violates a table's schema or constraints."""


def count_violations(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per constraint of ``table``, including those with no violations.

    ``violations`` counts the violating rows, ``bad_values`` their distinct keys and
    ``checked_rows`` all rows. Foreign keys are checked only if ``parents`` is given, mapping each
    referenced table name to its DataFrame.
    """
    reports = (
        [_count_null_violations(df, table.required_columns)]
        if table.required_columns
        else []
    )
    if table.primary_key:
        reports.append(_count_primary_key_violations(df, table.primary_key))
    if parents is not None:
        for column, parent in table.foreign_keys.items():
            parent_keys = parents[parent.name].select(parent.primary_key)
            reports.append(_count_foreign_key_violations(df, column, parent_keys))
    return reduce(DataFrame.unionByName, reports)


def flag_known_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a flag per ``parents`` entry: whether the row's key exists in that single-column table.

    Keys must not be null. If a parent is too large to broadcast, the lookup uses the unmatched keys
    instead. There are usually few of them, which avoids shuffling ``df``.
    """
    flagged_df = df
    for flag, keys_df in parents.items():
        [key] = keys_df.columns
        use_parent_keys = can_broadcast(keys_df)
        if not use_parent_keys:
            unmatched_keys = df.select(key).distinct().join(keys_df, key, "left_anti")
            keys_df = materialize(unmatched_keys, "unknown")
        lookup_df = keys_df.withColumn(flag, lit(use_parent_keys))
        flagged_df = lookup_join(flagged_df, lookup_df, key, "left", df).fillna(
            {flag: not use_parent_keys}
        )
    return flagged_df.select(*df.columns, *parents)


def require_types(df: DataFrame, table: Table) -> None:
    """Raise if a declared column is missing or has the wrong type. Only inspects the schema."""
    actual_types = dict(df.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString() for column in table.schema
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise ConstraintError(f"{table.name}: {'; '.join(mismatches)}")


def require_constraints(df: DataFrame, table: Table) -> None:
    """Raise if a required column contains nulls or the primary key has duplicates."""
    failed_checks = count_violations(df, table).filter(col("violations") > 0).collect()
    if failed_checks:
        messages = [
            f"{row.violations} rows break {row.rule} on {row.column_name}"
            for row in failed_checks
        ]
        raise ConstraintError(f"{table.name}: {'; '.join(messages)}")


def _count_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    findings = [
        _build_violation_struct(
            "not_null", name, count_if(isnull(name)), lit(0), count("*")
        )
        for name in columns
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def _count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    is_duplicate = col(key).isNotNull() & (col("count") > 1)
    return _summarize_key_violations(
        df.groupBy(key).count(), "primary_key", key, is_duplicate, col("count") - 1
    )


def _count_foreign_key_violations(
    df: DataFrame, key: str, parent_keys: DataFrame
) -> DataFrame:
    # Aggregate to one row per key before joining to avoid skew.
    lookup_df = parent_keys.toDF(key).withColumn("known", lit(True))
    is_orphan = col(key).isNotNull() & col("known").isNull()
    key_counts = df.groupBy(key).count().join(lookup_df, key, "left")
    return _summarize_key_violations(
        key_counts, "foreign_key", key, is_orphan, col("count")
    )


def _summarize_key_violations(
    key_counts: DataFrame,
    rule: str,
    key: str,
    is_invalid: Column,
    violation_count: Column,
) -> DataFrame:
    finding = _build_violation_struct(
        rule,
        key,
        total_where(is_invalid, violation_count),
        count_if(is_invalid),
        total("count"),
    )
    return key_counts.agg(finding.alias("finding")).select("finding.*")


def _build_violation_struct(
    rule: str, column: str, violations: Column, bad_values: Column, checked_rows: Column
) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(column).alias("column_name"),
        violations.alias("violations"),
        bad_values.cast("long").alias("bad_values"),
        checked_rows.alias("checked_rows"),
    )
