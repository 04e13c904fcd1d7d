"""Infer the casing convention of a string column and measure conformance to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, lit, struct, try_divide, when

from rowsmith.functions import text
from rowsmith.functions.aggregates import total_where
from rowsmith.functions.columns import to_named_map

# Predicate for each convention. A value with no letters matches all of them.
CONVENTIONS = {
    "upper": lambda value: text.upper(value) == value,
    "lower": lambda value: text.lower(value) == value,
    "title": text.is_title,
}

# Minimum fraction of conforming values for each tier, and the points awarded in thousandths.
WELL_CASED_SHARE, WELL_CASED_POINTS = 0.95, 250
MOSTLY_CASED_SHARE = 0.70
MOSTLY_CASED_POINTS = 120


def measure_case_conformance(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Measure a column's conformance to each convention and flag the inferred one."""
    # Casing is tested once per distinct value rather than once per row.
    value_counts = df.groupBy(*keys, column).count()
    counts = F.col("counts")
    convention = F.col("convention")
    return (
        value_counts.groupBy(*keys)
        .agg(count_cases(F.col(column), F.col("count")).alias("counts"))
        .withColumn("convention", explode(lit(list(CONVENTIONS))))
        .select(
            *keys,
            convention,
            counts["values"].alias("value_count"),
            share(counts, convention).alias("share"),
            (case_points_in_thousandths(counts, convention) / 1000).alias("points"),
            convention.eqNullSafe(infer_convention(counts)).alias("inferred"),
        )
    )


def count_cases(col: Column, weight: Column | None = None) -> Column:
    """Return an aggregate counting non-null ``values`` and ``conforming`` values per convention."""

    def count_where(condition: Column) -> Column:
        return count_if(condition) if weight is None else total_where(condition, weight)

    conforming = to_named_map(
        {name: count_where(predicate(col)) for name, predicate in CONVENTIONS.items()}
    )
    return struct(
        count_where(col.isNotNull()).alias("values"), conforming.alias("conforming")
    )


def infer_convention(counts: Column) -> Column:
    """Return ``upper`` or ``lower`` if all values conform, else ``title``; null if no values."""
    value_count = counts["values"]
    conforming = counts["conforming"]
    return (
        when(value_count == 0, None)
        .when(conforming["upper"] == value_count, "upper")
        .when(conforming["lower"] == value_count, "lower")
        .when(value_count > 0, "title")
    )


def share(counts: Column, convention: Column) -> Column:
    """Return the fraction of values that match a convention, or null if there are no values."""
    return try_divide(counts["conforming"][convention], counts["values"])


def case_points_in_thousandths(counts: Column, convention: Column) -> Column:
    """Return the points awarded for conformance to a convention, in thousandths."""
    conformance = share(counts, convention)
    return (
        when(conformance >= WELL_CASED_SHARE, WELL_CASED_POINTS)
        .when(conformance >= MOSTLY_CASED_SHARE, MOSTLY_CASED_POINTS)
        .otherwise(0)
    )
