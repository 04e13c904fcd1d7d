"""Compare two DataFrames of any size and schema, ignoring row and column order.

Columns are matched by trimmed, lowercased name; duplicate names are matched in order. Rows are
compared as multisets with null-safe equality. Numeric strings are compared as numbers, and other
strings must match exactly.

The two sides are unioned and counted in a single aggregation rather than sorted or joined. Partial
aggregation collapses duplicate rows before the shuffle, however often they repeat.
"""

from collections import Counter
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    least,
    lit,
    rint,
    shiftrightunsigned,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    VariantType,
)

from rowsmith.functions import numbers
from rowsmith.functions.aggregates import task_group, total, total_where
from rowsmith.functions.hashing import row_hash
from rowsmith.functions.text import WHITE_SPACE
from rowsmith.sources.storage import materialize

_FLOATING = (DoubleType, FloatType)
# A theta sketch retains 2**bits hashes of eight bytes each.
_SKETCH_BITS = 14
_SAMPLE_ROWS = 2**_SKETCH_BITS


def cell_key(
    col: Column, own: DataType, other: DataType, places: int | None = None
) -> Column:
    """Build a comparison key that matches the other side's exactly when the values are equivalent.

    If ``places`` is set, numbers are rounded to that many decimal places. Otherwise they are
    compared exactly, except that a string or decimal compared with a double is cast to double.
    """
    if isinstance(own, IntegralType) and isinstance(other, IntegralType):
        return col.cast("long")
    if own == other and not isinstance(own, (NumericType, StringType, VariantType)):
        return col
    text = col.cast("string")
    if places is not None:
        if isinstance(own, NumericType):
            return numbers.format_rounded_number(col, places)
        return numbers.canonical_number(text, places)
    if own == other and isinstance(own, NumericType):
        return col
    if isinstance(own, IntegralType):
        return _number_or_text(col.cast("long"), lit(None))
    if isinstance(other, IntegralType):
        if isinstance(own, _FLOATING):
            return _number_or_text(when(col == rint(col), col.try_cast("long")), text)
        return _number_or_text(numbers.parse_long(text), numbers.canonical_number(text))
    if isinstance(own, DoubleType):
        return _number_or_text(col, lit(None))
    if isinstance(own, _FLOATING) or isinstance(other, _FLOATING):
        return _number_or_text(numbers.parse_double(text), text)
    return numbers.canonical_number(text)


class Comparison:
    """A comparison of an ``actual`` DataFrame with an ``expected`` one.

    ``shared``, ``extra`` (actual only) and ``missing`` (expected only) hold normalised column
    names, derived from the schemas without reading data. Rows are compared on the shared columns.
    """

    def __init__(
        self, actual: DataFrame, expected: DataFrame, places: int | None = None
    ) -> None:
        self._actual = actual
        self._expected = expected
        self._places = places
        actual_cols = _name_positions(actual)
        expected_cols = _name_positions(expected)
        self.shared = [
            name for name, _ in sorted(actual_cols.keys() & expected_cols.keys())
        ]
        self.extra = [
            name for name, _ in sorted(actual_cols.keys() - expected_cols.keys())
        ]
        self.missing = [
            name for name, _ in sorted(expected_cols.keys() - actual_cols.keys())
        ]
        self._positions = [
            (actual_cols[name], expected_cols[name])
            for name in sorted(actual_cols)
            if name in expected_cols
        ]
        self._cells = [f"_cell{index}" for index in range(len(self.shared))]

    def summary(self, **group_by: Column) -> DataFrame:
        """Compute comparison metrics, overall or grouped by the ``group_by`` expressions.

        ``surplus_rows`` and ``missing_rows`` count the unmatched actual and expected rows,
        including duplicates. ``overlap`` is the fraction of distinct expected rows found on the
        actual side, or 0 if there are no expected rows.
        """
        actual = F.col("_actual")
        expected = F.col("_expected")
        overlap = try_divide(
            count_if((actual > 0) & (expected > 0)), count_if(expected > 0)
        )
        return (
            self._row_counts(group_by)
            .groupBy(*group_by)
            .agg(
                total(actual).alias("actual_rows"),
                total(expected).alias("expected_rows"),
                total_where(actual > expected, actual - expected).alias("surplus_rows"),
                total_where(expected > actual, expected - actual).alias("missing_rows"),
                coalesce(overlap, lit(0.0)).alias("overlap"),
            )
        )

    def report(self) -> DataFrame:
        """Return one row with column differences, :meth:`summary` metrics and equality flags."""
        rows_equal = (F.col("surplus_rows") == 0) & (F.col("missing_rows") == 0)
        return self.summary().select(
            lit(",".join(self.shared)).alias("shared_columns"),
            lit(",".join(self.extra)).alias("extra_columns"),
            lit(",".join(self.missing)).alias("missing_columns"),
            "*",
            rows_equal.alias("rows_equal"),
            (rows_equal & lit(not self.extra and not self.missing)).alias(
                "tables_equal"
            ),
        )

    def estimate(self) -> DataFrame:
        """Return exact row counts with approximate ``actual_distinct`` and ``overlap``.

        The distinct expected rows with the smallest hashes form a uniform sample, which is probed
        while scanning the actual side. Only hashes and sketches are shuffled, and the estimates
        are accurate to about 1% regardless of the size of either side.
        """
        hash_col = F.col("row")
        union_df = self._stacked({})
        hash_expr = shiftrightunsigned(row_hash(*map(F.col, self._cells)), 1).alias(
            "row"
        )
        actual, expected = (
            union_df.filter(F.col("_actual") == flag).select(hash_expr)
            for flag in (1, 0)
        )
        expected_rows, expected_distinct = _estimate_cardinalities(
            expected, distinct=hash_col
        ).first()
        sample_fraction = min(1.0, 2 * _SAMPLE_ROWS / max(1, expected_distinct))
        smallest_hashes = (
            expected.filter(hash_col <= sample_fraction * 2**63)
            .distinct()
            .orderBy(hash_col)
            .limit(_SAMPLE_ROWS)
        )
        sample_df = materialize(smallest_hashes.toDF("sampled"), "sample")
        joined_df = actual.join(
            broadcast(sample_df), hash_col == F.col("sampled"), "left"
        )
        overlap = F.col("found") / max(1, sample_df.count())
        return _estimate_cardinalities(
            joined_df, distinct=hash_col, found=F.col("sampled")
        ).select(
            F.col("rows").alias("actual_rows"),
            lit(expected_rows).cast("long").alias("expected_rows"),
            least("distinct", "rows").alias("actual_distinct"),
            least(overlap, lit(1.0)).alias("overlap"),
        )

    def _row_counts(self, group_by: dict[str, Column]) -> DataFrame:
        """Count the occurrences of each distinct row on each side."""
        return (
            self._stacked(group_by)
            .groupBy(*group_by, *self._cells)
            .agg(
                total("_actual").alias("_actual"), total("_expected").alias("_expected")
            )
        )

    def _stacked(self, group_by: dict[str, Column]) -> DataFrame:
        """Union both sides' comparison keys, flagged with a 1 in ``_actual`` or ``_expected``."""
        actual_schema = self._actual.schema
        expected_schema = self._expected.schema
        actual_keys, expected_keys = [], []
        for left, right in self._positions:
            left_type = actual_schema[left].dataType
            right_type = expected_schema[right].dataType
            actual_keys.append(
                _cached_cell_key(left, left_type, right_type, self._places)
            )
            expected_keys.append(
                _cached_cell_key(right, right_type, left_type, self._places)
            )
        actual = _rename_by_position(self._actual, group_by).select(
            *group_by, *actual_keys, lit(1), lit(0)
        )
        expected = _rename_by_position(self._expected, group_by).select(
            *group_by, *expected_keys, lit(0), lit(1)
        )
        return actual.union(expected).toDF(
            *group_by, *self._cells, "_actual", "_expected"
        )


def _estimate_cardinalities(df: DataFrame, **columns: Column) -> DataFrame:
    """Return the row count as ``rows`` and an approximate distinct count for each given column."""
    sketches = [
        theta_sketch_agg(columns[name], _SKETCH_BITS).alias(name) for name in columns
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in columns
    ]
    partial_df = df.groupBy(task_group()).agg(count("*").alias("rows"), *sketches)
    return partial_df.agg(total("rows").alias("rows"), *estimates)


def _rename_by_position(df: DataFrame, group_by: dict[str, Column]) -> DataFrame:
    """Rename columns by position to handle duplicate names, and append the ``group_by`` columns."""
    positional_names = [f"_column{index}" for index in range(len(df.columns))]
    return df.select("*", *group_by.values()).toDF(*positional_names, *group_by)


def _name_positions(df: DataFrame) -> dict[tuple[str, int], int]:
    """Map each (normalised name, occurrence index) pair to its column position."""
    occurrences, positions = Counter(), {}
    for position, column in enumerate(df.columns):
        name = column.strip(WHITE_SPACE).lower()
        positions[name, occurrences[name]] = position
        occurrences[name] += 1
    return positions


@lru_cache(maxsize=1024)
def _cached_cell_key(
    position: int, own: DataType, other: DataType, places: int | None
) -> Column:
    """Cache comparison keys, which take many JVM calls to build and recur across graded queries."""
    return cell_key(F.col(f"_column{position}"), own, other, places)


def _number_or_text(number: Column, text: Column) -> Column:
    fallback_text = when(number.isNull(), text.cast("string"))
    return struct(number.alias("number"), fallback_text.alias("text"))
