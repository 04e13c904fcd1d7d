"""Score the quality of a candidate table against a trusted one.

Scoring never compares individual values. Each table is reduced to a small profile in one
aggregation, and a score is an expression over two profiles, so the same rules work for two large
tables or millions of small documents.

A score has four equally weighted components: row count, null count, the types of two numeric
columns and the casing of one text column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
    zeroifnull,
)

from rowsmith.functions.scores import clip_score
from rowsmith.operators import casing
from rowsmith.operators.profiles import ORDER_RUBRIC, Rubric, profile_table

# Points are integer thousandths so that they sum exactly.
FULL_POINTS = 250
NEAR_MATCH_POINTS = 100
CORRECT_TYPE_POINTS = 125
NUMERIC_ONLY_POINTS = 75
# Allowed difference in row or null counts.
COUNT_TOLERANCE = 2


def score_table(
    candidate: DataFrame, trusted: DataFrame, rubric: Rubric = ORDER_RUBRIC
) -> DataFrame:
    """Score a table against a trusted one, returning one row of totals, points and ``score``."""
    profiles = [
        profile_table(df, rubric=rubric).withColumn("name", lit(name))
        for name, df in (("candidate", candidate), ("trusted", trusted))
    ]
    scored = score_pairs(
        profiles[0].unionByName(profiles[1]), [("candidate", "trusted")], rubric
    )
    return scored.drop("candidate", "trusted")


def score_pairs(
    profiles: DataFrame, pairs: Sequence[tuple[str, str]], rubric: Rubric = ORDER_RUBRIC
) -> DataFrame:
    """Score the listed ``(candidate, trusted)`` pairs, given one ``profile`` per table ``name``.

    A table without a profile is treated as empty.
    """
    pair_profiles = profiles.filter(
        col("name").isin(*{name for pair in pairs for name in pair})
    )
    profiles_by_name = map_from_entries(collect_list(struct("name", "profile")))
    pair_array = array(*[struct(*map(lit, pair)) for pair in pairs])
    pairs_df = pair_profiles.agg(profiles_by_name.alias("profiles")).select(
        inline(pair_array).alias("candidate", "trusted"), "profiles"
    )
    profile_cols = {
        f"{side}_profile": col("profiles")[col(side)]
        for side in ("candidate", "trusted")
    }
    metrics_df = pairs_df.withColumns(profile_cols).select("*", *metric_columns())
    return score_profiles(metrics_df.drop("profiles"), rubric)


def metric_columns() -> list[Column]:
    """Return the scoring metrics as columns over ``candidate_profile`` and ``trusted_profile``."""
    candidate = col("candidate_profile")
    trusted = col("trusted_profile")
    convention = casing.infer_convention(trusted["casing"])
    return [
        zeroifnull(candidate["rows"]).alias("candidate_rows"),
        zeroifnull(trusted["rows"]).alias("trusted_rows"),
        zeroifnull(_add_up(candidate["nulls"])).alias("candidate_nulls"),
        zeroifnull(_add_up(trusted["nulls"])).alias("trusted_nulls"),
        convention.alias("convention"),
        casing.share(candidate["casing"], convention).alias("case_share"),
    ]


def score_profiles(pairs: DataFrame, rubric: Rubric = ORDER_RUBRIC) -> DataFrame:
    """Replace ``candidate_profile`` and ``trusted_profile`` with five points columns and a score.

    If either profile is null or has no rows, the points are null and the score is the minimum.
    """
    candidate = col("candidate_profile")
    trusted = col("trusted_profile")
    row_count_diff = candidate["rows"] - trusted["rows"]
    # A column present on only one side has a null difference, so it is excluded from the sum.
    null_count_diff = _add_up(
        map_zip_with(
            candidate["nulls"],
            trusted["nulls"],
            lambda _, actual, expected: actual - expected,
        )
    )
    convention = casing.infer_convention(trusted["casing"])
    scaled_points = {
        "row_points": when(F.abs(row_count_diff) <= COUNT_TOLERANCE, FULL_POINTS).when(
            row_count_diff < 0, NEAR_MATCH_POINTS
        ),
        "null_points": when(null_count_diff == 0, FULL_POINTS).when(
            null_count_diff <= COUNT_TOLERANCE, NEAR_MATCH_POINTS
        ),
        f"{rubric.number}_points": when(
            candidate["number_is_numeric"], CORRECT_TYPE_POINTS
        ),
        f"{rubric.integer}_points": when(
            candidate["integer_is_whole"], CORRECT_TYPE_POINTS
        ).when(candidate["integer_is_numeric"], NUMERIC_ONLY_POINTS),
        "case_points": casing.case_points_in_thousandths(
            candidate["casing"], convention
        ),
    }
    is_comparable = (candidate["rows"] > 0) & (trusted["rows"] > 0)
    points_df = pairs.withColumns(
        {
            name: when(is_comparable, zeroifnull(points))
            for name, points in scaled_points.items()
        }
    )
    return (
        points_df.withColumn("score", clip_score(sum(map(col, scaled_points)) / 1000))
        .withColumns({name: col(name) / 1000 for name in scaled_points})
        .drop("candidate_profile", "trusted_profile")
    )


def _add_up(counts: Column) -> Column:
    """Sum the non-null values of a map."""
    return aggregate(
        map_values(counts), lit(0).cast("long"), lambda acc, n: acc + zeroifnull(n)
    )
