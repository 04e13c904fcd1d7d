"""DuckDB reference queries for the data quality jobs."""

from rowsmith.plans.cleaning_sql import RECIPE_OUTPUTS, build_cleaning_sql
from rowsmith.plans.common_sql import (
    ORDER_COLUMNS,
    clip,
    number,
    is_numeric,
    strip,
    title,
    union_all,
)

# Aggregate expressions for the fraction of country values matching each casing convention.
CASE_SHARES = f"""
avg((country = upper(country))::INT) AS upper_share,
avg((country = lower(country))::INT) AS lower_share,
avg((country = {title("country")})::INT) AS title_share
"""

# Fraction of values in candidate table `c` matching the casing convention of trusted table `t`.
CASE_CONFORMANCE_SHARE = """
CASE WHEN t.upper_share = 1 THEN c.upper_share
     WHEN t.lower_share = 1 THEN c.lower_share
     WHEN t.title_share IS NOT NULL THEN c.title_share END
"""


def case_points(share: str) -> str:
    return (
        f"CASE WHEN {share} >= 0.95 THEN 0.25 WHEN {share} >= 0.70 THEN 0.12 ELSE 0 END"
    )


def row_and_null_points_sql(row_diff: str, null_diff: str) -> str:
    """Build SQL for ``row_points`` and ``null_points`` from candidate-minus-trusted counts."""
    return f"""
    CASE WHEN abs({row_diff}) <= 2 THEN 0.25 WHEN {row_diff} < 0 THEN 0.10 ELSE 0 END
        AS row_points,
    CASE WHEN {null_diff} = 0 THEN 0.25 WHEN {null_diff} <= 2 THEN 0.10 ELSE 0 END
        AS null_points
    """


POINTS_AND_SCORE = f"""
row_points::DOUBLE AS row_points, null_points::DOUBLE AS null_points,
price_points::DOUBLE AS price_points, quantity_points::DOUBLE AS quantity_points,
case_points::DOUBLE AS case_points,
{clip("row_points + null_points + price_points + quantity_points + case_points")} AS score
"""

QUALITY_COLUMN_PROFILE = union_all(f"""
    SELECT feed, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           count(*) FILTER ({strip(name)} = '') AS blank_count,
           count(*) FILTER ({is_numeric(name)}) AS numeric_count,
           numeric_count - count(*) FILTER ({number(name)} % 1 <> 0) AS whole_count,
           numeric_count = count({name}) AS all_numeric
    FROM dirty_orders
    GROUP BY feed
    """ for name in ORDER_COLUMNS.split(", ")[1:])

QUALITY_CASE_CONFORMANCE = f"""
WITH feeds AS (
    SELECT feed, count(country) AS value_count, {CASE_SHARES} FROM dirty_orders GROUP BY feed
),
shares AS (
    SELECT *, unnest(['upper', 'lower', 'title']) AS convention,
           unnest([upper_share, lower_share, title_share]) AS share
    FROM feeds
)
SELECT feed, convention, value_count, share, ({case_points("share")})::DOUBLE AS points,
       value_count > 0 AND convention = CASE WHEN upper_share = 1 THEN 'upper'
                                             WHEN lower_share = 1 THEN 'lower'
                                             ELSE 'title' END AS inferred
FROM shares
"""


def _profile(name_sql: str, source_sql: str, typed: bool) -> str:
    non_null_sql = " + ".join(
        f"count({column})" for column in ORDER_COLUMNS.split(", ")
    )
    price_sql = (
        f"CASE WHEN count(price) = count({number('price')}) THEN 0.125 ELSE 0 END"
    )
    quantity_sql = (
        f"CASE WHEN count(quantity) = count({number('quantity')}) THEN 0.075 ELSE 0 END"
    )
    return f"""
    SELECT {name_sql} AS name, count(*) AS row_count, 7 * count(*) - ({non_null_sql}) AS null_count,
           {0.125 if typed else price_sql} AS price_points,
           {0.125 if typed else quantity_sql} AS quantity_points, {CASE_SHARES}
    FROM {source_sql}
    """


# Expressions that score candidate profile `c` against trusted profile `t`.
_POINTS = f"""
{row_and_null_points_sql("c.row_count - t.row_count", "c.null_count - t.null_count")},
c.price_points, c.quantity_points, {case_points(CASE_CONFORMANCE_SHARE)} AS case_points
"""

_CLEANED_FEEDS = build_cleaning_sql(
    "standard", f"SELECT DISTINCT feed, {ORDER_COLUMNS} FROM dirty_orders"
)

QUALITY_SCORE = f"""
WITH c AS ({_profile("feed", "dirty_orders GROUP BY feed", typed=False)}),
t AS ({_profile("feed", f"({_CLEANED_FEEDS}) GROUP BY feed", typed=True)}),
points AS (SELECT name, {_POINTS} FROM c JOIN t USING (name)),
measured AS (
    SELECT name AS feed, c.row_count AS candidate_rows, coalesce(t.row_count, 0) AS trusted_rows,
           c.null_count AS candidate_nulls, coalesce(t.null_count, 0) AS trusted_nulls,
           CASE WHEN t.upper_share = 1 THEN 'upper'
                WHEN t.lower_share = 1 THEN 'lower'
                WHEN t.title_share IS NOT NULL THEN 'title' END AS convention,
           {CASE_CONFORMANCE_SHARE} AS case_share
    FROM c LEFT JOIN t USING (name)
)
SELECT measured.*, {POINTS_AND_SCORE} FROM measured LEFT JOIN points ON name = feed
"""

_PROFILES = [
    _profile("'raw'", "dirty_orders", typed=False),
    *[
        _profile(f"'{name}'", f"({query})", typed=True)
        for name, query in RECIPE_OUTPUTS.items()
    ],
]

QUALITY_SCORE_TABLES = f"""
WITH profiles AS MATERIALIZED ({union_all(_PROFILES)}),
pairs AS (SELECT name AS candidate, unnest({list(RECIPE_OUTPUTS)}) AS trusted FROM profiles),
points AS (
    SELECT candidate, trusted, {_POINTS}
    FROM pairs JOIN profiles c ON c.name = candidate JOIN profiles t ON t.name = trusted
    WHERE c.row_count > 0 AND t.row_count > 0
)
SELECT candidate, trusted, c.row_count AS candidate_rows, t.row_count AS trusted_rows,
       c.null_count AS candidate_nulls, t.null_count AS trusted_nulls, {POINTS_AND_SCORE}
FROM pairs
JOIN (SELECT name, row_count, null_count FROM profiles) c ON c.name = candidate
JOIN (SELECT name, row_count, null_count FROM profiles) t ON t.name = trusted
LEFT JOIN points USING (candidate, trusted)
"""
