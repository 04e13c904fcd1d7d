"""Boundary tests for each tier of the quality score."""

import math

import pytest
from pyspark.sql.functions import array_join, col, collect_list, concat, isnull, lit

from rowsmith.functions.csv import format_line
from rowsmith.operators import csv_grading
from rowsmith.operators.profiles import Rubric
from rowsmith.operators.quality import score_table
from rowsmith.plans.grading import grade_csv_submissions
from rowsmith.plans.quality import score_stored_table
from rowsmith.sources.storage import get_current_version
from rowsmith.sources.tables import ORDER_COLUMNS
from tests.helpers import make_df, to_records, rows_of
from tests.odd_rows import HEADER

SCHEMA = "country string, price double, quantity long"
ROW = ("Upper Vale", 9.5, 1)


def scored(spark, rows, schema=SCHEMA, trusted=(ROW,) * 20):
    [record] = to_records(
        score_table(make_df(spark, rows, schema), make_df(spark, trusted, SCHEMA))
    )
    return record


def test_identical_table_gets_max_score(spark):
    assert scored(spark, [ROW] * 20)["score"] == 0.99


@pytest.mark.parametrize(("rows", "trusted"), [([], [ROW]), ([ROW], [])])
def test_empty_candidate_or_reference_gets_min_score(spark, rows, trusted):
    record = scored(spark, rows, trusted=trusted)
    assert (record["row_points"], record["score"]) == (None, 0.01)


def test_unrelated_columns_earn_only_count_points(spark):
    assert scored(spark, [(1,), (None,)], "other long")["score"] == 0.35


@pytest.mark.parametrize(
    ("count", "points"), [(17, 0.1), (18, 0.25), (22, 0.25), (23, 0.0)]
)
def test_row_points(spark, count, points):
    assert scored(spark, [ROW] * count)["row_points"] == points


@pytest.mark.parametrize(("nulls", "points"), [(0, 0.1), (1, 0.25), (3, 0.1), (4, 0.0)])
def test_null_points_count_nan_as_null(spark, nulls, points):
    rows = [ROW, *[("Upper Vale", math.nan, 1)] * nulls]
    assert scored(spark, rows, trusted=[(None, 1.0, 1)])["null_points"] == points


@pytest.mark.parametrize(
    ("data_type", "values", "price_points", "quantity_points"),
    [
        ("long", [None], 0.125, 0.125),
        ("double", [2.0, None], 0.125, 0.125),
        ("double", [2.5], 0.125, 0.075),
        ("double", [None], 0.125, 0.075),
        ("string", [" 2 ", None], 0.125, 0.075),
        ("string", ["2", "1,000"], 0.0, 0.0),
        ("boolean", [True], 0.0, 0.0),
    ],
)
def test_type_points(spark, data_type, values, price_points, quantity_points):
    record = scored(
        spark, [(v, v) for v in values], f"price {data_type}, quantity {data_type}"
    )
    assert (record["price_points"], record["quantity_points"]) == (
        price_points,
        quantity_points,
    )


@pytest.mark.parametrize(
    ("kept", "points"), [(19, 0.25), (18, 0.12), (14, 0.12), (13, 0.0)]
)
def test_case_points(spark, kept, points):
    rows = [ROW] * kept + [("UPPER VALE", 9.5, 1)] * (20 - kept) + [(None, 9.5, 1)]
    assert scored(spark, rows)["case_points"] == points


@pytest.mark.parametrize(
    ("trusted", "conforming"),
    [
        (["UK", "1"], "UVR"),
        (["uk", "1"], "uvr"),
        (["UK", "uk"], "D'Or"),
        (["1"], "UVR"),
    ],
)
def test_case_convention_is_inferred_from_reference_table(spark, trusted, conforming):
    record = scored(
        spark, [(conforming, 1.0, 1)], trusted=[(name, 1.0, 1) for name in trusted]
    )
    assert record["case_points"] == 0.25


def test_rubric_supports_custom_columns(spark, tmp_path):
    sales_df = make_df(
        spark, [("NORTH", 1.5, 2)], "region string, revenue double, units long"
    )
    expected_df = score_table(sales_df, sales_df, Rubric("revenue", "units", "region"))
    [record] = to_records(expected_df)
    assert record["revenue_points"] == record["units_points"] == 0.125
    assert record["score"] == 0.99

    path = str(tmp_path / "sales")
    sales_df.write.parquet(path)
    actual_df = score_stored_table(spark, path, path, "revenue", "units", "region")
    assert to_records(actual_df) == [record]


def test_reference_rows_submitted_as_csv_get_max_score_for_every_recipe(spark):
    lines = ['1, Ola,d\'or,"27"" Lamp","1,200.50",2,2024-01-01']
    lines += ["2,,UK,,60,x,", "3,Bo,uk,a,7,1e2,b"]
    content = "\n".join([HEADER, *lines, *lines])
    recipes = [
        "standard",
        "uppercase_countries",
        "lowercase_filter_price",
        "upper_drop_quantity",
    ]
    files_df = make_df(
        spark,
        [
            (index, recipe, content)
            for index, recipe in enumerate([*recipes, "fill_quantity_zero"])
        ],
        "file_id long, recipe string, content string",
    )
    body = array_join(collect_list(format_line(*map(col, ORDER_COLUMNS))), "\n")
    submissions_df = (
        csv_grading.trusted_rows(files_df)
        .groupBy("file_id", col("file_id").alias("submission_id"))
        .agg(concat(lit(f"{HEADER}\n"), body).alias("answer"))
    )
    audit_df = csv_grading.audit_values(submissions_df, files_df).drop("submission_id")
    assert rows_of(audit_df) == [(0.99, 0, 0, 1.0, False)] * 5


def test_stored_scores_include_reason_for_ungradable_answers(spark, odd_dir, tmp_path):
    grade_csv_submissions(spark, odd_dir, str(tmp_path))
    scores_df = spark.read.parquet(
        f"{get_current_version(spark, str(tmp_path))}/scores"
    )
    assert set(rows_of(scores_df.select("problem", isnull("row_points")))) == {
        (None, False),
        ("The answer is blank", True),
        ("The answer has a stray or unclosed quote in its header", True),
        ("The answer has a header but no rows", True),
        ("The answer has a row with more fields than its header", True),
        ("The file is unknown or has no rows once cleaned", True),
    }
