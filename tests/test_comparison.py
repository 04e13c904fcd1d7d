from datetime import date
from decimal import Decimal

import pytest

from rowsmith.operators.comparison import Comparison
from rowsmith.operators.keyed_comparison import diff_by_key
from tests.helpers import assert_same_rows, make_df, get_physical_plan, to_records


@pytest.mark.parametrize(
    ("left", "left_type", "right", "right_type", "places", "equal"),
    [
        (None, "string", None, "long", None, True),
        (None, "string", "", "string", None, False),
        (" 003.0", "string", 3, "int", None, True),
        ("3.5", "string", 3, "long", None, False),
        ("?", "string", None, "long", None, False),
        (str(2**53 + 1), "string", 2**53, "long", None, False),
        (float(2**53), "double", 2**53 + 1, "long", None, False),
        (float(2**62), "double", 2**62, "long", None, True),
        (0.5, "double", 0, "long", None, False),
        (-0.0, "double", "0", "string", None, True),
        ("2550e-2", "string", 25.5, "double", None, True),
        ("0.10000000000000000001", "string", 0.1, "double", None, True),
        ("0.10000000000000000001", "string", "0.1", "string", None, False),
        ("1.50", "string", Decimal("1.5"), "decimal(5,1)", None, True),
        (Decimal("2.00"), "decimal(5,2)", 2, "long", None, True),
        (0.1, "float", 0.1, "double", None, True),
        ("a ", "string", "a", "string", None, False),
        (date(2024, 1, 2), "date", "2024-01-02", "string", None, True),
        ([1, None], "array<long>", [1, None], "array<long>", None, True),
        (0.1 + 0.2, "double", 0.3, "double", None, False),
        (0.1 + 0.2, "double", 0.3, "double", 2, True),
        (2.996, "double", 3, "long", 2, True),
        (2.994, "double", 3, "long", 2, False),
        ("1.005", "string", Decimal("1.01"), "decimal(5,2)", 2, True),
        (1e300, "double", "1e300", "string", 2, True),
        (1e300, "double", 2e300, "double", 2, False),
    ],
)
def test_cells_compare_by_value(
    spark, left, left_type, right, right_type, places, equal
):
    dfs = make_df(spark, [(left,)], f"x {left_type}"), make_df(
        spark, [(right,)], f"x {right_type}"
    )
    assert Comparison(*dfs, places).report().first().tables_equal == equal


def test_ignores_row_order_column_order_and_column_name_case(spark):
    rows = [(n % 7, str(n % 3)) for n in range(50)]
    expected_df = make_df(spark, rows, "a long, `b.c` string")
    actual_df = make_df(
        spark, [row[::-1] for row in rows[::-1]], "` B.C` string, A int"
    ).repartition(5)
    assert Comparison(actual_df, expected_df).report().first().tables_equal


def test_duplicates_affect_equality_but_not_overlap(spark):
    actual_df = make_df(spark, [(1, 0), (1, 0), (1, 0), (9, 0)], "a long, extra long")
    expected_df = make_df(spark, [(1, 0), (2, 0), (2, 0)], "a long, lost long")
    assert to_records(Comparison(actual_df, expected_df).report()) == [
        {
            "shared_columns": "a",
            "extra_columns": "extra",
            "missing_columns": "lost",
            "actual_rows": 4,
            "expected_rows": 3,
            "surplus_rows": 3,
            "missing_rows": 2,
            "overlap": 0.5,
            "rows_equal": False,
            "tables_equal": False,
        }
    ]


def test_duplicate_column_names_are_matched_in_order(spark):
    df = make_df(spark, [(1, 2, 3)], "x long, y long, z long")
    expected_df = df.select("x", "y").toDF("a", "a")
    comparison = Comparison(df.toDF("a", "A", "a"), expected_df)
    assert (comparison.shared, comparison.extra) == (["a", "a"], ["a"])
    assert comparison.report().first().rows_equal
    swapped_df = df.select("y", "x").toDF("a", "a")
    assert not Comparison(swapped_df, expected_df).report().first().rows_equal


def test_tables_without_shared_columns_are_not_equal(spark):
    report_df = Comparison(
        make_df(spark, [(1,)], "a long"), make_df(spark, [(1,)], "b long")
    ).report()
    assert not report_df.first().tables_equal


def test_diff_by_key_reports_all_difference_types(spark):
    source_df = make_df(
        spark, [(n, 1, "a") for n in range(1, 6)], "id long, n long, s string"
    )
    replica_rows = [
        (1, "1.0", "a"),
        (3, "1", "a"),
        (3, "01", "a"),
        (4, "1", "a"),
        (4, "1", None),
    ]
    replica_rows += [
        (5, "2", "a"),
        (5, "1", "b"),
        (6, "1", "a"),
        (6, "2", "b"),
        (None, "1", "a"),
    ]
    replica_df = make_df(spark, replica_rows, "id long, n string, s string")
    assert_same_rows(
        diff_by_key(replica_df, source_df, "id"),
        [
            (2, "missing", 0, 0, ""),
            (3, "repeated", 2, 2, ""),
            (4, "conflicting", 2, 1, "s"),
            (5, "changed", 2, 0, "n,s"),
            (6, "unexpected", 2, 0, ""),
        ],
    )


def test_report_plan_has_no_join_or_sort(spark):
    df = make_df(spark, [(1, "a")], "id long, s string")
    plan = get_physical_plan(Comparison(df, df).report())
    assert "Join" not in plan and "Sort" not in plan
