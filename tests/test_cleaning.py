import math

import pytest
from pyspark.sql.functions import lit

from rowsmith.operators.cleaning import (
    DROP_DUPLICATES,
    Step,
    audit_recipes,
    clean,
    clean_by_every_recipe,
    clean_by_recipe,
)
from rowsmith.operators.order_recipes import ORDER_RECIPES, clean_orders
from rowsmith.plans.cleaning import clean_table
from rowsmith.sources.tables import DIRTY_ORDERS, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tests.helpers import assert_same_rows, make_df, get_physical_plan, rows_of


def test_deduplicates_before_cleaning(spark):
    order = (1, " Ola", "guinea-bissau", "Lamp", "1,200.50", "2.0", None)
    reformatted_order = (1, "Ola", "GUINEA-BISSAU", "Lamp", "1200.5", "2", None)
    blank_name_order = (2, "\t", "uk", "Lamp", "5", "1", None)
    schema = RAW_ORDER_SCHEMA.toDDL()
    cleaned_df = clean_orders(
        make_df(spark, [order, order, reformatted_order, blank_name_order], schema),
        "standard",
    )
    assert (
        rows_of(cleaned_df)
        == [(1, "Ola", "Guinea-Bissau", "Lamp", 1200.5, 2, None)] * 2
    )


def test_steps_run_in_order_on_any_table(spark):
    df = make_df(
        spark, [(" a ", 1.0), ("a", 1.0), (" ", 2.5)], "`the.name` string, n double"
    )
    steps = [
        Step("strip", "the.name"),
        DROP_DUPLICATES,
        Step("fill_blank", "the.name", 0),
        Step("parse_int", "n"),
    ]
    assert_same_rows(clean(df, steps), [("a", 1), ("0", None)])


def test_drop_below_drops_nan(spark):
    df = make_df(spark, [(math.nan,), (None,), (49.99,), (50.0,)], "price double")
    assert rows_of(clean(df, [Step("drop_below", "price", 50)])) == [(50.0,)]


def test_clean_table_applies_string_step_specs(spark, tmp_path):
    path = str(tmp_path / "in")
    make_df(
        spark, [(None, "1,050"), ("b", "9")], "name string, price string"
    ).write.parquet(path)
    steps = [
        "fill_blank:name:a:b",
        "parse_number:price",
        "drop_below:price:50",
        "drop_duplicates",
    ]
    assert rows_of(clean_table(spark, path, steps)) == [("a:b", 1050.0)]


@pytest.mark.parametrize(
    "spec",
    ["polish:name", "strip", "drop_duplicates:name", "fill_null:name", "strip:name:1"],
)
def test_rejects_invalid_step_specs(spec):
    with pytest.raises(ValueError):
        Step.parse(spec)


def test_rejects_unknown_recipe(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown recipe"):
        clean_orders(DIRTY_ORDERS.read(spark, odd_dir), "Standard")


@pytest.mark.parametrize(
    "recipes",
    [
        {"a": ["strip:x", "drop_blank:x"], "b": ["drop_blank:x", "strip:x"]},
        {"a": ["parse_int:x"], "b": ["strip:x"]},
    ],
)
def test_rejects_recipes_that_cannot_run_in_single_pass(spark, recipes):
    df = make_df(spark, [], "recipe string, x string")
    with pytest.raises(ValueError, match="run together"):
        clean_by_recipe(
            df, {name: [*map(Step.parse, recipes[name])] for name in recipes}
        )


def test_combined_recipes_match_individual_runs(spark, odd_dir):
    orders_df = DIRTY_ORDERS.read(spark, odd_dir).select(*ORDER_COLUMNS)
    expected = [
        row
        for name in ORDER_RECIPES
        for row in rows_of(
            clean_orders(orders_df, name).withColumn("recipe", lit(name))
        )
    ]
    assert_same_rows(
        clean_by_every_recipe(orders_df.distinct(), ORDER_RECIPES), expected
    )


def test_audit_attributes_dropped_row_to_first_failing_filter(spark):
    rows = [
        ("", None, None),
        ("", None, None),
        ("a", None, 1),
        ("a", 1, None),
        ("b", 1, 0),
    ]
    recipe = [
        Step("drop_blank", "x"),
        Step("drop_null", "y"),
        Step("fill_null", "z", 0),
    ]
    [audit] = audit_recipes(
        make_df(spark, rows, "x string, y long, z long"), {"only": recipe}
    ).collect()
    assert (audit.input_rows, audit.dropped_repeats, audit.output_rows) == (5, 1, 2)
    assert (audit.dropped_x, audit.dropped_y, audit.filled_z, audit.null_z) == (
        1,
        1,
        1,
        0,
    )


def test_audit_counts_fill_step_shared_by_all_recipes(spark):
    df = make_df(spark, [(None,), (0,)], "z long")
    assert (
        audit_recipes(df, {"only": [Step("fill_null", "z", 0)]}).first().filled_z == 1
    )


@pytest.mark.parametrize("recipe", ORDER_RECIPES)
def test_recipe_plan_has_single_shuffle(spark, odd_dir, recipe):
    plan = get_physical_plan(clean_orders(DIRTY_ORDERS.read(spark, odd_dir), recipe))
    assert plan.count("Exchange") == 1
