"""Profile the data quality of the raw orders and score the cleaning recipes against each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowsmith.operators import casing, quality
from rowsmith.operators.cleaning import (
    DROP_DUPLICATES,
    RECIPE_COLUMN,
    clean,
    clean_by_every_recipe,
)
from rowsmith.operators.order_recipes import ORDER_RECIPES, get_recipe_steps
from rowsmith.operators.profiles import Rubric, profile_table, profile_text_columns
from rowsmith.sources.tables import DIRTY_ORDERS, ORDER_COLUMNS

RAW = "raw"


def quality_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, numeric and integer values in each text column of each feed.

    This shows which cleaning steps a feed needs. NaN and values with commas or currency symbols
    are not numeric. ``all_numeric`` indicates whether every non-null value is numeric.
    """
    text_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    return profile_text_columns(
        DIRTY_ORDERS.read(spark, data_dir), text_columns, ["feed"]
    )


def quality_case_conformance(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Infer each feed's casing convention and score its conformance to every convention.

    Upper or lower case is inferred if every value matches it, and title case otherwise. A
    convention scores 0.25 points if at least 95% of values conform, and 0.12 if at least 70% do.
    """
    return casing.measure_case_conformance(
        DIRTY_ORDERS.read(spark, data_dir), column, ["feed"]
    )


def quality_score_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw orders and each recipe's output against every recipe's output.

    This shows the score for an answer that skips cleaning or applies the wrong recipe. Rows are
    deduplicated once for all recipes, and cleaned rows are never shuffled or stored.
    """
    orders = DIRTY_ORDERS.read(spark, data_dir).select(*ORDER_COLUMNS)
    cleaned_df = clean_by_every_recipe(orders.distinct(), ORDER_RECIPES)
    profiles = (
        profile_table(cleaned_df, [RECIPE_COLUMN])
        .withColumnRenamed(RECIPE_COLUMN, "name")
        .unionByName(profile_table(orders).withColumn("name", lit(RAW)))
    )
    pairs = [
        (name, trusted) for name in (RAW, *ORDER_RECIPES) for trusted in ORDER_RECIPES
    ]
    return quality.score_pairs(profiles, pairs).drop("convention", "case_share")


def quality_score(
    spark: SparkSession, data_dir: str, recipe: str = "standard"
) -> DataFrame:
    """Score each raw feed against its cleaned version to measure its quality as delivered."""
    raw_df = DIRTY_ORDERS.read(spark, data_dir).select("feed", *ORDER_COLUMNS)
    cleaned_df = clean(raw_df, [DROP_DUPLICATES, *get_recipe_steps(recipe)])
    candidate_profiles = profile_table(raw_df, ["feed"]).toDF(
        "feed", "candidate_profile"
    )
    trusted_profiles = profile_table(cleaned_df, ["feed"]).toDF(
        "feed", "trusted_profile"
    )
    profile_pairs = candidate_profiles.join(trusted_profiles, "feed", "left")
    return quality.score_profiles(profile_pairs.select("*", *quality.metric_columns()))


def score_stored_table(
    spark: SparkSession,
    candidate_path: str,
    trusted_path: str,
    number: str = "price",
    integer: str = "quantity",
    cased: str = "country",
) -> DataFrame:
    """Score any Parquet table against a trusted one on row count, nulls, types and casing."""
    candidate_df = spark.read.parquet(candidate_path)
    trusted_df = spark.read.parquet(trusted_path)
    return quality.score_table(candidate_df, trusted_df, Rubric(number, integer, cased))
