"""Modeling jobs: skill rating, outcome prediction, category imputation and record linkage."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    min_by,
    nullif,
    regexp_extract_all,
    rint,
    try_divide,
    when,
)

from rowsmith.functions.scores import MAX_SCORE
from rowsmith.functions.text import lower, strip
from rowsmith.operators import logistic
from rowsmith.operators.linkage import link_records
from rowsmith.operators.naive_bayes import predict_leave_one_out
from rowsmith.plans.episodes import attempt_cutoff
from rowsmith.sources.storage import materialize, publish, store
from rowsmith.sources.tables import SHOP_CUSTOMERS, SHOP_PRODUCTS

logger = logging.getLogger(__name__)


def fit_skill_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate agents and exercises on a common scale, so agent skill is adjusted for difficulty.

    An agent of strength ``a`` solves an exercise of strength ``d`` with probability
    ``a / (a + d)``. A standard normal prior on the log strengths keeps them finite under perfect
    separation.
    """
    features = ["agent", "exercise"]
    episodes = materialize(
        _load_episode_outcomes(spark, data_dir)
        .filter(isnotnull("agent"))
        .select(*features, "solved"),
        "outcomes",
    )
    weights = logistic.fit_weights(episodes, features, "solved").toDF(
        "kind", "name", "weight"
    )
    log_strength = when(col("kind") == "agent", col("weight")).otherwise(-col("weight"))
    strength = exp(log_strength)
    return (
        episodes.unpivot("solved", features, "kind", "name")
        .groupBy("kind", "name")
        .agg(
            count("*").alias("episode_count"), count_if("solved").alias("solved_count")
        )
        .join(
            weights.select("kind", "name", strength.alias("strength")), ["kind", "name"]
        )
    )


def predict_episode_solved(
    spark: SparkSession,
    data_dir: str,
    split_day: str = "2024-10-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Predict whether an episode will be solved after a failed first attempt.

    Trains on the agent, exercise and first score of episodes started before ``split_day`` (UTC).
    Publishes ``predictions`` for the remaining episodes, and an ``accuracy`` table comparing their
    mean squared error with a baseline that always predicts the training solve rate.
    """
    first_score = col("first_score")
    episodes = materialize(
        _load_episode_outcomes(spark, data_dir).filter(first_score < MAX_SCORE),
        "outcomes",
    )
    # Bucket the first score into five bins. The constant feature acts as the intercept.
    episodes = episodes.withColumns(
        {"score_band": floor(first_score * 5), "overall": lit(1)}
    )
    features = ["overall", "agent", "exercise", "score_band"]
    is_train = col("started_at") < lit(
        datetime.fromisoformat(split_day).replace(tzinfo=UTC)
    )
    train_df = episodes.filter(is_train)
    test_df = episodes.filter(~is_train)
    predictions = logistic.predict(
        test_df, features, logistic.fit_weights(train_df, features, "solved")
    )

    label = col("solved").cast("double")
    base_rate = coalesce(train_df.agg(avg(label)).scalar(), lit(0.5))
    return _publish_predictions(
        predictions.select("episode_id", "first_score", "solved", "probability"),
        output_dir,
        episodes=count("*"),
        squared_error=avg((col("probability") - label) ** 2),
        baseline_squared_error=avg((base_rate - label) ** 2),
    )


def impute_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing product categories using naive Bayes on name tokens and price bands.

    Predictions are leave-one-out, so a product's own category never leaks into its prediction.
    Publishes the ``predictions`` and their ``accuracy`` on the labelled products.
    """
    name_tokens = regexp_extract_all(
        lower(col("product_name")), lit(r"[\p{L}\p{N}]+"), 0
    )
    price_band = concat(lit("price band "), rint(log2("base_price")).cast("string"))
    tokens = array_compact(array_append(name_tokens, price_band))
    products = SHOP_PRODUCTS.read(spark, data_dir).withColumn("tokens", tokens)
    predictions = predict_leave_one_out(
        products, "product_id", "category", "tokens"
    ).select(
        "product_id",
        "category",
        col("prediction").alias("predicted_category"),
        coalesce("category", "prediction").alias("filled_category"),
    )
    correct_count = count_if(col("category") == col("predicted_category"))
    return _publish_predictions(
        predictions,
        output_dir,
        labelled_products=count("category"),
        accuracy=try_divide(correct_count, count("category")),
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer accounts by transitive matches on email or on name and country.

    Matching ignores case and surrounding whitespace. Null and empty values never match.
    """
    email, name, country = (
        nullif(lower(strip(col(column))), lit(""))
        for column in ("email", "customer_name", "country")
    )
    # The length prefix keeps the composite key unambiguous, whatever characters its parts contain.
    name_country_key = concat(length(name).cast("string"), lit(":"), name, country)
    customers = SHOP_CUSTOMERS.read(spark, data_dir)
    return link_records(customers, "customer_id", [email, name_country_key])


def _load_episode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempted episode with its first score and whether it was solved."""
    return (
        attempt_cutoff(spark, data_dir)
        .withColumn("exercise", col("exercise_id").cast("string"))
        .groupBy("episode_id", "agent", "exercise", "started_at")
        .agg(
            min_by("score", "attempts_used").alias("first_score"),
            (F.max("score") == MAX_SCORE).alias("solved"),
        )
    )


def _publish_predictions(
    predictions: DataFrame, output_dir: str | None, **metrics: Column
) -> DataFrame:
    """Publish predictions with their evaluation metrics, and log the metrics."""
    with publish(predictions.sparkSession, output_dir) as folder:
        stored_df = store(predictions, f"{folder}/predictions")
        metrics_df = stored_df.agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        logger.info(
            "Accuracy: %s", store(metrics_df, f"{folder}/accuracy").first().asDict()
        )
        return stored_df
