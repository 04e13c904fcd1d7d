"""Analyse the request log of agents' live episodes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    sequence,
    sha2,
    unhex,
    when,
)

from rowsmith.functions import replies
from rowsmith.functions.scores import MAX_SCORE
from rowsmith.operators import attempts
from rowsmith.session import run_in_parallel
from rowsmith.sources.storage import publish, store
from rowsmith.sources.tables import ATTEMPTS, EPISODES, EXERCISES


def extract_fenced_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL or CSV from each reply; ``origin`` is ``fence``, ``text`` or ``none``.

    The payload is the first fenced block that is non-empty after removing its language tag,
    falling back to the whole reply. Redelivered events are deduplicated.
    """
    reply, block = col("reply"), col("block")
    origin = (
        when(block.isNotNull(), "fence")
        .when(isnotnull("payload"), "text")
        .otherwise("none")
    )
    return (
        ATTEMPTS.read(spark, data_dir)
        .withColumn("block", replies.extract_first_fenced_block(reply))
        .withColumn("payload", coalesce(block, replies.strip_reply(reply)))
        .select("event_id", "payload", origin.alias("origin"))
        .distinct()
    )


def attempt_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged attempt against its episode's exercise and score or reject it.

    ``status`` is ``bad_request`` for an unknown action and ``unknown_episode`` if the episode or
    its exercise is missing; neither has a score. An action that does not match the exercise is a
    ``wrong_action`` with the minimum score. The rest are ``ok``, with their score clipped to the
    valid range.
    """
    return attempts.validate_events(
        ATTEMPTS.read(spark, data_dir), _load_episode_rules(spark, data_dir)
    )


def attempt_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts counted up to each episode's end, with agent, timestamps and exercise."""
    return _replay_attempts(spark, data_dir).select(
        "event_id",
        "episode_id",
        "exercise_id",
        "task_id",
        "agent",
        "started_at",
        "ts",
        "max_attempts",
        "attempts_used",
        "score",
        "done",
    )


def attempt_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, running best score and remaining attempts for each counted attempt.

    Attempts are ordered by event time. An episode is ``done`` once it reaches the maximum score or
    the attempt limit, and later attempts are dropped.
    """
    return _replay_attempts(spark, data_dir).select(
        "event_id",
        "episode_id",
        "attempts_used",
        "score",
        "best_so_far",
        "attempts_remaining",
        "done",
    )


def episode_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log to compute each episode's final state, including episodes without attempts.

    Publishes the states to ``episodes``, and events rejected for an invalid action or an unknown
    episode to ``set_aside``.
    """
    rules = _load_episode_rules(spark, data_dir)
    counted_attempts = _replay_attempts(spark, data_dir).select(
        "episode_id", "attempts_used", "score", "done"
    )
    states = (
        rules.join(counted_attempts, "episode_id", "left")
        .groupBy("episode_id", "task_id")
        .agg(*attempts.final_state_aggregates())
    )
    rejected_events = attempts.validate_events(
        ATTEMPTS.read(spark, data_dir), rules
    ).filter(col("status").isin("bad_request", "unknown_episode"))
    with publish(spark, output_dir) as publish_dir:
        stored_states, _ = run_in_parallel(
            spark,
            [
                partial(store, states, f"{publish_dir}/episodes"),
                partial(
                    store, rejected_events.drop("score"), f"{publish_dir}/set_aside"
                ),
            ],
        )
        return stored_states


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the agents on each task by solve rate over their attempted episodes.

    Unfinished episodes count as unsolved, and tied agents share a ``place``. The rate is not
    adjusted for exercise difficulty; ``fit_skill_and_difficulty`` accounts for that.
    """
    episodes = (
        _replay_attempts(spark, data_dir)
        .filter(isnotnull("agent"))
        .groupBy("episode_id", "task_id", "agent")
        .agg(*attempts.final_state_aggregates())
    )
    rank = F.rank().over(Window.partitionBy("task_id").orderBy(desc("solve_rate")))
    return (
        episodes.groupBy("task_id", "agent")
        .agg(
            count("*").alias("episode_count"),
            count_if("solved").alias("solved_count"),
            (count_if("solved") / count("*")).alias("solve_rate"),
            avg("best_score").alias("mean_best_score"),
            avg(when(col("solved"), col("attempts_used"))).alias(
                "mean_attempts_to_solve"
            ),
        )
        .withColumn("place", rank.cast("long"))
    )


def solve_rate_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative solve rate and mean best score per exercise and attempt number.

    Each attempt contributes only its increase in the episode's best score. Running sums of these
    gains carry finished episodes forward without generating a row for each unused attempt.
    """
    attempt = col("attempts_used")
    episode_window = Window.partitionBy("episode_id").orderBy(attempt)
    previous_best = lag("best_so_far", 1, 0.0).over(episode_window)
    attempt_stats = (
        _replay_attempts(spark, data_dir)
        .withColumn("gain", col("best_so_far") - previous_best)
        .filter(attempt <= col("max_attempts"))
        .groupBy("exercise_id", "max_attempts", attempt)
        .agg(
            count("*").alias("reached"),
            count_if(col("score") == MAX_SCORE).alias("solved_here"),
            F.sum("gain").alias("gain"),
        )
    )
    # Zero-fill the attempt numbers after the last observed one, up to the attempt limit.
    next_attempt = lead(attempt).over(
        Window.partitionBy("exercise_id").orderBy(attempt)
    )
    is_observed = (col("attempt") == attempt).cast("int")
    filled_stats = (
        attempt_stats.withColumn("through", coalesce(next_attempt - 1, "max_attempts"))
        .withColumn("attempt", explode(sequence(attempt, "through")))
        .withColumns(
            {
                name: col(name) * is_observed
                for name in ("reached", "solved_here", "gain")
            }
        )
    )
    cumulative_window = Window.partitionBy("exercise_id").orderBy("attempt")
    episode_count = first("reached").over(cumulative_window)
    return filled_stats.select(
        "exercise_id",
        "attempt",
        episode_count.alias("episode_count"),
        "reached",
        "solved_here",
        (F.sum("solved_here").over(cumulative_window) / episode_count).alias(
            "solve_rate"
        ),
        (F.sum("gain").over(cumulative_window) / episode_count).alias(
            "mean_best_score"
        ),
    )


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts that duplicate an earlier payload in the same episode.

    Payloads are compared by their SHA-256 digests to avoid shuffling the reply text.
    """
    digest = unhex(sha2(replies.payload(col("reply")), 256)).alias("digest")
    payload_window = Window.partitionBy("episode_id", "digest").orderBy("attempts_used")
    return (
        _replay_attempts(spark, data_dir, digest)
        .filter(isnotnull("digest"))
        .select(
            "event_id",
            "episode_id",
            "attempts_used",
            first("event_id").over(payload_window).alias("first_event_id"),
            count("*").over(payload_window).alias("times_sent"),
        )
        .filter(col("times_sent") > 1)
    )


def _load_episode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.get_episode_rules(
        EPISODES.read(spark, data_dir), EXERCISES.read(spark, data_dir)
    )


def _replay_attempts(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    events = ATTEMPTS.read(spark, data_dir).select(
        *attempts.EVENT_COLUMNS, *extra_columns
    )
    max_attempts = attempts.get_max_attempts(EXERCISES.read(spark, data_dir))
    return attempts.replay_events(
        events, _load_episode_rules(spark, data_dir), max_attempts
    )
