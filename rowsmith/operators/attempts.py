"""Replay scored attempts, ending each series at its first maximum score or its attempt limit.

A stuck client may send millions of attempts for one episode. Attempts beyond the largest limit
never count, so each series is truncated to that length before it is shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from rowsmith.functions.scores import MAX_SCORE, MIN_SCORE, clip_score, format_score
from rowsmith.operators.skew import top_n_per_key, lookup_join

# Valid action types. Any other value is a bad request and does not count as an attempt.
ACTION_TYPES = ("clean_csv", "submit_query")

EVENT_COLUMNS = ("event_id", "episode_id", "ts", "action_type", "raw_score")
STATE_COLUMNS = (
    "attempts_used",
    "last_score",
    "best_score",
    "scores",
    "done",
    "solved",
    "success",
)


def get_episode_rules(episodes: DataFrame, exercises: DataFrame) -> DataFrame:
    """Add ``task_id``, ``required_action`` and ``max_attempts``, dropping unmatched episodes."""
    rules = exercises.select(
        "exercise_id",
        "task_id",
        col("action_type").alias("required_action"),
        "max_attempts",
    )
    return lookup_join(episodes, rules, "exercise_id")


def get_max_attempts(exercises: DataFrame) -> int:
    """Return the largest attempt limit across all exercises, with a minimum of 1."""
    return max(exercises.agg(F.max("max_attempts")).first()[0] or 1, 1)


def validate_events(event_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each event a ``status``, along with a ``score``, an ``error`` or both."""
    events = event_log.select("event_id", "episode_id", "action_type", "raw_score")
    required_actions = rules.select("episode_id", "required_action")
    action = col("action_type")
    status = col("status")
    validated_df = lookup_join(
        events.distinct(), required_actions, "episode_id", "left", events
    ).withColumn(
        "status",
        when(action.isNull() | ~action.isin(*ACTION_TYPES), "bad_request")
        .when(col("required_action").isNull(), "unknown_episode")
        .when(action != col("required_action"), "wrong_action")
        .otherwise("ok"),
    )
    error = (
        when(status == "bad_request", f"The action must be {' or '.join(ACTION_TYPES)}")
        .when(status == "unknown_episode", "The episode or its exercise does not exist")
        .when(
            status == "wrong_action",
            concat(lit("This exercise takes "), "required_action"),
        )
    )
    return validated_df.select(
        "event_id",
        "episode_id",
        "required_action",
        status,
        when(status.isin("ok", "wrong_action"), _event_score()).alias("score"),
        error.alias("error"),
    )


def replay_events(events: DataFrame, rules: DataFrame, attempt_limit: int) -> DataFrame:
    """Return deduplicated, counted attempts with episode rules and :func:`track_progress` columns.

    ``events`` must contain ``EVENT_COLUMNS``; other columns are passed through. Events are ordered
    by event time, so out-of-order arrival and duplicate delivery do not affect the result.
    """
    deduplicated_df = events.filter(col("action_type").isin(*ACTION_TYPES)).distinct()
    ranked_df = top_n_per_key(
        deduplicated_df,
        ["episode_id"],
        ["ts", "event_id"],
        attempt_limit,
        "attempts_used",
    )
    scored_df = ranked_df.join(rules, "episode_id").withColumn("score", _event_score())
    return track_progress(scored_df, ["episode_id"])


def track_progress(attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``best_so_far``, ``attempts_remaining`` and ``done``; drop rows after a series ends.

    ``attempts`` must contain ``score``, ``attempts_used`` (attempt number) and ``max_attempts``.
    """
    window = Window.partitionBy(*keys).orderBy("attempts_used")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    remaining = col("max_attempts") - col("attempts_used")
    done = (col("score") == MAX_SCORE) | (remaining <= 0)
    progress_df = attempts.withColumns(
        {
            "best_so_far": F.max("score").over(window),
            "attempts_remaining": greatest(remaining, lit(0)),
            "done": done,
            "_earlier_ends": count_if(done).over(preceding_window),
        }
    )
    return progress_df.filter(col("_earlier_ends") == 0).drop("_earlier_ends")


def final_state_aggregates() -> list[Column]:
    """Return aggregates that compute ``STATE_COLUMNS`` from the counted attempts of a series.

    A series with no attempts (a single null row after an outer join) gets the initial state.
    """
    attempt = when(col("score").isNotNull(), struct("attempts_used", "score"))
    score_history = sort_array(collect_list(attempt))["score"]
    best_score = coalesce(F.max("score"), lit(MIN_SCORE))
    return [
        count("score").alias("attempts_used"),
        coalesce(max_by("score", "attempts_used"), lit(0.0)).alias("last_score"),
        best_score.alias("best_score"),
        array_join(transform(score_history, format_score), ",").alias("scores"),
        (count_if("done") > 0).alias("done"),
        (best_score == MAX_SCORE).alias("solved"),
        (best_score > MIN_SCORE).alias("success"),
    ]


def _event_score() -> Column:
    """Return the clipped score, treating a mismatched action type as a failed attempt."""
    return clip_score(
        when(col("action_type") == col("required_action"), col("raw_score"))
    )
