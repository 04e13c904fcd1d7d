"""Streaming jobs that process agents' attempts and submissions."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, min_by, rint, struct

from rowsmith.functions.aggregates import sum_columns
from rowsmith.functions.scores import MAX_SCORE
from rowsmith.operators import attempts, csv_grading
from rowsmith.operators.skew import filter_by_keys
from rowsmith.sources.storage import materialize
from rowsmith.sources.tables import (
    ATTEMPTS,
    CSV_SUBMISSIONS,
    EPISODES,
    EXERCISES,
    ORDER_FILES,
)
from rowsmith.streaming.runner import StreamRun
from rowsmith.streaming.sinks import AppendTable, KeyedTable, persisted

_EPISODE_STATE_SCHEMA = """
    episode_id long, task_id string, attempts_used long, last_score double, best_score double,
    scores string, done boolean, solved boolean, success boolean,
    events array<struct<
        event_id: long, episode_id: long, ts: timestamp, action_type: string, raw_score: double
    >>
"""
_SCORES_SCHEMA = """
    submission_id long, file_id long, submitted_at timestamp, problem string, row_points double,
    null_points double, price_points double, quantity_points double, case_points double,
    score double
"""
_SCOREBOARD_SCHEMA = """
    file_id long, submissions long, solved_count long, total_thousandths long,
    best_score double, best_submitted_at timestamp, best_submission_id long
"""


def stream_episode_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each attempted episode's state into ``episodes``, allowing arbitrarily late events.

    The state stores only the few events that count as attempts. A late event can only move others
    later in the sequence, so discarded events can never count again. Replaying the stored events
    with the new ones therefore gives the same state as replaying the full log.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    exercises = EXERCISES.read(spark, data_dir)
    rules = attempts.get_episode_rules(EPISODES.read(spark, data_dir), exercises)
    max_attempts = attempts.get_max_attempts(exercises)
    episodes = KeyedTable(
        spark, run.path("episodes"), _EPISODE_STATE_SCHEMA, ["episode_id"]
    )

    def update_episode_state(events: DataFrame, batch_id: int) -> None:
        with persisted(events):
            stored_events = episodes.rows_for(events).select(inline("events"))
            batch_rules = filter_by_keys(rules, events.select("episode_id"))
            counted_events = collect_list(struct(*attempts.EVENT_COLUMNS)).alias(
                "events"
            )
            states = (
                attempts.replay_events(
                    events.unionByName(stored_events), batch_rules, max_attempts
                )
                .groupBy("episode_id", "task_id")
                .agg(*attempts.final_state_aggregates(), counted_events)
            )
            episodes.upsert(states, batch_id)

    run.for_each_batch(
        "episodes",
        run.read(ATTEMPTS).select(*attempts.EVENT_COLUMNS),
        update_episode_state,
    )
    run.process()
    return episodes.read().drop("events")


def stream_grade_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Grade incoming CSV submissions into ``scores`` and maintain a per-file ``scoreboard``.

    The best submission has the highest score, with ties broken by earliest time, then lowest ID.
    """
    run = StreamRun(spark, data_dir, output_dir, files_per_batch, interval)
    files = ORDER_FILES.read(spark, data_dir)
    scores = AppendTable(spark, run.path("scores"), _SCORES_SCHEMA)
    scoreboard = KeyedTable(
        spark, run.path("scoreboard"), _SCOREBOARD_SCHEMA, ["file_id"]
    )

    @cache
    def get_profiles() -> DataFrame:
        """Clean and profile each source file once per run, when the first batch arrives."""
        return materialize(
            csv_grading.build_trusted_profiles(files).orderBy("file_id"), "profiles"
        )

    def grade_batch(submissions: DataFrame, batch_id: int) -> None:
        with persisted(submissions):
            profiles = filter_by_keys(get_profiles(), submissions.select("file_id"))
            scored = csv_grading.grade_against_profiles(
                submissions, profiles, ["submitted_at"]
            )
            scores.append(scored, batch_id)
        new_scores = scores.last_batch()
        entries = _to_scoreboard_entries(new_scores).unionByName(
            scoreboard.rows_for(new_scores)
        )
        scoreboard.upsert(_merge_entries(entries), batch_id)

    run.for_each_batch("scores", run.read(CSV_SUBMISSIONS), grade_batch)
    run.process()
    mean_score = col("total_thousandths") / (1000 * col("submissions"))
    return scoreboard.read().select(
        "file_id",
        "submissions",
        "solved_count",
        "best_score",
        mean_score.alias("mean_score"),
        "best_submission_id",
    )


def _to_scoreboard_entries(scores: DataFrame) -> DataFrame:
    """Convert each score to a scoreboard entry. Integer thousandths keep sums order-independent."""
    score = col("score")
    return scores.select(
        "file_id",
        lit(1).alias("submissions"),
        (score == MAX_SCORE).cast("long").alias("solved_count"),
        rint(score * 1000).cast("long").alias("total_thousandths"),
        *[
            col(name).alias(f"best_{name}")
            for name in ("score", "submitted_at", "submission_id")
        ],
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    tie_breakers = ("best_submitted_at", "best_submission_id")
    best = min_by(
        struct("best_score", *tie_breakers), struct(-col("best_score"), *tie_breakers)
    )
    totals = sum_columns("submissions", "solved_count", "total_thousandths")
    return (
        entries.groupBy("file_id")
        .agg(*totals, best.alias("best"))
        .select("*", "best.*")
    )
