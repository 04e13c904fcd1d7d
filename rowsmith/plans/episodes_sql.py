"""DuckDB reference queries for the episode jobs."""

from rowsmith.plans.common_sql import clip, strip

_STRIP_LANGUAGE_TAG = f"regexp_replace({strip('piece')}, '^([sS][qQ][lL]|[cC][sS][vV]|[jJ][sS][oO][nN])', '')"

EXTRACT_FENCED_PAYLOAD = f"""
WITH found AS (
    SELECT DISTINCT event_id, nullif({strip("reply")}, '') AS whole,
           list_filter(
               list_transform(string_split(reply, '```'), lambda piece: {strip(_STRIP_LANGUAGE_TAG)}),
               lambda piece, i: i % 2 = 0 AND piece <> ''
           )[1] AS block
    FROM attempts
)
SELECT event_id, coalesce(block, whole) AS payload,
       CASE WHEN block IS NOT NULL THEN 'fence' WHEN whole IS NOT NULL THEN 'text' ELSE 'none' END
           AS origin
FROM found
"""

_SCORE = clip(
    "CASE WHEN a.action_type = x.action_type AND NOT isnan(raw_score) THEN raw_score END"
)

ATTEMPT_VALIDATE = f"""
SELECT DISTINCT event_id, episode_id, x.action_type AS required_action,
       CASE WHEN coalesce(a.action_type, '') NOT IN ('clean_csv', 'submit_query') THEN 'bad_request'
            WHEN x.action_type IS NULL THEN 'unknown_episode'
            WHEN a.action_type <> x.action_type THEN 'wrong_action'
            ELSE 'ok' END AS status,
       CASE WHEN status IN ('ok', 'wrong_action') THEN {_SCORE} END AS score,
       CASE status WHEN 'bad_request' THEN 'The action must be clean_csv or submit_query'
                   WHEN 'unknown_episode' THEN 'The episode or its exercise does not exist'
                   WHEN 'wrong_action' THEN 'This exercise takes ' || x.action_type END AS error
FROM attempts a LEFT JOIN episodes USING (episode_id) LEFT JOIN exercises x USING (exercise_id)
"""

ATTEMPT_CUTOFF = f"""
WITH numbered AS (
    SELECT event_id, episode_id, exercise_id, task_id, agent, started_at, ts, max_attempts,
           row_number() OVER (PARTITION BY episode_id ORDER BY ts, event_id) AS attempts_used,
           {_SCORE} AS score, score = 0.99 OR attempts_used >= max_attempts AS done
    FROM (SELECT DISTINCT * FROM attempts) a
    JOIN episodes USING (episode_id)
    JOIN exercises x USING (exercise_id)
    WHERE a.action_type IN ('clean_csv', 'submit_query')
)
FROM numbered
QUALIFY attempts_used
    <= coalesce(min(attempts_used) FILTER (done) OVER (PARTITION BY episode_id), attempts_used)
"""

ATTEMPT_PROGRESS = f"""
SELECT event_id, episode_id, attempts_used, score,
       max(score) OVER (PARTITION BY episode_id ORDER BY attempts_used) AS best_so_far,
       greatest(max_attempts - attempts_used, 0) AS attempts_remaining, done
FROM ({ATTEMPT_CUTOFF})
"""

EPISODE_SUMMARY = f"""
SELECT episode_id, task_id, count(event_id) AS attempts_used,
       coalesce(last(score ORDER BY p.attempts_used), 0) AS last_score,
       coalesce(max(score), 0.01) AS best_score,
       coalesce(string_agg(printf('%.3f', score), ',' ORDER BY p.attempts_used), '') AS scores,
       coalesce(bool_or(done), false) AS done, best_score = 0.99 AS solved,
       best_score > 0.01 AS success
FROM episodes JOIN exercises USING (exercise_id) LEFT JOIN ({ATTEMPT_PROGRESS}) p USING (episode_id)
GROUP BY episode_id, task_id
"""

AGENT_LEADERBOARD = f"""
WITH agents AS (
    SELECT task_id, agent, count(*) AS episode_count, count(*) FILTER (solved) AS solved_count,
           solved_count / episode_count AS solve_rate, avg(best_score) AS mean_best_score,
           avg(attempts_used) FILTER (solved) AS mean_attempts_to_solve
    FROM ({EPISODE_SUMMARY}) JOIN episodes USING (episode_id)
    WHERE attempts_used > 0 AND agent IS NOT NULL
    GROUP BY task_id, agent
)
SELECT *, rank() OVER (PARTITION BY task_id ORDER BY solve_rate DESC) AS place FROM agents
"""

SOLVE_RATE_BY_ATTEMPT = f"""
WITH so_far AS (
    SELECT exercise_id, attempt, episode_id, max(score) AS best,
           max(attempts_used) = attempt AS is_here
    FROM (
        SELECT *, unnest(range(attempts_used, max_attempts + 1)) AS attempt FROM ({ATTEMPT_CUTOFF})
    )
    GROUP BY exercise_id, attempt, episode_id
)
SELECT exercise_id, attempt, count(*) AS episode_count, count(*) FILTER (is_here) AS reached,
       count(*) FILTER (is_here AND best = 0.99) AS solved_here,
       count(*) FILTER (best = 0.99) / count(*) AS solve_rate, avg(best) AS mean_best_score
FROM so_far
GROUP BY ALL
"""

REPEATED_PAYLOADS = f"""
SELECT event_id, episode_id, attempts_used, first_value(event_id) OVER same AS first_event_id,
       row_number() OVER same AS times_sent
FROM ({ATTEMPT_CUTOFF}) JOIN ({EXTRACT_FENCED_PAYLOAD}) USING (event_id)
WHERE payload IS NOT NULL
WINDOW same AS (PARTITION BY episode_id, payload ORDER BY attempts_used)
QUALIFY times_sent > 1
"""
