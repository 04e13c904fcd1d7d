"""Reference DuckDB queries that compute the agent streams' final results from the full tables."""

from rowsmith.plans.episodes_sql import EPISODE_SUMMARY
from rowsmith.plans.grading_sql import GRADE_CSV_SUBMISSIONS

STREAM_EPISODE_STATE = f"FROM ({EPISODE_SUMMARY}) WHERE attempts_used > 0"

STREAM_GRADE_SUBMISSIONS = f"""
SELECT file_id, count(*) AS submissions, count(*) FILTER (score = 0.99) AS solved_count,
       max(score) AS best_score, avg(score) AS mean_score,
       first(submission_id ORDER BY score DESC, submitted_at, submission_id) AS best_submission_id
FROM ({GRADE_CSV_SUBMISSIONS}) JOIN csv_submissions USING (submission_id, file_id)
GROUP BY file_id
"""
