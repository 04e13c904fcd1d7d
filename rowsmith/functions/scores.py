"""Shared score range and scoring helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, nanvl, when

# Scores are strictly between 0 and 1. MAX_SCORE means solved.
MIN_SCORE = 0.01
MAX_SCORE = 0.99


def clip_score(raw_score: Column) -> Column:
    """Clip a value to the score range. Null and NaN are failures, which ``least`` would miss."""
    filled_score = coalesce(nanvl(raw_score, lit(0.0)), lit(0.0))
    return greatest(lit(MIN_SCORE), least(lit(MAX_SCORE), filled_score))


def overlap_score(overlap: Column) -> Column:
    """Return partial credit based on the fraction of expected rows present in the result."""
    return when(overlap >= 0.5, 0.4).when(overlap > 0, 0.2).otherwise(MIN_SCORE)


def format_score(score: Column) -> Column:
    """Format a score with three decimal places, such as ``0.500``."""
    return score.cast("decimal(4,3)").cast("string")
