"""Grade CSV answers to cleaning requests against the trusted cleaned version of each file.

Answers are never joined to trusted rows on file ID alone, which would duplicate a popular file once
per answer. Scores use one profile per side, and value checks include row content in the join key.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from rowsmith.functions.scores import MAX_SCORE
from rowsmith.operators import quality
from rowsmith.operators.comparison import cell_key
from rowsmith.operators.order_recipes import clean_order_lines, parse_order_files
from rowsmith.operators.profiles import profile_documents, profile_table
from rowsmith.operators.skew import lookup_join, filter_by_keys
from rowsmith.session import run_in_parallel
from rowsmith.sources.csv_documents import DOCUMENT_ERRORS, extract_named_columns
from rowsmith.sources.storage import materialize
from rowsmith.sources.tables import ORDER_COLUMNS

# A top-scoring answer is suspect if it contains less than this fraction of the trusted rows.
SUSPECT_OVERLAP = 0.5

_IDS = ("submission_id", "file_id")


def trusted_rows(files: DataFrame) -> DataFrame:
    """Return the rows of each uploaded file after cleaning it with its own recipe."""
    return clean_order_lines(parse_order_files(files)).drop("recipe")


def build_trusted_profiles(files: DataFrame) -> DataFrame:
    """Build a ``trusted_profile`` for each file that is non-empty after cleaning."""
    return _profiles(trusted_rows(files))


def grade(
    submissions: DataFrame, files: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each submission's two IDs, ``keep_cols``, ``problem``, points and score.

    ``problem`` explains why a submission could not be compared, in which case its points are null.
    """
    referenced_files = filter_by_keys(files, submissions.select("file_id"))
    return grade_against_profiles(
        submissions, build_trusted_profiles(referenced_files), keep_cols
    )


def grade_against_profiles(
    submissions: DataFrame, profiles: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Grade as in :func:`grade`, using profiles from :func:`build_trusted_profiles`."""
    keys = [*_IDS, *keep_cols]
    answers = extract_named_columns(submissions, "answer", keys, ORDER_COLUMNS)
    return _score(answers, profiles, keys, submissions)


def audit_values(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Compare answer values with the trusted rows, a check that scoring does not perform.

    Only scored answers with exactly the order columns are audited. Column order is ignored.
    """
    referenced_files = filter_by_keys(files, submissions.select("file_id"))
    inputs = extract_named_columns(
        submissions, "answer", _IDS, ORDER_COLUMNS
    ), trusted_rows(referenced_files)
    answers, trusted = run_in_parallel(
        submissions.sparkSession, [partial(materialize, df, "rows") for df in inputs]
    )
    scores = _score(answers, _profiles(trusted), _IDS, submissions)

    has_expected_columns = col("layout.width") == len(ORDER_COLUMNS)
    for name in ORDER_COLUMNS:
        has_expected_columns &= col("layout.position")[name].isNotNull()
    submitted = answers.filter(has_expected_columns).select(
        *_IDS, _row_key(answers.schema, trusted.schema)
    )
    expected = trusted.groupBy("file_id", _row_key(trusted.schema, answers.schema)).agg(
        F.min("line_no").alias("line_no"), count("*").alias("copies")
    )
    file_row_counts = expected.groupBy("file_id").agg(
        F.sum("copies").alias("trusted_rows"),
        count("line_no").alias("trusted_distinct"),
    )
    audited = scores.filter(isnull("problem")).join(
        _count_row_matches(submitted, expected), list(_IDS)
    )
    overlap = col("shared_distinct") / col("trusted_distinct")
    return lookup_join(
        audited, file_row_counts, "file_id", keys_like=submissions
    ).select(
        "submission_id",
        "score",
        (col("sent_rows") - col("paired")).alias("surplus_rows"),
        (col("trusted_rows") - col("paired")).alias("missing_rows"),
        overlap.alias("overlap"),
        ((col("score") == MAX_SCORE) & (overlap < SUSPECT_OVERLAP)).alias("suspect"),
    )


def _count_row_matches(submitted: DataFrame, expected: DataFrame) -> DataFrame:
    """Count each answer's total rows, one-to-one matches with trusted rows, and distinct matches.

    After the join, rows are identified by line number, so their values are shuffled only once.
    """
    return (
        lookup_join(submitted, expected, ["file_id", "row"], "left")
        .groupBy(*_IDS, "line_no", "copies")
        .count()
        .groupBy(*_IDS)
        .agg(
            F.sum("count").alias("sent_rows"),
            F.sum(least("count", zeroifnull("copies"))).alias("paired"),
            count("line_no").alias("shared_distinct"),
        )
    )


def _profiles(trusted: DataFrame) -> DataFrame:
    return profile_table(trusted.drop("line_no"), ["file_id"]).toDF(
        "file_id", "trusted_profile"
    )


def _score(
    answers: DataFrame, profiles: DataFrame, keys: Sequence[str], submissions: DataFrame
) -> DataFrame:
    candidates = profile_documents(answers, keys, ORDER_COLUMNS)
    candidates = candidates.withColumnRenamed("profile", "candidate_profile")
    pairs = lookup_join(candidates, profiles, "file_id", "left", keys_like=submissions)
    error_message = coalesce(
        get(lit([f"The answer {error}" for error in DOCUMENT_ERRORS]), "fault"),
        when(
            isnull("trusted_profile"), "The file is unknown or has no rows once cleaned"
        ),
    )
    return quality.score_profiles(
        pairs.select(
            *keys,
            error_message.alias("problem"),
            "candidate_profile",
            "trusted_profile",
        )
    )


def _row_key(schema: StructType, other_schema: StructType) -> Column:
    """Build an order's join key: numbers match by value, text exactly, and empty text as null."""
    fields = []
    for name in ORDER_COLUMNS:
        types = schema[name].dataType, other_schema[name].dataType
        is_text = all(isinstance(data_type, StringType) for data_type in types)
        field = nullif(col(name), lit("")) if is_text else cell_key(col(name), *types)
        fields.append(field.alias(name))
    return struct(*fields).alias("row")
