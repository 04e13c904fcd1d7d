"""A naive Bayes classifier built on counts and joins, with exact leave-one-out predictions.

The model is a table of example counts per label and token. Leaving an example out only decrements
the counts for its own label, so out-of-sample predictions need no folds or retraining.
Cost scales with tokens times labels, so it suits label sets about the size of a catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
)

from rowsmith.operators.skew import top_n_per_key, lookup_join
from rowsmith.sources.storage import materialize

# Sum evidence as integer millionths so that row order cannot change the result of a near tie.
_PRECISION = 1_000_000


def predict_leave_one_out(
    examples: DataFrame,
    id_column: str,
    label_column: str,
    tokens_column: str,
    smoothing: float = 0.5,
) -> DataFrame:
    """Add a ``prediction`` to each example, trained on all other labelled examples.

    Candidates are the labels that share a token with the example. If there are none, the most
    frequent label is used. The prediction is null only if no other example has a label.
    """
    true_label = col(label_column)
    candidate = col("candidate")
    labelled = examples.filter(true_label.isNotNull())
    label_counts = materialize(
        labelled.groupBy(true_label.alias("candidate")).agg(
            count("*").alias("examples")
        ),
        "labels",
    )
    distinct_tokens = array_distinct(tokens_column)
    occurrences = examples.select(
        id_column,
        label_column,
        size(distinct_tokens).alias("length"),
        explode(distinct_tokens).alias("token"),
    )
    model = materialize(
        occurrences.filter(true_label.isNotNull())
        .groupBy("token", true_label.alias("candidate"))
        .agg(count("*").alias("holders")),
        "tokens",
    )

    held_out_count = candidate.eqNullSafe(true_label).cast("int")
    token_count = col("holders") - held_out_count
    label_count = col("examples") - held_out_count
    evidence = (
        lookup_join(occurrences, model, "token")
        .filter(token_count > 0)
        .groupBy(id_column, label_column, "length", "candidate")
        .agg(
            F.sum((log1p(token_count / smoothing) * _PRECISION).cast("long")).alias(
                "evidence"
            )
        )
    )
    # With smoothing s, each token has probability (token_count + s) / (label_count + 2s).
    # The factor s is common to all labels and is omitted.
    log_score = (
        log(label_count)
        - col("length") * log(label_count + 2 * smoothing)
        + col("evidence") / _PRECISION
    )
    candidates = lookup_join(evidence, label_counts, "candidate", keys_like=model)
    top_candidates = top_n_per_key(
        candidates, [id_column], [log_score.desc(), candidate], 1
    )

    return (
        examples.join(top_candidates.select(id_column, candidate), id_column, "left")
        .withColumn("common", _top_two_labels(label_counts))
        .withColumn(
            "prediction",
            coalesce(
                candidate, _leave_one_out_majority_label(true_label, col("common"))
            ),
        )
        .drop("candidate", "common")
    )


def _top_two_labels(label_counts: DataFrame) -> Column:
    """Return the two most frequent labels; no other can rank first with one example left out."""
    top_labels = label_counts.orderBy(desc("examples"), "candidate").limit(2)
    return top_labels.agg(collect_list(struct("candidate", "examples"))).scalar()


def _leave_one_out_majority_label(true_label: Column, top_labels: Column) -> Column:
    def build_sort_key(entry: Column) -> Column:
        adjusted_count = entry["examples"] - entry["candidate"].eqNullSafe(
            true_label
        ).cast("int")
        return when(
            adjusted_count > 0,
            struct(-adjusted_count, entry["candidate"].alias("label")),
        )

    return array_min(transform(top_labels, build_sort_key))["label"]
