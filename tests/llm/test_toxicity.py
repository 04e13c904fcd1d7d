import random

import numpy as np
import pytest

from rowsmith.llm import jobs
from rowsmith.llm.toxicity import ToxicityModel, Training, train_toxicity_model
from tests.helpers import assert_same_rows, make_df, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    collect_without_extra_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(num_texts, seed):
    """Yield synthetic examples where a word is toxic for one fictional group but not the other."""
    rng = random.Random(seed)
    for doc_id in range(num_texts):
        word = rng.choice(["soggy", "crusty"])
        group = rng.choice(["Zorbs", "Quillets"])
        is_toxic = (word == "soggy") == (group == "Zorbs")
        text = f"{prose(rng.random(), 5)} {word}, {prose(rng.random(), 5)} {group}!"
        yield doc_id, text, int(is_toxic)


def train(spark, examples, **hyperparams):
    documents_df = make_corpus(
        spark, [*EDGE_CASE_ROWS, *[example[:2] for example in examples]]
    )
    labels = [
        (None, 1),
        (901, None),
        (902, 7),
        (10**6, 1),
        *[example[::2] for example in examples],
    ]
    training_config = Training(**hyperparams)
    return train_toxicity_model(
        documents_df, make_df(spark, labels, LABELS_SCHEMA), training=training_config
    )


def compute_accuracy(model):
    test_examples = make_labelled_texts(400, 2)
    return np.mean(
        [(model.probability(text) > 0.5) == label for _, text, label in test_examples]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, list(make_labelled_texts(800, 1)))


def test_learns_term_interactions_that_linear_model_misses(spark, model):
    assert compute_accuracy(model) > 0.97
    assert (
        compute_accuracy(train(spark, list(make_labelled_texts(800, 1)), factors=0))
        < 0.8
    )


def test_model_is_unchanged_by_row_order_duplicates_and_save_load(
    spark, model, tmp_path
):
    train(spark, list(make_labelled_texts(800, 1))[::-1] * 2).save(spark, str(tmp_path))
    reloaded = ToxicityModel.load(spark, str(tmp_path))
    assert np.allclose(reloaded.vectors, model.vectors) and np.allclose(
        reloaded.weights, model.weights
    )


def test_scores_every_row_on_full_text(spark, model):
    long_row = (1, f"soggy {'filler ' * 200_000} Zorbs")
    documents_df = make_corpus(spark, [*EDGE_CASE_ROWS, long_row])
    scored_rows = collect_without_extra_columns(model.score(documents_df))
    assert_same_rows(
        scored_rows,
        [
            (*row, model.probability(row[1] or ""))
            for row in [*EDGE_CASE_ROWS, long_row]
        ],
    )
    assert model.probability(long_row[1]) > 0.7
    non_toxic_rows = collect_without_extra_columns(
        model.drop_toxic(documents_df, threshold=0.7)
    )
    assert_same_rows(non_toxic_rows, [row[:2] for row in scored_rows if row[2] < 0.7])
    assert collect_without_extra_columns(model.score(make_corpus(spark, []))) == []


@pytest.mark.parametrize("examples", [[], [(1, "fine", 0), (2, "good", 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, examples):
    assert train(spark, examples).probability("anything at all") < 0.01


def test_toxicity_scores_job_has_high_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = rows_of(jobs.toxicity_scores(spark, large_dir))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, _, score, prediction in rows
    )
    outcomes = [
        (labels[doc_id], prediction)
        for doc_id, is_held_out, _, prediction in rows
        if is_held_out and doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    # Allow some false negatives: a few held-out documents use only toxic words unseen in training.
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.95
    )
