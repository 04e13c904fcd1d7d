import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from rowsmith.operators import logistic
from rowsmith.operators.linkage import connected_components
from rowsmith.operators.naive_bayes import predict_leave_one_out
from rowsmith.plans import models
from rowsmith.plans.episodes_sql import ATTEMPT_CUTOFF
from rowsmith.sources.storage import get_current_version
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    query,
    to_records,
    rows_of,
    write_tables,
)
from tests.odd_rows import make_edge_case_tables

SPLIT_TIMESTAMP = datetime(2024, 10, 1, tzinfo=UTC)
OUTCOMES_SQL = f"""
SELECT episode_id, agent, exercise_id, started_at, arg_min(score, attempts_used) AS first_score,
       max(score) = 0.99 AS solved
FROM ({ATTEMPT_CUTOFF}) GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def assert_strengths_minimise_the_objective(spark, data_dir):
    episodes = [
        row
        for row in to_records(query(data_dir, OUTCOMES_SQL))
        if row["agent"] is not None
    ]
    pairs = [
        (("agent", row["agent"]), ("exercise", str(row["exercise_id"])))
        for row in episodes
    ]
    levels = sorted(set(itertools.chain(*pairs)))
    design = np.zeros((len(episodes), len(levels)))
    for index, (agent, exercise) in enumerate(pairs):
        design[index, [levels.index(agent), levels.index(exercise)]] = 1, -1
    solved = np.array([row["solved"] for row in episodes])
    weights = np.zeros(len(levels))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(levels))
        weights -= np.linalg.solve(hessian, design.T @ (probs - solved) + weights)

    fitted = sorted(rows_of(models.fit_skill_and_difficulty(spark, data_dir)))
    counts = zip(abs(design).sum(axis=0), solved @ abs(design), strict=True)
    assert [row[:4] for row in fitted] == [
        (*key, *c) for key, c in zip(levels, counts, strict=True)
    ]
    assert [row[4] for row in fitted] == pytest.approx(list(np.exp(weights)), rel=1e-4)


def test_strengths_minimise_the_objective(spark, data_dir):
    assert_strengths_minimise_the_objective(spark, data_dir)


@pytest.mark.parametrize(("agents", "most_trials"), [(18, 10**11), (2100, 10**5)])
def test_fit_converges_with_large_skewed_counts_and_many_levels(
    spark, agents, most_trials
):
    rng = np.random.default_rng(agents)
    pairs = np.array(
        [(a, agents + e) for a in range(agents) for e in rng.permutation(32)[:16]]
    )
    trials = most_trials // (1 + pairs[:, 0]) ** 5 + 1
    true_probs = 1 / (1 + np.exp(-rng.normal(size=agents + 32)[pairs].sum(axis=1)))
    successes = rng.binomial(trials, true_probs)
    weights = np.zeros(agents + 32)
    for _ in range(12):
        probs = 1 / (1 + np.exp(-weights[pairs].sum(axis=1)))
        gradient = weights.copy()
        hessian = np.eye(len(weights))
        np.add.at(gradient, pairs, (trials * probs - successes)[:, None])
        variance = trials * probs * (1 - probs)
        np.add.at(
            hessian, (pairs[:, :, None], pairs[:, None, :]), variance[:, None, None]
        )
        weights -= np.linalg.solve(hessian, gradient)

    rows = np.column_stack([pairs, trials, successes]).tolist()
    counts_df = make_df(
        spark, rows, "agent long, exercise long, trials long, successes long"
    )
    weight_rows = rows_of(logistic.fit_counts(counts_df, ["agent", "exercise"]))
    fitted = {int(level): weight for _, level, weight in weight_rows}
    assert fitted == pytest.approx(dict(enumerate(weights)), abs=1e-4)


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 1)
    counts_df = make_df(
        spark, [("ant", 1000, 999)], "agent string, trials long, successes long"
    )
    with pytest.raises(ArithmeticError):
        logistic.fit_counts(counts_df, ["agent"])


@pytest.mark.parametrize("score", [0.0, 1.0])
def test_strengths_stay_finite_under_perfect_separation(spark, tmp_path, score):
    tables = {
        "exercises": make_edge_case_tables()["exercises"],
        "episodes": [(n, 1, "ant", SPLIT_TIMESTAMP) for n in range(2000)],
        "attempts": [
            (n, n, SPLIT_TIMESTAMP, SPLIT_TIMESTAMP, "clean_csv", score, None)
            for n in range(2000)
        ],
    }
    assert_strengths_minimise_the_objective(spark, write_tables(tmp_path, tables))


def test_holdout_predictions_outperform_base_rate(spark, data_dir, tmp_path):
    episodes = [
        row
        for row in to_records(query(data_dir, OUTCOMES_SQL))
        if row["first_score"] < 0.99
    ]
    holdout = [row for row in episodes if row["started_at"] >= SPLIT_TIMESTAMP]
    predictions = rows_of(
        models.predict_episode_solved(spark, data_dir, output_dir=str(tmp_path))
    )
    labels = [(row["episode_id"], row["first_score"], row["solved"]) for row in holdout]
    assert_same_rows([row[:3] for row in predictions], labels)
    assert all(0 <= row[3] <= 1 for row in predictions)

    if len(predictions) >= 1000:
        base_rate = np.mean(
            [row["solved"] for row in episodes if row["started_at"] < SPLIT_TIMESTAMP]
        )
        brier = np.mean(
            [(probability - solved) ** 2 for *_, solved, probability in predictions]
        )
        baseline_brier = np.mean(
            [(base_rate - solved) ** 2 for *_, solved, _ in predictions]
        )
        assert brier <= 0.93 * baseline_brier
        accuracy_df = spark.read.parquet(
            f"{get_current_version(spark, str(tmp_path))}/accuracy"
        )
        assert_same_rows(accuracy_df, [(len(predictions), brier, baseline_brier)])


def test_probability_is_one_half_without_training_data(spark, odd_dir):
    predictions_df = models.predict_episode_solved(
        spark, odd_dir, split_day="2000-01-01"
    )
    assert {row[3] for row in rows_of(predictions_df)} == {0.5}


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    retries_sql = f"FROM ({ATTEMPT_CUTOFF}) WHERE attempts_used > 1 AND started_at >= '{SPLIT_TIMESTAMP}'"
    retry_ids = {row["event_id"] for row in to_records(query(odd_dir, retries_sql))}
    tables["attempts"] = [
        (*row[:5], 1.0, None) if row[0] in retry_ids else row
        for row in tables["attempts"]
    ]
    before, after = (
        sorted(rows_of(models.predict_episode_solved(spark, input_dir)))
        for input_dir in (odd_dir, write_tables(tmp_path, tables))
    )
    assert [row[2] for row in before] != [row[2] for row in after]
    assert [row[3] for row in before] == pytest.approx(
        [row[3] for row in after], abs=1e-6
    )


def test_imputes_categories_and_reports_accuracy(spark, data_dir, tmp_path):
    products = rows_of(models.impute_product_category(spark, data_dir, str(tmp_path)))
    source_products = query(data_dir, "SELECT product_id, category FROM shop_products")
    assert_same_rows([row[:2] for row in products], rows_of(source_products))
    labels = {row[1] for row in products} - {None}
    assert all(
        pred in labels and imputed == (label or pred)
        for _, label, pred, imputed in products
    )

    correct = [label == pred for _, label, pred, _ in products if label is not None]
    accuracy_df = spark.read.parquet(
        f"{get_current_version(spark, str(tmp_path))}/accuracy"
    )
    assert_same_rows(
        accuracy_df, [(len(correct), np.mean(correct) if correct else None)]
    )
    assert len(correct) < 1000 or np.mean(correct) >= 0.85


def train_and_predict(train_rows, tokens, smoothing=0.5):
    class_counts = Counter(label for _, label, _ in train_rows if label is not None)
    doc_freq = Counter(
        (label, token) for _, label, doc in train_rows for token in set(doc)
    )

    def log_joint_probability(label):
        probs = [
            (doc_freq[label, t] + smoothing) / (class_counts[label] + 2 * smoothing)
            for t in tokens
        ]
        return round(math.log(class_counts[label] * math.prod(probs)), 9)

    candidates = [
        label
        for label in sorted(class_counts)
        if any(doc_freq[label, t] for t in tokens)
    ]
    if candidates:
        return max(candidates, key=log_joint_probability)
    return max(sorted(class_counts), key=class_counts.get, default=None)


@pytest.mark.parametrize("size", [1, 2, 7, 150])
def test_leave_one_out_matches_retraining_without_each_example(spark, size):
    rng = random.Random(size)
    examples = [
        (
            n,
            rng.choice(["x", "y", "z", None]) if n else "y",
            rng.choices("abcdefgh", k=n % 4),
        )
        for n in range(size)
    ]
    df = make_df(spark, examples, "id long, label string, tokens array<string>")
    predictions_df = predict_leave_one_out(df, "id", "label", "tokens").select(
        "id", "prediction"
    )
    expected = [
        (n, train_and_predict(examples[:n] + examples[n + 1 :], set(tokens)))
        for n, _, tokens in examples
    ]
    assert_same_rows(predictions_df, expected)


def test_duplicate_customers_are_linked_transitively(spark, data_dir):
    customers = rows_of(query(data_dir, "FROM shop_customers"))
    ids_by_match_key = defaultdict(list)
    for customer_id, *values in customers:
        name, email, country = (
            brute_force.strip(value or "").lower() for value in values
        )
        for key in filter(all, [(email,), (name, country)]):
            ids_by_match_key[key].append(customer_id)
    edges = [
        pair for ids in ids_by_match_key.values() for pair in itertools.pairwise(ids)
    ]
    roots = brute_force.find_components([row[0] for row in customers], edges)
    component_sizes = Counter(roots.values())
    expected = [
        (customer_id, root, component_sizes[root])
        for customer_id, root in roots.items()
    ]
    assert_same_rows(models.link_duplicate_customers(spark, data_dir), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [*itertools.pairwise(range(2000))]
    edges += itertools.pairwise(rng.sample(range(2000, 4000), 2000))
    edges += [(5999, leaf) for leaf in range(4000, 5999)]
    edges += [tuple(rng.sample(range(6000, 8000), 2)) for _ in range(1500)]
    edges_df = make_df(
        spark, [sorted(edge, reverse=True) for edge in edges], "high long, low long"
    )
    roots = brute_force.find_components(range(8000), edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)
