import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rowsmith.llm import jobs
from rowsmith.llm.jaccard_join import NearDuplicates
from rowsmith.llm.shingle_prefixes import choose_min_prefix_matches
from tests import brute_force
from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    collect_without_extra_columns,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def expected_groups(rows, shingle_size=5, threshold=Fraction(4, 5)):
    """Compute each row's shingle count and group representative by comparing all pairs."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    roots = brute_force.find_components(range(len(rows)), edges)
    return [
        (*row, len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_texts(num_texts, num_words, vocab_size):
    """Generate texts by slightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(num_words)
    texts = [prose(seed, num_words, vocab_size).split() for seed in range(3)]
    while len(texts) < num_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + 1] = prose(
                rng.random(), rng.randint(0, 2), vocab_size
            ).split()
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, num_texts)]


@pytest.mark.parametrize(
    ("size", "threshold", "length"), [(5, "0.8", 70), (1, "0.75", 16)]
)
def test_groups_match_brute_force(spark, no_broadcast, size, threshold, length):
    long_text = prose(7, 30_000, 10**6)
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "A  b\tc",
        "a b c",
        "ä b c",
        long_text,
        long_text[40:],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, "a b c"),
        *enumerate(texts + make_near_duplicate_texts(400, length, 45)),
    ]
    expected = expected_groups(rows, size, Fraction(threshold))
    near_duplicates = NearDuplicates(
        make_corpus(spark, rows), shingle_words=size, threshold=float(threshold)
    )
    assert_same_rows(
        collect_without_extra_columns(near_duplicates.groups()),
        [row[:4] for row in expected],
    )
    assert_same_rows(
        collect_without_extra_columns(near_duplicates.survivors()),
        [row[:2] for row in expected if row[4]],
    )


def test_large_group_avoids_all_pairs_expansion(spark):
    rows = [(doc_id, f"{prose(1, 100)} ending{doc_id}") for doc_id in range(1500)]
    near_duplicates = NearDuplicates(make_corpus(spark, rows))
    edges = rows_of(near_duplicates.links())
    assert len(edges) == len(rows) - 1 and {edge[2] for edge in edges} == {96 / 98}
    assert collect_without_extra_columns(near_duplicates.survivors()) == rows[:1]


def test_empty_input_returns_no_rows(spark):
    near_duplicates = NearDuplicates(make_corpus(spark, []))
    assert (
        collect_without_extra_columns(near_duplicates.groups())
        == collect_without_extra_columns(near_duplicates.survivors())
        == []
    )


def test_min_prefix_matches_increases_with_shingle_frequency():
    min_matches = [
        choose_min_prefix_matches(np.full(100, doc_frequency), 80, 10**6)
        for doc_frequency in (2, 5000, 50_000)
    ]
    assert 1 < min_matches[0] < min_matches[1] < min_matches[2]
    assert choose_min_prefix_matches(np.array([2]), 1, 10) == 1


def test_near_duplicate_groups_job_matches_reference(spark, small_dir):
    expected = expected_groups(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert not all(row[4] for row in expected)
    result = jobs.near_duplicate_groups(spark, small_dir)
    assert_same_rows(result, [(row[0], row[2], row[3]) for row in expected])
