import bisect
import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowsmith.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from rowsmith.llm.elias_fano import PROBABILITIES, EliasFano, quantise
from rowsmith.llm.language_model import LanguageModel
from rowsmith.llm.token_blocks import encode_corpus
from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, make_corpus, prose

DISCOUNT = 0.8
NUMBERS = st.integers(0, 300) | st.integers(0, 2**50)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def as_stored(probability):
    return PROBABILITIES[quantise(np.array([probability]))[0]] if probability else 0


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram language model."""

    def __init__(self, texts, round_fn=as_stored):
        sequences = [[b"", *reference_tokenize(text)] for text in texts]
        self.rounded = round_fn
        self.words = Counter(token for tokens in sequences for token in tokens[1:])
        self.bigrams = Counter(
            bigram for tokens in sequences for bigram in pairwise(tokens)
        )
        self.trigrams = Counter(
            trigram
            for tokens in sequences
            for trigram in zip(tokens, tokens[1:], tokens[2:])
        )
        self.followers = Counter(
            ngram[:-1] for ngram in [*self.bigrams, *self.trigrams]
        )
        self.predecessors = Counter(second for _, second in self.bigrams)

    def probability(self, first, second, word):
        def discounted_probability(count, total):
            return max(0, count - DISCOUNT) / total

        num_bigram_types = len(self.bigrams)
        vocab_size = len(self.words)
        prob = discounted_probability(
            self.predecessors[word], num_bigram_types
        ) + DISCOUNT * vocab_size / num_bigram_types / (vocab_size + 1)
        if context_count := self.words[second]:
            prob *= DISCOUNT * self.followers[second,] / context_count
            prob += self.rounded(
                discounted_probability(self.bigrams[second, word], context_count)
            )
        if second and (context_count := self.bigrams[first, second]):
            prob *= self.rounded(
                DISCOUNT * self.followers[first, second] / context_count
            )
            prob += self.rounded(
                discounted_probability(
                    self.trigrams[first, second, word], context_count
                )
            )
        return prob

    def scores(self, text):
        tokens = reference_tokenize(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        trigrams = zip([b"", b"", *tokens], [b"", *tokens], tokens)
        return (
            len(tokens),
            sum(token in self.words for token in tokens),
            math.fsum(
                math.log10((self.words[token] + 1) / smoothed_total) for token in tokens
            ),
            math.fsum(math.log10(self.probability(*trigram)) for trigram in trigrams),
        )


def test_scores_match_reference_model(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, prose(i, 60, 5 + i)) for i in range(90)],
        (91, prose(1, 20_000, 60)),
    ]
    rows += [(93, "words that were never seen"), (96, "THE same")]
    documents_df = make_corpus(spark, rows)
    encoded = encode_corpus(documents_df, learn_from=col("doc_id") % 3 > 0)
    LanguageModel.train(encoded, str(tmp_path), DISCOUNT)
    model = LanguageModel.load(spark, str(tmp_path))
    reference = ReferenceModel([text for doc_id, text in rows if doc_id and doc_id % 3])
    assert_same_rows(
        model.score(encoded),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_single_document_model_scores_multi_block_corpus(spark, configure):
    model = LanguageModel.train(
        encode_corpus(make_corpus(spark, [(1, "e t")])), discount=DISCOUNT
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = [
        (i, prose(i, 9, 4)) for i in range(5 * spark.sparkContext.defaultParallelism)
    ]
    expected = [
        (doc_id, *ReferenceModel(["e t"]).scores(text)) for doc_id, text in rows
    ]
    encoded = encode_corpus(
        make_corpus(spark, rows), vocabulary=model.vocabulary(spark)
    )
    assert_same_rows(model.score(encoded), expected)
    with pytest.raises(ValueError, match="vocabulary"):
        replace(model, vocabulary_name="another").score(encoded)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    empty_corpus = encode_corpus(make_corpus(spark, []))
    model = LanguageModel.train(empty_corpus)
    assert rows_of(model.score(empty_corpus)) == []
    nonempty_corpus = encode_corpus(
        make_corpus(spark, [(1, "a b")]), vocabulary=empty_corpus.vocabulary
    )
    assert rows_of(model.score(nonempty_corpus)) == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    "context", [(b"e", b"t"), (b"new", b"t"), (b"e", b"new"), (b"", b"")]
)
def test_conditional_probabilities_sum_to_one(context):
    for round_fn, tolerance in [(float, 1e-12), (as_stored, 0.03)]:
        reference = ReferenceModel(
            [prose(seed, 200, 12) for seed in range(9)], round_fn
        )
        total = sum(
            reference.probability(*context, word)
            for word in [*reference.words, b"unknown"]
        )
        assert total == pytest.approx(1, abs=tolerance)


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, min_size=1, max_size=300).map(sorted), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_queries(values, extra_targets):
    sequence = EliasFano.of(np.array(values))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_exact_match = sequence.successor(np.array(values + extra_targets))
    assert indices.tolist() == [
        bisect.bisect_left(values, target) for target in values + extra_targets
    ]
    assert is_exact_match.tolist() == [
        target in values for target in values + extra_targets
    ]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(1).integers(2**24, size=2**14))
    assert 8 * EliasFano.of(values).encoded.nbytes / len(values) < 2 + 10 + 0.1


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS)))
def test_integer_packing_round_trips(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))
    unpacked = unpack_integers(pack_integers(values, offsets))
    assert [array.tolist() for array in unpacked] == [values.tolist(), offsets.tolist()]
