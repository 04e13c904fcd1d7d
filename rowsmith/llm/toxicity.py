"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to the logit. This captures interactions that a linear model cannot, such
as an insult co-occurring with the mention of a group.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    log,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from rowsmith.functions.columns import column_named
from rowsmith.llm.arrays import to_list_array, lengths_to_offsets
from rowsmith.llm.documents import AliasedDocuments, null_to_empty
from rowsmith.llm.runtime import repartition_small_input, save_step, ship_library
from rowsmith.sources.storage import get_current_version, publish

_WORD = re.compile(r"\w+")
# Word prefixes are also terms, so that inflected forms share features.
_STEM_LENGTHS = (4, 5, 6)
# G-test critical value: a term independent of the label reaches it with probability 1e-4.
_SIGNIFICANCE_THRESHOLD = 15.1
# Prior precisions (inverse variances) for weights and vectors, plus an increment for common terms.
_WEIGHT_PRECISION = 0.1
_VECTOR_PRECISION = 10
_COMMON_PRECISION = 30
_PRIOR_ROWS = 5000
_BATCH_ROWS = 128
_MIN_STEPS = 600


@dataclass(frozen=True)
class Training:
    """Size limits and hyperparameters for training.

    At most ``max_examples`` labelled rows are sampled by a hash of their id. Spark counts their
    terms and selects the ``telling_terms`` most associated with the label, plus the
    ``common_terms`` most frequent, which may matter only in interactions. The feature matrix holds
    one bit per row and selected term: 27 MB with the defaults.
    """

    max_examples: int = 50_000
    telling_terms: int = 4096
    common_terms: int = 128
    factors: int = 8
    epochs: int = 6
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: sorted term hashes, a weight and latent vector per term, and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic.

        Only the text column is used. Null and empty texts get the bias-only score. Features record
        term presence, not frequency or position, so a long text cannot dilute a toxic term.
        """
        aliased_docs = AliasedDocuments(repartition_small_input(documents), text_column)
        return aliased_docs.restore(aliased_docs.rows, score=self._score(aliased_docs))

    def drop_toxic(
        self, documents: DataFrame, text_column: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        aliased_docs = AliasedDocuments(repartition_small_input(documents), text_column)
        return aliased_docs.restore(
            aliased_docs.rows.filter(self._score(aliased_docs) < threshold)
        )

    def probability(self, text: str) -> float:
        """Return the probability that a single text is toxic."""
        indices = _known(hash_terms(text), self.terms)
        features = np.ones((1, len(indices)), np.float32)
        return float(
            _predict(features, self.bias, self.weights[indices], self.vectors[indices])[
                0
            ]
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Publish the model as a new version of ``output_dir``."""
        row = (
            self.terms.tolist(),
            self.weights.tolist(),
            self.vectors.tolist(),
            self.bias,
        )
        schema = "terms array<int>, weights array<float>, vectors array<array<float>>, bias double"
        with publish(spark, output_dir) as version_dir:
            spark.createDataFrame([row], schema).coalesce(1).write.parquet(
                f"{version_dir}/model"
            )

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "ToxicityModel":
        """Load the latest model version from ``output_dir``."""
        row = spark.read.parquet(
            f"{get_current_version(spark, output_dir)}/model"
        ).first()
        vectors = np.array(row.vectors or np.empty((0, 0)), np.float32)
        return cls(
            np.array(row.terms, np.int32), np.float32(row.weights), vectors, row.bias
        )

    def _score(self, aliased_docs: AliasedDocuments) -> Column:
        ship_library(aliased_docs.rows.sparkSession)

        @arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(text.as_py()) for text in texts], pa.float64()
            )

        return score_toxicity(aliased_docs.text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training: Training = Training(),
) -> ToxicityModel:
    """Fit a model to the documents whose id has a label of 0 or 1.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. Texts are
    deduplicated. With no toxic examples, every text scores close to 0. The result does not depend
    on row order or partitioning.
    """
    ship_library(documents.sparkSession)
    row_id = column_named(id_column).alias("id")
    texts = documents.select(
        row_id, null_to_empty(column_named(text_column)).alias("text")
    )
    sampled_labels = (
        labels.select(row_id, column_named(label_column).try_cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id", lit(training.seed)))
        .limit(training.max_examples)
    )
    terms_udf = arrow_udf(_extract_term_lists, "array<int>")
    labelled = repartition_small_input(texts).join(broadcast(sampled_labels), "id")
    examples = save_step(
        labelled.select(
            xxhash64("text").alias("key"), "label", terms_udf("text").alias("terms")
        )
        .groupBy("key")
        .agg(F.max("label").alias("label"), first("terms").alias("terms")),
        "examples",
    )
    terms = _select_terms(examples, training)

    @arrow_udf("binary")
    def pack_features(term_lists: pa.Array) -> pa.Array:
        term_indices = (
            _known(hashes.values.to_numpy(), terms) for hashes in term_lists
        )
        masks = (
            np.bincount(indices, minlength=len(terms)) > 0 for indices in term_indices
        )
        return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())

    # One id can match several texts, so apply the limit to the rows as well.
    encoded = examples.select("key", "label", pack_features("terms").alias("bits"))
    rows = (
        save_step(encoded, "features")
        .orderBy("key")
        .limit(training.max_examples)
        .collect()
    )
    feature_bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
    targets = np.array([row.label for row in rows], np.float32)
    return _fit(
        terms, feature_bits.reshape(len(rows), (len(terms) + 7) // 8), targets, training
    )


def hash_terms(text: str) -> np.ndarray:
    """Return 32-bit hashes of the distinct lowercased words and word prefixes in a text."""
    words = {f"{word} " for word in set(_WORD.findall(text.lower()))}
    terms = words.union([word[:length] for length in _STEM_LENGTHS for word in words])
    return np.fromiter(map(xxh32_intdigest, map(str.encode, terms)), np.uint32).view(
        np.int32
    )


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    hashes = [hash_terms(text.as_py()) for text in texts]
    return to_list_array(
        np.concatenate(hashes),
        lengths_to_offsets(np.fromiter(map(len, hashes), np.int64)),
    )


def _known(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted ``terms`` that appear in ``hashes``."""
    hashes = np.sort(hashes)
    indices = np.searchsorted(terms, hashes)
    return np.unique(indices[indices < np.searchsorted(terms, hashes, "right")])


def _select_terms(examples: DataFrame, training: Training) -> np.ndarray:
    n_rows, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_toxic in (0, n_rows):
        return np.empty(0, np.int32)
    term_counts = save_step(
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter("texts > 1"),
        "terms",
    )

    def log_likelihood(hits: Column, trials: Column) -> Column:
        parts = [
            when(n > 0, n * log(n / trials)).otherwise(0) for n in (hits, trials - hits)
        ]
        return parts[0] + parts[1]

    ll_with_term = log_likelihood(col("toxic"), col("texts"))
    ll_without_term = log_likelihood(n_toxic - col("toxic"), n_rows - col("texts"))
    g_stat = 2 * (
        ll_with_term + ll_without_term - log_likelihood(lit(n_toxic), lit(n_rows))
    )
    significant = term_counts.filter(g_stat >= _SIGNIFICANCE_THRESHOLD).orderBy(
        g_stat.desc(), "term"
    )
    common = term_counts.orderBy(desc("texts"), "term")
    selected = significant.limit(training.telling_terms).union(
        common.limit(training.common_terms)
    )
    return np.unique(np.array([row.term for row in selected.collect()], np.int32))


def _predict(
    features: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Predict probabilities from binary features. Pairwise interactions take linear time."""
    interactions = np.square(features @ vectors).sum(axis=1) - features @ np.square(
        vectors
    ).sum(axis=1)
    logits = (bias + features @ weights + interactions / 2).astype(np.float64)
    return np.exp(-np.logaddexp(0, -logits))


def _fit(
    terms: np.ndarray, feature_bits: np.ndarray, targets: np.ndarray, training: Training
) -> ToxicityModel:
    """Minimize log loss with AdaGrad, using Gaussian priors on the weights and latent vectors."""
    rng = np.random.default_rng(training.seed)
    n_rows = len(targets)
    n_toxic = float(targets.sum())
    bias = np.float32([np.log((n_toxic + 0.01) / (n_rows - n_toxic + 1))])
    weights = np.zeros(len(terms), np.float32)
    vectors = rng.normal(0, 0.01, (len(terms), training.factors)).astype(np.float32)
    parameters = (bias, weights, vectors)
    rates = (training.learning_rate, training.learning_rate, training.learning_rate / 5)
    accumulators = [np.full_like(param, 1e-4) for param in parameters]
    # Regularize terms more strongly when they are common in non-toxic texts.
    negatives = np.unpackbits(
        feature_bits[targets == 0][:_PRIOR_ROWS], axis=1, count=len(terms)
    )
    doc_frequency = negatives.sum(axis=0) / (len(negatives) + 1)
    precisions = np.float32(_WEIGHT_PRECISION + _COMMON_PRECISION * doc_frequency)
    n_steps = (
        max(_MIN_STEPS, training.epochs * n_rows // _BATCH_ROWS) if len(terms) else 0
    )
    for _ in range(n_steps):
        batch = rng.integers(n_rows, size=_BATCH_ROWS)
        features = np.unpackbits(feature_bits[batch], axis=1, count=len(terms)).astype(
            np.float32
        )
        errors = (
            np.float32(_predict(features, *parameters) - targets[batch]) / _BATCH_ROWS
        )
        linear_grad = errors @ features
        pairwise_grad = features.T @ (errors[:, None] * (features @ vectors))
        gradients = (
            errors.sum(),
            linear_grad + precisions * weights / n_rows,
            pairwise_grad
            + ((_VECTOR_PRECISION + precisions) / n_rows - linear_grad)[:, None]
            * vectors,
        )
        for param, gradient, accumulator, rate in zip(
            parameters, gradients, accumulators, rates
        ):
            accumulator += np.square(gradient)
            param -= rate * gradient / np.sqrt(accumulator)
    return ToxicityModel(terms, weights, vectors, float(bias[0]))
