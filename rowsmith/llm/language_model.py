"""A trigram language model over a full corpus, stored in sharded Elias-Fano tries.

No n-grams are pruned, so the model is never broadcast. Each shard has a trie of trigrams,
partitioned by leading bigram, and a page of word statistics, partitioned by word id. A block of
texts is scored by shuffling its distinct trigrams and words to those shards for lookup.
Probabilities are interpolated with absolute discounting, down to Kneser-Ney unigrams and a uniform
distribution that also covers the unknown word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from rowsmith.llm import files
from rowsmith.llm.arrays import (
    to_binary_array,
    flatten_lists,
    factorize_pairs,
    lengths_to_offsets,
    run_start_mask,
    pack_integers,
    pack_rows,
    iter_single_row_batches,
    split_batch_by_keys,
    unpack_integers,
    unpack_rows,
)
from rowsmith.llm.elias_fano import PROBABILITIES, TrigramTrie
from rowsmith.llm.runtime import save_step, compute_shard_count
from rowsmith.llm.token_blocks import Corpus, Vocabulary
from rowsmith.sources.storage import get_current_version, publish

_TOKENS_PER_SHARD = 800_000
# Process packed rows in chunks of this size, regardless of how many a shard receives.
_CHUNK_BYTES = 6 * 2**20
_PACKED_SCHEMA = "target long, payload binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SETTINGS = ("vocabulary_name", "shards", "discount", "n_bigrams")

Batches = Iterator[pa.RecordBatch]


class WordCounts:
    """Run-length encoded counts by word id. A corpus of n tokens has fewer than sqrt(2n) runs."""

    def __init__(self, words: DataFrame) -> None:
        histogram = words.groupBy("count").agg(count("*").alias("size")).collect()
        counts, run_lengths = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
        )
        self.n_tokens = int(counts @ run_lengths)
        self.n_words = int(run_lengths.sum())
        self._counts = np.append(counts, 0)
        self._ends = np.cumsum(run_lengths)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._ends, ids, "right")]


@dataclass(frozen=True)
class LanguageModel:
    """A sharded trigram model stored in ``folder``."""

    folder: str
    counts: WordCounts
    vocabulary_name: str
    shards: int
    discount: float
    n_bigrams: int = 0

    @classmethod
    def train(
        cls, corpus: Corpus, output_dir: str | None = None, discount: float = 0.9
    ) -> "LanguageModel":
        """Train on the documents used to build the corpus vocabulary, and publish the model.

        A model trained on no data contains only the unknown word and scores every text as 0.
        Each output file depends only on the corpus, so task retries are idempotent.
        """
        if not 0 < discount < 1:
            raise ValueError("The discount lies between 0 and 1")
        if corpus.vocabulary.size >= 2**32:
            raise ValueError(
                "Word ids have 32 bits; train one model per language or source"
            )
        spark = corpus.blocks.sparkSession
        with publish(spark, output_dir) as model_dir:
            counts = WordCounts(
                save_step(corpus.vocabulary.words, "vocabulary", model_dir)
            )
            n_shards = compute_shard_count(spark, counts.n_tokens, _TOKENS_PER_SHARD)
            model = cls(model_dir, counts, corpus.vocabulary.name, n_shards, discount)
            model = replace(model, n_bigrams=model._write_shards(corpus.blocks))
            settings = [lit(getattr(model, name)).alias(name) for name in _SETTINGS]
            save_step(
                spark.range(1, numPartitions=1).select(*settings), "settings", model_dir
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "LanguageModel":
        """Load the latest model published to ``output_dir``."""
        model_dir = get_current_version(spark, output_dir)
        settings = spark.read.parquet(f"{model_dir}/settings").first().asDict()
        return cls(
            model_dir,
            WordCounts(spark.read.parquet(f"{model_dir}/vocabulary")),
            **settings,
        )

    def vocabulary(self, spark: SparkSession) -> Vocabulary:
        """Load the vocabulary that ``encode_corpus`` needs to encode documents for this model."""
        words = spark.read.parquet(f"{self.folder}/vocabulary")
        return Vocabulary(words, self.counts.n_words, self.vocabulary_name)

    def score(
        self, corpus: Corpus, id_column: str = "doc_id", n_passes: int = 3
    ) -> DataFrame:
        """Return one row per document with its id, ``n_tokens``, ``n_known`` and two scores.

        ``score`` is the log10 probability of the text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. Blocks are scored in up to ``n_passes`` sequential
        passes, so executor disks hold the trigrams of only one pass at a time.
        """
        if corpus.vocabulary.name != self.vocabulary_name:
            raise ValueError(
                "The corpus was not encoded with the vocabulary of this model"
            )
        blocks = corpus.blocks.drop("learn")
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        n_passes = max(1, min(n_passes, blocks.count() // (2 * parallelism)))
        pass_id = pmod(F.hash("block"), lit(n_passes))
        pass_scores = [
            self._score_blocks(blocks.filter(pass_id == i)) for i in range(n_passes)
        ]
        return reduce(DataFrame.union, pass_scores).withColumnRenamed("id", id_column)

    def _write_shards(self, blocks: DataFrame) -> int:
        """Write all tries and pages, and return the number of distinct bigrams."""

        def write_trie(key: tuple, batches: Batches) -> Batches:
            yield self._write_trie(key[0].as_py(), batches)

        def write_page(key: tuple, batches: Batches) -> Batches:
            yield pa.record_batch(
                {"bigrams": [self._write_page(key[0].as_py(), batches)]}
            )

        shard_placeholders = blocks.sparkSession.range(self.shards).select(
            "id", lit(b"")
        )
        trigrams = blocks.mapInArrow(self._count, _PACKED_SCHEMA).union(
            shard_placeholders
        )
        word_stats = (
            trigrams.groupBy("target")
            .applyInArrow(write_trie, _PACKED_SCHEMA)
            .union(shard_placeholders)
        )
        pages = save_step(
            word_stats.groupBy("target").applyInArrow(write_page, "bigrams long"),
            "pages",
        )
        return pages.agg(F.sum("bigrams")).first()[0]

    def _count(self, batches: Batches) -> Batches:
        for block in iter_single_row_batches(batches):
            train_mask = np.append(
                True,
                flatten_lists(block["learn"]).repeat(flatten_lists(block["lengths"])),
            )
            ngrams = _BlockNgrams(
                unpack_integers(block["tokens"])[0][train_mask], self.shards
            )
            yield pack_rows(*ngrams.trigrams(), np.bincount(ngrams.trigram_at))

    def _write_trie(self, shard: int, batches: Batches) -> pa.RecordBatch:
        """Write a shard's trie and return, by page, how many bigrams each word starts and ends."""
        *trigrams, counts = _sum_trigram_counts(batches)
        starts = np.flatnonzero(run_start_mask(*trigrams[:2]))
        first = trigrams[0][starts]
        second = trigrams[1][starts]
        continuations = np.diff(starts, append=len(counts))
        bigram_counts = np.add.reduceat(counts, starts)
        TrigramTrie.of(
            trigrams,
            bigram=(bigram_counts - self.discount) / self.counts[first],
            backoff=self.discount * continuations / bigram_counts,
            trigram=(counts - self.discount) / bigram_counts.repeat(continuations),
        ).write(self._path(shard, "trie"))

        word_ids = np.concatenate([first, second])
        page_ids, row_indices, inverse = factorize_pairs(
            word_ids % self.shards, word_ids // self.shards
        )
        partial_counts = [
            np.bincount(indices, minlength=len(page_ids))
            for indices in np.split(inverse, 2)
        ]
        return pack_rows(page_ids, row_indices, *partial_counts)

    def _write_page(self, shard: int, batches: Batches) -> int:
        """Write distinct successor and predecessor counts for words with ``id % shards == shard``."""
        neighbour_counts = np.zeros(
            (self.counts.n_words // self.shards + 1, 2), np.uint32
        )
        for chunk in _chunk_packed_rows(batches):
            row_indices, *partial_counts = unpack_rows(chunk["payload"], 3).T
            for column, counts in zip(neighbour_counts.T, partial_counts, strict=True):
                column += np.bincount(row_indices, counts, len(column)).astype(
                    np.uint32
                )
        with files.create(self._path(shard, "page")) as stream:
            stream.write(neighbour_counts.tobytes())
        return int(neighbour_counts[:, 0].sum())

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        def score_block(rows: pa.Table) -> pa.Table:
            lookup_results = rows.filter(pc.is_valid(rows["target"])).sort_by("target")
            return self._add_up(rows.filter(pc.is_null(rows["target"])), lookup_results)

        schema = f"{_PACKED_SCHEMA}, for_page boolean, block long"
        # Any task can memory-map any shard, so lookups for a skewed shard are split across tasks.
        lookup_results = (
            blocks.select("block", "tokens")
            .mapInArrow(self._ask, schema)
            .hint("rebalance", "target")
            .sortWithinPartitions("target", "for_page")
            .mapInArrow(self._answer, schema)
        )
        id_type = blocks.schema["ids"].dataType.elementType.simpleString()
        grouped = blocks.unionByName(lookup_results, allowMissingColumns=True).groupBy(
            "block"
        )
        return save_step(
            grouped.applyInArrow(score_block, f"id {id_type}, {_SCORES_SCHEMA}"),
            "scores",
        )

    def _ask(self, batches: Batches) -> Batches:
        for block in iter_single_row_batches(batches):
            ngrams = _BlockNgrams(unpack_integers(block["tokens"])[0], self.shards)
            for for_page, columns in (
                (False, ngrams.trigrams()),
                (True, ngrams.words()[:2]),
            ):
                requests = pack_rows(*columns)
                requests = requests.append_column(
                    "for_page", pa.repeat(for_page, len(requests))
                )
                yield requests.append_column(
                    "block", pa.repeat(block["block"][0], len(requests))
                )

    def _answer(self, batches: Batches) -> Batches:
        for requests in _chunk_packed_rows(batches, "for_page"):
            shard = requests["target"][0].as_py()
            lookup_keys, offsets = unpack_integers(requests["payload"])
            if requests["for_page"][0].as_py():
                page = np.frombuffer(
                    files.memory_map_file(self._path(shard, "page")), np.uint32
                )
                results = pack_integers(
                    page.reshape(-1, 2)[lookup_keys].ravel(), 2 * offsets
                )
            else:
                trie = TrigramTrie.open(self._path(shard, "trie"))
                results = to_binary_array(
                    trie.look_up(lookup_keys.reshape(-1, 3)).ravel(), offsets
                )
            yield requests.set_column(1, "payload", results)

    def _add_up(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids, _ = unpack_integers(block["tokens"])
        ngrams = _BlockNgrams(ids, self.shards)
        page_ids, row_indices, context_indices = ngrams.words()
        # Wrapping is safe: the last token and the first token's context are both end markers.
        token_indices = np.roll(context_indices, -1)
        counts = self.counts[row_indices * self.shards + page_ids]
        n_successors, n_predecessors = unpack_rows(
            lookup_results["payload"].filter(lookup_results["for_page"]), 2
        ).T
        trie_results = lookup_results["payload"].filter(
            pc.invert(lookup_results["for_page"])
        )
        codes = np.frombuffer(b"".join(trie_results.to_pylist()), np.uint8).reshape(
            -1, 3
        )
        bigram, backoff, trigram = codes.take(ngrams.trigram_at, axis=0).T

        probs = self._unigram_probabilities(n_predecessors)[token_indices]
        probs *= np.where(counts > 0, self.discount * n_successors / counts.clip(1), 1)[
            context_indices
        ]
        probs += PROBABILITIES[bigram]
        # The trigram ending at a token is the one centred on the previous token.
        trigram_probs = (
            PROBABILITIES[trigram[:-1]] + PROBABILITIES[backoff[:-1]] * probs[1:]
        )
        np.copyto(probs[1:], trigram_probs, where=ids[1:-1] != ids[0])

        base_log_probs = np.log10(
            (counts + 1) / (self.counts.n_tokens + self.counts.n_words + 1)
        )
        lengths = flatten_lists(block["lengths"])
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "id": pc.list_flatten(block["ids"]),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[token_indices], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(base_log_probs[token_indices], starts),
                "score": np.add.reduceat(np.log10(probs), starts),
            }
        )

    def _unigram_probabilities(self, n_predecessors: np.ndarray) -> np.ndarray:
        if not self.n_bigrams:
            return np.ones(len(n_predecessors))
        uniform_mass = self.discount * self.counts.n_words / (self.counts.n_words + 1)
        return (
            (n_predecessors - self.discount).clip(0) + uniform_mass
        ) / self.n_bigrams

    def _path(self, shard: int, extension: str) -> str:
        return (
            f"{self.folder}/shards/{shard // 1000:05d}/{shard % 1000:03d}.{extension}"
        )


class _BlockNgrams:
    """The distinct trigrams and words of a block, sorted by shard.

    ``trigram_at`` maps each token to the index of the trigram centred on it. Trigrams are
    hash-partitioned by their first two words.
    """

    def __init__(self, ids: np.ndarray, n_shards: int) -> None:
        end_id = ids[0]
        next_ids = np.where(ids[1:] == end_id, end_id, np.roll(ids[1:], -1))
        self._shards = n_shards
        self._first, self._second, self._bigram_at = factorize_pairs(ids[:-1], ids[1:])
        hashes = (self._first * 0x2545F4914F6CDD1D + self._second) * 0x5851F42D4C957F2D
        self._targets = ((hashes.view(np.uint64) >> 32) * n_shards >> 32).view(np.int64)
        self._order = np.argsort(
            self._targets.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        ranks = np.empty_like(self._order)
        ranks[self._order] = np.arange(len(ranks))
        self._ranked, self._third, self.trigram_at = factorize_pairs(
            ranks[self._bigram_at], next_ids
        )

    def trigrams(self) -> list[np.ndarray]:
        """Return the shard and the three word ids of each trigram."""
        bigram_indices = self._order[self._ranked]
        return [
            self._targets[bigram_indices],
            self._first[bigram_indices],
            self._second[bigram_indices],
            self._third,
        ]

    def words(self) -> list[np.ndarray]:
        """Return each word's page id and row index, and the index of each token's previous word."""
        is_new_word = run_start_mask(self._first)
        ids = self._first[is_new_word]
        page_ids, row_indices, inverse = factorize_pairs(
            ids % self._shards, ids // self._shards
        )
        return [
            page_ids,
            row_indices,
            inverse[np.cumsum(is_new_word) - 1][self._bigram_at],
        ]


def _chunk_packed_rows(batches: Batches, *keys: str) -> Batches:
    """Split packed rows into bounded-size chunks, each with one value of ``target`` and ``keys``."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["payload"]).to_numpy())[:-1]
        columns = [
            batch[key].to_numpy(zero_copy_only=False) for key in ("target", *keys)
        ]
        yield from split_batch_by_keys(batch, *columns, starts // _CHUNK_BYTES)


def _sum_trigram_counts(batches: Batches) -> list[np.ndarray]:
    """Return sorted distinct trigrams as three columns, plus their counts summed over all blocks."""
    totals = [np.empty(0, np.int64)] * 4
    for chunk in _chunk_packed_rows(batches):
        first, second, third, counts = map(
            np.append, totals, unpack_rows(chunk["payload"], 4).T
        )
        first, second, bigram_indices = factorize_pairs(first, second)
        bigram_indices, third, inverse = factorize_pairs(bigram_indices, third)
        counts = np.bincount(inverse, counts).astype(np.int64)
        totals = [first[bigram_indices], second[bigram_indices], third, counts]
    return totals
