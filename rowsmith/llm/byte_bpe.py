"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

A word's byte substrings are looked up in a literal rank map, and the matching merges are applied in
rank order. Frequent words are encoded once and cached. Arrow pretokenizes the texts and replaces
those words with their cached token ids, which avoids shuffling the corpus.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    flatten,
    get,
    least,
    length,
    lit,
    replace,
    sequence,
    sort_array,
    split,
    substring,
    transform,
    translate,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from rowsmith.functions.evaluation import evaluate_once
from rowsmith.llm import files
from rowsmith.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from rowsmith.llm.documents import AliasedDocuments, concat_bytes
from rowsmith.llm.runtime import (
    repartition_small_input,
    save_step,
    compute_shard_count,
    ship_library,
)
from rowsmith.sources.storage import scratch_dir

# Pretokenization pattern: splits text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"))
# Latin letters with an optional leading space, which the split pattern always matches as one word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_CHUNK_BYTES = 2**23
_MAX_SHARED_BYTES = 64
_SPARK_HASH_SEED = 42
# During merging, each token is one character whose code point is this offset plus the token id.
_FIRST_SYMBOL = 0x10000


class ByteBpe:
    """A BPE tokenizer defined by a map from byte pieces to ranks. The rank is also the token id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        symbols = {piece: chr(_FIRST_SYMBOL + rank) for piece, rank in ranks.items()}
        # Spark map lookups are linear scans, so the rank map is an array of small hash buckets.
        # Each value is the merged token followed by its merge pair, so values sort by rank.
        self._mask = 2 ** len(ranks).bit_length() - 1
        buckets = [{} for _ in range(self._mask + 1)]
        pieces = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
            if len(piece) > 1:
                pair = "".join(symbols[part] for part in _halves(piece, ranks))
                bucket = xxh64_intdigest(piece, _SPARK_HASH_SEED) & self._mask
                buckets[bucket][piece] = symbols[piece] + pair
        self._longest_piece = max(map(len, ranks))
        self._byte_symbols = "".join(symbols[bytes([byte])] for byte in range(256))
        bucket_maps = [bucket or None for bucket in buckets]
        self._rank_map = to_list_array(
            pa.array(bucket_maps, pa.map_(pa.binary(), pa.string()))
        )
        self._pieces = to_list_array(pa.array(pieces, pa.binary()))

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has a base64 piece and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(piece): int(rank) for piece, rank in lines})

    def encode(
        self,
        documents: DataFrame,
        text_column: str = "text",
        shared_words: int = 2_000_000,
    ) -> DataFrame:
        """Tokenize the text column and add ``token_ids``.

        Null and empty texts have no tokens, and special tokens are treated as plain text.

        Words that repeat in the corpus are encoded once and cached in a lookup table that every
        task reads. ``shared_words`` caps the table's row count, at about 35 bytes per word.
        Uncached words are encoded inline, which produces the same ids.
        """
        ship_library(documents.sparkSession)
        table = AliasedDocuments(repartition_small_input(documents), text_column)
        cache_path = self._fold_recurring(
            table.rows.select(table.text.alias("text")), shared_words
        )

        @arrow_udf("struct<known: array<array<int>>, rare: array<string>>")
        def lookup_cached_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_cache = files.read_parquet(cache_path)
            for batch in batches:
                yield from (
                    _split_on_rare_words(texts, word_cache)
                    for texts in _chunk_texts(batch)
                )

        def append_word_ids(cached_ids: Column, word: Column) -> Column:
            return array(
                cached_ids, coalesce(self._fold(word, col("literal")), array())
            )

        df = table.rows.withColumn(
            "parts", evaluate_once(lookup_cached_ids(table.text))
        )
        # Flatten outside the lambda so that generated code copies the ids without boxing them.
        token_ids = flatten(
            flatten(zip_with("parts.known", "parts.rare", append_word_ids))
        )
        return table.restore(_with_literal(df, self._rank_map), token_ids=token_ids)

    def decode(self, documents: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add the ``decoded`` bytes. Null input returns null; null or unknown ids are skipped."""
        table = AliasedDocuments(documents, ids_column)
        df = table.rows.withColumn("ids", evaluate_once(table[ids_column]))
        pieces = transform("ids", lambda token_id: get("literal", token_id))
        # Cast the pieces to strings so they can be concatenated without being copied first.
        df = _with_literal(df, self._pieces, "array<string>")
        return table.restore(df, decoded=concat_bytes(pieces))

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Encode a word as token ids. Each step applies one merge to all occurrences of its pair.

        The cost for a very long word is therefore O(length * distinct merges) rather than
        quadratic in its length.
        """

        def apply_merge(tokens: Column, merge: Column) -> Column:
            return replace(tokens, substring(merge, 2, 2), substring(merge, 1, 1))

        def to_token_ids(tokens: Column) -> Column:
            return transform(
                split(tokens, ""), lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL
            )

        word_bytes = word.cast("binary")
        all_bytes = bytes(range(256)).decode("latin-1")
        unmerged = translate(
            F.decode(word_bytes, "ISO-8859-1"), all_bytes, self._byte_symbols
        )
        # Bind the word to a lambda variable so it is copied from its row once, not once per byte.
        merges = transform(
            array(word_bytes), lambda x: self._ranked_merges(x, rank_map)
        )[0]
        return aggregate(merges, unmerged, apply_merge, to_token_ids)

    def _ranked_merges(self, word_bytes: Column, rank_map: Column) -> Column:
        """Return the distinct merges whose piece occurs in ``word_bytes``, lowest rank first."""

        def lookup_merge(piece: Column) -> Column:
            return rank_map[xxhash64(piece).bitwiseAND(self._mask)][piece]

        def find_merges_at(start: Column) -> Column:
            count = least(length(word_bytes) - start, lit(self._longest_piece - 1))
            starts = array_repeat(start, count)
            pieces = transform(
                starts, lambda pos, index: substring(word_bytes, pos, index + 2)
            )
            return array_compact(transform(pieces, lookup_merge))

        merges = transform(sequence(lit(1), length(word_bytes)), find_merges_at)
        return sort_array(array_distinct(flatten(merges)))

    def _fold_recurring(self, texts: DataFrame, max_words: int) -> str:
        """Write ``word`` and ``ids`` for the most frequent repeated words, and return the path."""
        spark = texts.sparkSession
        partial_counts_df = texts.mapInArrow(_count_words, "word string, count long")
        word_counts_df = partial_counts_df.groupBy("word").agg(
            F.sum("count").alias("uses")
        )
        repeated_df = save_step(word_counts_df.filter("uses > 1"), "words")
        # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct frequencies.
        histogram = sorted(repeated_df.groupBy("uses").count().collect(), reverse=True)
        num_selected, frequency_cutoff = 0, 1
        for frequency, num_words in histogram:
            if num_selected + num_words > max_words:
                frequency_cutoff = frequency
                break
            num_selected += num_words
        frequent_df = repeated_df.filter(col("uses") > frequency_cutoff)
        sharded_df = frequent_df.repartition(
            compute_shard_count(spark, num_selected, 100_000)
        )
        cache_dir = scratch_dir(spark, "shared")
        ids = self._fold(col("word"), col("literal")).alias("ids")
        save_step(
            _with_literal(sharded_df, self._rank_map).select("word", ids),
            "ids",
            cache_dir,
        )
        return f"{cache_dir}/ids"


def _halves(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the merge pair for ``piece`` by applying all lower-ranked merges to its bytes.

    Every token must have such a pair so that each merge can be applied once, in rank order.
    """
    rank = ranks[piece]
    parts = [piece[index : index + 1] for index in range(len(piece))]
    while len(parts) > 2:
        pair_ranks = [ranks.get(left + right, rank) for left, right in pairwise(parts)]
        if min(pair_ranks) >= rank:
            raise ValueError(
                f"Token {rank} is not the merge of two tokens of better rank"
            )
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _with_literal(
    df: DataFrame, value: pa.Array, data_type: str | None = None
) -> DataFrame:
    """Add a large constant as the column ``literal``, for the next projection to reference once.

    An inline literal would be printed in every query plan string; a scalar subquery over a one-row
    table is not. Spark inlines the column at its only reference, so it is not stored per row.
    """
    literal_df = df.sparkSession.createDataFrame(pa.table({"value": value}))
    literal_df = (
        literal_df.select(col("value").cast(data_type)) if data_type else literal_df
    )
    return df.withColumn("literal", literal_df.scalar())


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    chunk_ids = offsets[:-1] * (offsets[-1] // _CHUNK_BYTES + 1) // max(1, offsets[-1])
    bounds = [*np.flatnonzero(run_start_mask(chunk_ids)), len(texts)]
    return (texts[start:end] for start, end in pairwise(bounds))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct words, and each text as a list of dictionary indices.

    The texts are first split into chunks, so the regex runs only once per distinct chunk.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = _find_safe_word_boundaries(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
    chunk_words = _extract_words(chunks.dictionary)
    words = chunk_words.values.dictionary_encode()
    word_indices = to_list_array(words.indices, chunk_words.offsets.to_numpy()).take(
        chunks.indices
    )
    offsets = word_indices.offsets.to_numpy()[
        np.searchsorted(chunk_offsets, text_offsets)
    ]
    return words.dictionary, to_list_array(word_indices.values, offsets)


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that start a word regardless of the wider context.

    A space or line feed followed by non-whitespace starts a word, and such a line feed is a word
    by itself. An ASCII non-letter that follows a letter also starts a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_offsets = space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]
    is_boundary[space_offsets] = True
    is_boundary[space_offsets[data[space_offsets] == ord("\n")] + 1] = True
    lowercase = data | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def _extract_words(chunks: pa.Array) -> pa.ListArray:
    """Return the split pattern's matches for each chunk. Most chunks are a single plain word."""
    is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(False)
    plain = chunks.filter(is_plain)
    unmatched = chunks.filter(~is_plain)
    words = list(map(regex.compile(SPLIT_PATTERN).findall, unmatched.to_numpy(False)))
    lists = [
        to_list_array(plain, np.arange(len(plain) + 1)),
        pa.array(words, pa.list_(pa.string())),
    ]
    indices = (
        np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)) - 1
    )
    return pa.concat_arrays(lists).take(indices)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.concat_tables(
            pa.table(
                {"word": words, "count": np.bincount(word_indices.values.to_numpy())}
            )
            for words, word_indices in map(_pretokenize, _chunk_texts(batch["text"]))
        )
        totals = counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        cacheable = totals.filter(
            pc.less_equal(pc.binary_length(totals["word"]), _MAX_SHARED_BYTES)
        )
        yield from cacheable.rename_columns({"count_sum": "count"}).to_batches()


def _split_on_rare_words(texts: pa.Array, word_cache: pa.Table) -> pa.StructArray:
    """Split each text into uncached words (``rare``) and runs of cached token ids (``known``).

    There is one run before each rare word and one after the last.
    """
    words, word_indices = _pretokenize(texts)
    matches = pc.index_in(word_cache["word"], words)
    ids = word_cache["ids"].filter(pc.is_valid(matches)).combine_chunks()
    word_to_row = np.full(len(words), -1, np.int32)
    word_to_row[matches.drop_null().to_numpy()] = np.arange(len(ids))

    cache_rows = word_to_row[word_indices.values.to_numpy()]
    cached_ids = ids.take(pa.array(cache_rows, mask=cache_rows < 0))
    rare_indices = np.flatnonzero(cache_rows < 0)
    text_offsets = word_indices.offsets.to_numpy()
    rare_offsets = np.searchsorted(rare_indices, text_offsets)
    run_offsets = cached_ids.offsets.to_numpy()[
        np.insert(rare_indices, rare_offsets, text_offsets)
    ]
    runs = to_list_array(cached_ids.values, run_offsets)
    fields = [
        to_list_array(runs, rare_offsets + np.arange(len(rare_offsets))),
        to_list_array(words.take(word_indices.values.take(rare_indices)), rare_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["known", "rare"])
