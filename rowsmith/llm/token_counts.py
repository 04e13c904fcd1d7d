"""Exact token counts for every prefix of a text, for BPE tokenizers with an end-of-word suffix.

Truncating a text changes how its last word is merged, so prefix counts cannot be derived from token
offsets. ``word_prefixes`` computes them by dynamic programming. Once the counts are stored,
truncation and token budget checks are plain column expressions that need no re-tokenization.
"""

import json
import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise, zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    get,
    least,
    lit,
    size,
    substring,
    transform,
    when,
)
from tokenizers import Regex, normalizers, pre_tokenizers

from rowsmith.llm.arrays import (
    to_binary_array,
    to_list_array,
    chunk_by_weight,
    lengths_to_offsets,
    run_start_mask,
)
from rowsmith.llm.documents import AliasedDocuments
from rowsmith.llm.runtime import repartition_small_input, ship_library
from rowsmith.llm.word_prefixes import WordPrefixes

# The pre-tokenizer splits text into contractions, letter runs, single digits and symbol runs.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPLIT_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNSEEN, _SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)
# The only character that expands to two code points when lowercased.
_DOTTED_CAPITAL_I = ord("İ")
_CHARACTERS_PER_BATCH = 6 * 2**20


def with_prefix_counts(
    documents: DataFrame, tokenizer_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add a ``prefixes`` struct in which ``counts[n]`` is the token count of ``text[:n]``.

    Its ``text`` field is the NFC-normalized text that the tokenizer reads. Null and empty texts get
    the counts ``[0]``. A special token counts as one token only once it is complete. The counts
    take four bytes per character, and run time is linear in word length, even for very long words.
    """
    spark = documents.sparkSession
    ship_library(spark)
    counter = spark.sparkContext.broadcast(PrefixCounter.from_file(tokenizer_path))

    @arrow_udf("struct<text: string, counts: array<int>>")
    def count_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunk_by_weight(
                (text.as_py() for text in batch), len, _CHARACTERS_PER_BATCH
            ):
                normalized, counts = zip(
                    *counter.value.count_prefixes(texts), strict=True
                )
                offsets = lengths_to_offsets(np.fromiter(map(len, counts), np.int64))
                fields = [
                    pa.array(normalized),
                    to_list_array(np.concatenate(counts), offsets),
                ]
                yield pa.StructArray.from_arrays(fields, ["text", "counts"])

    aliased_docs = AliasedDocuments(repartition_small_input(documents), text_column)
    return aliased_docs.restore(
        aliased_docs.rows, prefixes=count_prefixes(aliased_docs.text)
    )


def token_count(prefixes: Column, prefix_length: Column | int | None = None) -> Column:
    """Return the token count of the first ``prefix_length`` characters (default: whole text)."""
    text_length = size(prefixes["counts"]) - 1
    index = (
        text_length if prefix_length is None else least(lit(prefix_length), text_length)
    )
    return get(prefixes["counts"], index.cast("int")).cast("long")


def truncate(prefixes: Column, max_tokens: Column | int) -> Column:
    """Return the longest prefix within ``max_tokens``. A longer prefix can have fewer tokens."""
    lengths = transform(
        prefixes["counts"], lambda count, length: when(count <= max_tokens, length)
    )
    return substring(prefixes["text"], 1, array_max(lengths))


class PrefixCounter:
    """Counts tokens per prefix for a ``tokenizers`` config that lowercases and drops whitespace."""

    def __init__(self, config: dict) -> None:
        suffix = config["model"].get("end_of_word_suffix")
        steps = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        has_split_pattern = json.dumps(_SPLIT_PATTERN) in json.dumps(
            config["pre_tokenizer"]
        )
        if not (
            suffix and has_split_pattern and steps == ["NFC", "Replace", "Lowercase"]
        ):
            raise ValueError(
                "Expected a lower-casing BPE tokenizer with an end-of-word suffix"
            )
        special_tokens = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._special = re.compile(f"({'|'.join(special_tokens) or '(?!)'})")
        self._words = WordPrefixes(config["model"]["merges"], suffix)
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    @classmethod
    def from_file(cls, path: str | Path) -> "PrefixCounter":
        return cls(json.loads(Path(path).read_bytes()))

    def count_prefixes(self, texts: Sequence[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each NFC-normalized text and its prefix token counts, starting at length 0."""
        split_texts = list(map(self._around_specials, texts))
        # A special token is treated as plain text until its last character.
        deltas = self._steps(
            [plain + special[:-1] for parts in split_texts for plain, special in parts]
        )
        for parts in split_texts:
            counts, base_count = [], 0
            for plain, _ in parts:
                counts.append(next(deltas).cumsum(dtype=np.int32) + base_count)
                base_count = counts[-1][len(plain)] + 1
            yield "".join(map("".join, parts)), np.concatenate(counts)

    def _around_specials(self, text: str) -> list[tuple[str, str]]:
        """Split text into pairs of NFC-normalized plain text and the special token after it."""
        parts = self._special.split(text)
        return list(
            zip_longest(map(_normalize_nfc, parts[::2]), parts[1::2], fillvalue="")
        )

    def _steps(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Return the per-character token count deltas of each plain text, with a leading 0.

        No token spans a space, so each distinct space-delimited chunk is counted only once.
        """
        chunks = (
            pc.split_pattern(pa.array(texts, pa.string()), " ")
            .flatten()
            .dictionary_encode()
        )
        joined = " " + pc.binary_join(to_list_array(chunks.dictionary), " ")[0].as_py()
        deltas = np.diff(self._running_counts(joined), prepend=0).astype(np.int32)
        chunk_offsets = lengths_to_offsets(
            pc.utf8_length(chunks.dictionary).to_numpy() + 1
        )
        chunk_deltas = to_binary_array(deltas, chunk_offsets * deltas.itemsize).take(
            chunks.indices
        )
        text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        flat_deltas = np.frombuffer(
            chunk_deltas.buffers()[2], np.int32, text_offsets[-1]
        )
        return (flat_deltas[start:end] for start, end in pairwise(text_offsets))

    def _running_counts(self, text: str) -> np.ndarray:
        """Return the token count after each character of a plain text."""
        lowered = normalizers.Lowercase().normalize_str(text)
        char_classes = self._kinds_of(_code_points(lowered))
        is_word_start = np.append(
            run_start_mask(char_classes) | (char_classes == _DIGIT), True
        )
        matches = re.finditer(_CONTRACTIONS, lowered)
        contractions = [
            match.span() for match in matches if is_word_start[match.start()]
        ]
        for start, end in contractions:
            is_word_start[start + 1], is_word_start[end] = False, True

        utf8_bytes = np.frombuffer(lowered.encode(), np.uint8)
        byte_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        bounds = np.flatnonzero(is_word_start)
        word_idx = np.flatnonzero(char_classes[bounds[:-1]] != _SPACE)
        starts = byte_offsets[bounds[word_idx]]
        ends = byte_offsets[bounds[word_idx + 1]]
        counts_in_word = self._words.count(utf8_bytes, starts, ends)[
            byte_offsets[1:] - 1
        ]
        # A longer contraction truncated after one letter is two tokens: apostrophe and letter.
        counts_in_word[
            [start + 1 for start, end in contractions if end - start > 2]
        ] = 2
        counts = (
            lengths_to_offsets(counts_in_word[bounds[1:] - 1])[:-1].repeat(
                np.diff(bounds)
            )
            + counts_in_word
        )
        if len(lowered) == len(text):
            return counts
        return counts[np.cumsum(1 + (_code_points(text) == _DOTTED_CAPITAL_I)) - 1]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, using ``tokenizers`` on cache misses as Unicode versions differ."""
        class_by_starts = {(0, 2): _LETTER, (0, 1, 2): _DIGIT, (0, 1): _SYMBOL}
        splitter = pre_tokenizers.Split(Regex(_SPLIT_PATTERN), "removed", invert=True)
        for code in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            starts, ends = zip(
                *[span for _, span in splitter.pre_tokenize_str(f"a{chr(code)}!")]
            )
            self._kinds[code] = (
                class_by_starts[starts] if ends[0] == starts[1] else _SPACE
            )
        return self._kinds[code_points]


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
