"""A compact trigram trie backed by Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level lists the words that follow each node of the parent level. Word ids are stored relative
to the last value of the previous context, so each level forms one monotonic sequence, as do its
pointers. Lookups run in batches directly on the memory-mapped file, without decompressing the
trie.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowsmith.llm import files
from rowsmith.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask

# Codes for probabilities 0 and 1, and the decoding table. Resolution is highest near 1.
IMPOSSIBLE, CERTAIN = 255, 0
_CODES_PER_ROOT = 64
PROBABILITIES = np.append(10 ** -np.square(np.arange(IMPOSSIBLE) / _CODES_PER_ROOT), 0)

_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Entry 8 * byte + n holds the position of the byte's n-th set bit (zero-based).
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTES, axis=1, kind="stable").ravel()
# Lookups run in chunks so that the intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 2**14


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Encode each positive probability as a one-byte code."""
    codes = np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _CODES_PER_ROOT)
    return codes.clip(max=IMPOSSIBLE - 1).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of the values are packed contiguously. The value at index i with high part h sets
    bit i + h of a separate bit vector.
    """

    def __init__(self, encoded: np.ndarray) -> None:
        self.encoded = encoded
        self._size, self._width, self._last, n_low_words = map(int, encoded[:4])
        self._lows = encoded[4 : 4 + n_low_words]
        self._highs = encoded[4 + n_low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence."""
        size = len(values)
        last = int(values[-1]) if len(values) else 0
        width = max(0, (last // max(1, size)).bit_length() - 1)
        low_bits = (values & (1 << width) - 1).astype(np.uint64)
        bit_offsets = np.arange(size) * width
        shifts = (bit_offsets & 63).view(np.uint64)
        lows = np.zeros(size * width // 64 + 2, np.uint64)
        np.add.at(lows, bit_offsets >> 6, low_bits << shifts)
        np.add.at(lows[1:], bit_offsets >> 6, low_bits >> 1 >> (63 - shifts))
        high_bits = np.zeros(((size + (last >> width)) // 64 + 1) * 64, bool)
        high_bits[(values >> width) + np.arange(size)] = True
        highs = np.packbits(high_bits, bitorder="little").view(np.uint64)
        return cls(
            np.concatenate([np.uint64([size, width, last, len(lows)]), lows, highs])
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._select(places, ones=True) - places) << self._width | self._low(
            places
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets, self._last) >> self._width
        low = targets - (high << self._width)
        # The h-th zero bit terminates the bucket of values with high part h.
        bucket_end = self._select(high, ones=False) - high
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        end = bucket_end.copy()
        active = np.flatnonzero(start < end)
        while len(active):
            lower, upper = start[active], end[active]
            middle = lower + upper >> 1
            too_low = self._low(middle) < low[active]
            start[active] = lower = np.where(too_low, middle + 1, lower)
            end[active] = upper = np.where(too_low, upper, middle)
            active = active[lower < upper]
        return start, (start < bucket_end) & (self._low(start) == low)

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = self._lows[word_indices] >> shifts | self._lows[1:][
            word_indices
        ] << 1 << (63 - shifts)
        return (bits & (1 << self._width) - 1).view(np.int64)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given ranks in the high bits."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._highs[word_indices] if ones else ~self._highs[word_indices]
        remaining = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        skipped_bits = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & (1 << half_width) - 1)
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            skipped_bits += in_upper_half * half_width
            words >>= in_upper_half * half_width
        offset_in_byte = _SELECT_IN_BYTE[(words & 255).view(np.int64) * 8 + remaining]
        return word_indices * 64 + skipped_bits + offset_in_byte


class _Level(NamedTuple):
    """One trie level. The children of parent n span ``pointers[n]`` up to ``pointers[n + 1]``."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, is_context_start: np.ndarray, words: np.ndarray) -> "_Level":
        pointers = np.append(np.flatnonzero(is_context_start), len(words))
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(words + bases.repeat(np.diff(pointers))),
        )

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node for each (context, word), or -1. Adjacent duplicates share one lookup."""
        is_new_query = run_start_mask(contexts, words)
        query_indices = np.flatnonzero(is_new_query)
        nodes = np.full(len(query_indices), -1)
        valid = np.flatnonzero(contexts[query_indices] >= 0)
        contexts = contexts[query_indices[valid]]
        words = words[query_indices[valid]]

        is_new_context = run_start_mask(contexts)
        parents = contexts[is_new_context]
        parent_indices = np.cumsum(is_new_context) - 1
        starts = self.pointers[parents]
        ends = self.pointers[parents + 1]
        bases = np.where(starts > 0, self.words[np.maximum(starts - 1, 0)] + 1, 0)
        positions, is_match = self.words.successor(bases[parent_indices] + words)
        nodes[valid] = np.where(
            is_match & (positions < ends[parent_indices]), positions, -1
        )
        return nodes[np.cumsum(is_new_query) - 1]


class TrigramTrie:
    """A three-level trie of word ids, with quantised values for bigrams and trigrams."""

    def __init__(self, levels: list[_Level], codes: list[np.ndarray]) -> None:
        self._levels = levels
        self._codes = codes

    @classmethod
    def of(
        cls,
        columns: list[np.ndarray],
        bigram: np.ndarray,
        backoff: np.ndarray,
        trigram: np.ndarray,
    ) -> "TrigramTrie":
        """Build a trie from three columns of sorted distinct trigrams and aligned probabilities."""
        levels = []
        is_context_start = np.arange(len(columns[0])) == 0
        for words in columns:
            is_node_start = is_context_start | run_start_mask(words)
            levels.append(
                _Level.of(is_context_start[is_node_start], words[is_node_start])
            )
            is_context_start = is_node_start
        return cls(levels, [quantise(values) for values in (bigram, backoff, trigram)])

    def write(self, path: str) -> None:
        """Write the encoded arrays to a single-row Arrow file."""
        arrays = [
            sequence.encoded for level in self._levels for sequence in level
        ] + self._codes
        batch = pa.record_batch(
            {str(i): to_list_array(array) for i, array in enumerate(arrays)}
        )
        with files.create(path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    @classmethod
    def open(cls, path: str) -> "TrigramTrie":
        """Memory-map a stored trie."""
        batch = pa.ipc.open_file(files.memory_map_file(path)).get_batch(0)
        arrays = [column.values.to_numpy() for column in batch.columns]
        sequences = list(map(EliasFano, arrays[:6]))
        return cls(list(map(_Level, sequences[::2], sequences[1::2])), arrays[6:])

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return three codes per trigram: its leading bigram, that bigram's backoff, and itself.

        N-grams missing from the trie get probability 0 and backoff 1.
        """
        codes = np.tile(np.uint8([IMPOSSIBLE, CERTAIN, IMPOSSIBLE]), (len(trigrams), 1))
        if not len(self._levels[0].words):
            return codes
        order = np.argsort(trigrams[:, 0] << 32 | trigrams[:, 1])
        for start in range(0, len(order), _CHUNK_SIZE):
            rows = order[start : start + _CHUNK_SIZE]
            first, second, third = trigrams.take(rows, axis=0).T
            unigram_nodes = self._levels[0].find(np.zeros(len(rows), np.int64), first)
            bigram_nodes = self._levels[1].find(unigram_nodes, second)
            trigram_nodes = self._levels[2].find(bigram_nodes, third)
            for column, nodes in enumerate([bigram_nodes, bigram_nodes, trigram_nodes]):
                found = np.flatnonzero(nodes >= 0)
                codes[rows[found], column] = self._codes[column][nodes[found]]
        return codes
