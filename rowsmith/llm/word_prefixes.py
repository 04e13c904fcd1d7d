"""Compute the BPE token count of every prefix of a word using dynamic programming.

The encoding of a prefix is the encoding of a shorter prefix plus one token: the only token ending
there that would not merge with the preceding token. Word-final tokens have a separate vocabulary,
so each prefix is solved twice: once as the start of a longer word and once as a complete word.
"""

from itertools import count

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

# Root nodes of the two reversed-token tries: non-final tokens and word-final tokens.
_GOES_ON, _ENDS = 0, 1
# Merged tokens get IDs in merge order, after the non-final and word-final forms of each byte.
_FIRST_MERGED_ID = 512
# Words up to this length are vectorized, one byte per step; longer words are processed individually.
_SHORT_LENGTH = 128


class WordPrefixes:
    """Merge lookup tables for a byte-level ``tokenizers`` model with an end-of-word suffix."""

    def __init__(self, merges: list, suffix: str) -> None:
        symbols = sorted(ByteLevel.alphabet())
        remapped_symbols = (symbol for symbol in symbols if ord(symbol) > 255)
        byte_symbols = [
            chr(byte) if chr(byte) in symbols else next(remapped_symbols)
            for byte in range(256)
        ]
        vocab = dict(
            zip([*byte_symbols, *[symbol + suffix for symbol in byte_symbols]], count())
        )
        self._merged: dict[int, int] = {}
        self._halves = [(0, 0)] * _FIRST_MERGED_ID
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab.get(left), vocab.get(right)
            # A merge is unreachable if an earlier merge always applies across the pair's boundary.
            if None not in pair and self._stays_apart(*pair):
                token_id = vocab[left + right] = len(self._halves)
                self._merged[pair[0] << 32 | pair[1]] = token_id
                self._halves.append(pair)

        symbol_to_byte = dict(zip(byte_symbols, count()))
        self._children: dict[int, int] = {}
        self._token_at = [-1, -1]
        for token, token_id in vocab.items():
            node = _ENDS if token.endswith(suffix) else _GOES_ON
            for symbol in reversed(token.removesuffix(suffix)):
                node = self._children.setdefault(
                    node << 8 | symbol_to_byte[symbol], len(self._token_at)
                )
                if node == len(self._token_at):
                    self._token_at.append(-1)
            self._token_at[node] = token_id
        self._merge_index, self._child_index = pd.Index(self._merged), pd.Index(
            self._children
        )
        self._token_array, self._half_arrays = (
            np.array(self._token_at),
            np.array(self._halves).T,
        )

    def count(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return, per byte, the token count of its word if it ended there, or 0 outside words."""
        last_tokens, nonfinal_counts, final_counts = (
            np.zeros(len(data), dtype) for dtype in (np.int64, *[np.int32] * 2)
        )
        is_long = ends - starts > _SHORT_LENGTH
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            final_counts[start:end] = self._count_one(data[start:end].tobytes())

        offsets = starts[~is_long]
        ends = ends[~is_long]
        depth = 1
        prefix_ids = np.zeros(len(offsets), np.int64)
        while len(offsets):
            unique_prefixes, prefix_ids = np.unique(
                prefix_ids << 8 | data[offsets], return_inverse=True
            )
            prefix_offsets = np.empty_like(unique_prefixes)
            prefix_offsets[prefix_ids] = offsets
            for root, counts in ((_ENDS, final_counts), (_GOES_ON, nonfinal_counts)):
                tokens, lengths = self._last_tokens(
                    data, last_tokens, prefix_offsets, depth, root
                )
                previous_counts = np.where(
                    lengths < depth, nonfinal_counts[prefix_offsets - lengths], 0
                )
                counts[offsets] = previous_counts[prefix_ids] + 1
            last_tokens[offsets] = tokens[prefix_ids]
            remaining = np.flatnonzero(offsets + 1 < ends)
            offsets = offsets[remaining] + 1
            ends = ends[remaining]
            prefix_ids = prefix_ids[remaining]
            depth += 1
        return final_counts

    def _count_one(self, word: bytes) -> list[int]:
        last_tokens = [0]
        nonfinal_counts = [0]
        final_counts = []
        for end in range(1, len(word) + 1):
            for node, counts in ((_ENDS, final_counts), (_GOES_ON, nonfinal_counts)):
                for start in reversed(range(end)):
                    node = self._children[node << 8 | word[start]]
                    token = self._token_at[node]
                    if token >= 0 and (
                        start == 0 or self._stays_apart(last_tokens[start], token)
                    ):
                        break
                counts.append(nonfinal_counts[start] + 1)
            last_tokens.append(token)
        return final_counts

    def _stays_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have a
        merge that precedes the one just undone. Ties are resolved in favour of the leftmost merge.
        """
        limit = len(self._halves)
        while self._merged.get(left << 32 | right, limit) >= limit:
            if max(left, right) < _FIRST_MERGED_ID:
                return True
            if left > right:
                limit, left = left, self._halves[left][1]
            else:
                limit, right = right + 1, self._halves[right][0]
        return False

    def _last_tokens(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        offsets: np.ndarray,
        depth: int,
        root: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the inner loop of ``_count_one``, vectorized over prefixes of ``depth`` bytes."""
        tokens = np.empty_like(offsets)
        lengths = np.empty_like(offsets)
        pending = np.arange(len(offsets))
        nodes = np.full(len(offsets), root)
        length = 1
        while len(pending):
            nodes = self._child_index.get_indexer(nodes << 8 | data[offsets]) + 2
            candidates = self._token_array[nodes]
            is_valid = candidates >= 0
            if length < depth:
                is_valid[is_valid.copy()] = self._stay_apart(
                    last_tokens[offsets[is_valid] - 1], candidates[is_valid]
                )
            tokens[pending], lengths[pending] = candidates, length
            remaining = np.flatnonzero(~is_valid)
            pending = pending[remaining]
            nodes = nodes[remaining]
            offsets = offsets[remaining] - 1
            length += 1
        return tokens, lengths

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Run a vectorized ``_stays_apart`` check, evaluating each distinct pair once."""
        pair_ids, pairs = pd.factorize(left << 32 | right)
        left = pairs >> 32
        right = pairs & 2**32 - 1
        limit = len(self._halves)
        is_valid = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            merge_ranks = self._merge_index.get_indexer(left << 32 | right)
            is_valid[pending] = still_valid = (merge_ranks < 0) | (
                merge_ranks + _FIRST_MERGED_ID >= limit
            )
            remaining = np.flatnonzero(
                still_valid & (np.maximum(left, right) >= _FIRST_MERGED_ID)
            )
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            undo_left = left > right
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._half_arrays[1][left], left)
            right = np.where(undo_left, right, self._half_arrays[0][right])
        return is_valid[pair_ids]
