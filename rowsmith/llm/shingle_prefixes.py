"""Sort each text's word shingles by document frequency, and choose its prefix for filtering.

Texts are processed in blocks. Each block shuffles 4-byte fingerprints of its distinct shingles to
hash buckets for counting, and receives totals only for those that occur in more than one text. Most
occur only once, so a text with no near duplicate is pruned without shuffling a row per shingle.
Fingerprint collisions only overestimate frequencies, which does not affect correctness.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rowsmith.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    run_start_mask,
    iter_rows,
)
from rowsmith.llm.runtime import save_step, compute_shard_count, ship_library

_BLOCK_BYTES = 2**23
_MAX_BLOCK_ROWS = 50_000
_MAX_MATCHES = 8
_COUNTS_SCHEMA = "block long, bucket long, fingerprints array<int>, counts array<int>"
_PROFILE_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "matches": pa.int64(),
        "typicality": pa.float64(),
    }
)


def profile_texts(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute and save a profile of each distinct text, including its shingle set ``size``.

    Texts that could have a near duplicate also get:

    * ``shared``: the ``n_shared`` shingles that also occur in other texts, rarest first;
    * ``prefix`` and ``matches``: the prefixes of two similar texts overlap by at least the smaller
      of their two ``matches`` values;
    * ``typicality``: the mean log frequency of the shingles, highest at the centre of a cluster.
    """
    spark = texts.sparkSession
    ship_library(spark)
    n_texts, n_bytes = texts.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    buckets = compute_shard_count(spark, n_bytes, _BLOCK_BYTES)
    # Consecutive ids are stored together, in an order that mixes long and short texts.
    rows_per_block = min(_MAX_BLOCK_ROWS, _BLOCK_BYTES * n_texts // (n_bytes + 1) + 1)
    blocks = texts.select(
        expr(f"text_id div {rows_per_block}").alias("block"), "text_id", "content"
    )
    count_shingles = partial(
        _count_in_blocks, shingle_words=shingle_words, buckets=buckets
    )
    totals = (
        blocks.mapInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )

    def profile_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        frequency_lookup = _ShingleFrequencies(counts, buckets)
        rows = [
            {"text_id": text_id}
            | _profile(
                shingle_set(content, shingle_words),
                frequency_lookup,
                threshold,
                n_texts,
            )
            for text_id, content in iter_rows(block.to_batches(), "text_id", "content")
        ]
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    cogrouped = blocks.groupBy("block").cogroup(
        save_step(totals, "frequencies").groupBy("block")
    )
    return save_step(
        cogrouped.applyInArrow(profile_block, from_arrow_schema(_PROFILE_SCHEMA)),
        "profiles",
    )


def shingle_set(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, content.lower().split()), np.uint64
    )
    n_shingles = max(1, len(word_hashes) - shingle_words + 1)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
        hashes += word_hashes[offset : offset + n_shingles]
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def choose_min_prefix_matches(
    frequencies: np.ndarray, min_overlap: int, n_texts: int
) -> int:
    """Choose the number of required prefix matches that minimizes the estimated cost for a text.

    Each extra match extends the prefix by one shingle. ``frequencies`` covers the text's shared
    shingles, rarest first, of which a near duplicate contains at least ``min_overlap``. All
    candidates are compared by prefix, and those that pass are compared on all shingles.
    Random matches with another text are assumed to be Poisson distributed.
    """
    min_prefix_length = len(frequencies) - min_overlap + 1
    max_prefix_length = min_prefix_length + min(_MAX_MATCHES, min_overlap) - 1
    rates = (
        np.cumsum(frequencies[:max_prefix_length] - 1)[min_prefix_length - 1 :]
        / n_texts
    ).tolist()

    def estimate_pass_rate(n_matches: int) -> float:
        rate = rates[n_matches - 1]
        return 1 - math.exp(-rate) * sum(
            rate**n / math.factorial(n) for n in range(n_matches)
        )

    def estimate_cost(n_matches: int) -> float:
        return estimate_pass_rate(1) * (
            min_prefix_length + n_matches - 1
        ) + estimate_pass_rate(n_matches) * len(frequencies)

    return min(range(1, len(rates) + 1), key=estimate_cost)


class _ShingleFrequencies:
    """Lookup table of corpus-wide document frequencies for the shingles in one block."""

    def __init__(self, counts: pa.Table, buckets: int) -> None:
        lengths = pc.list_value_length(counts["counts"]).to_numpy()
        keys = counts["bucket"].to_numpy().repeat(lengths) << 31 | flatten_lists(
            counts["fingerprints"]
        )
        order = np.argsort(keys)
        # Append a sentinel larger than any key so searchsorted always returns a valid index.
        self._keys = np.append(keys[order], buckets << 31)
        self._counts = np.append(flatten_lists(counts["counts"])[order], 1)
        self._buckets = buckets

    def of(self, shingles: np.ndarray) -> np.ndarray:
        keys = _counting_keys(shingles, self._buckets)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)


def _profile(
    shingles: np.ndarray,
    frequency_lookup: _ShingleFrequencies,
    threshold: Fraction,
    n_texts: int,
) -> dict:
    frequencies = frequency_lookup.of(shingles)
    n_shared = int(np.count_nonzero(frequencies > 1))
    min_overlap = math.ceil(threshold * len(shingles))
    if n_shared < max(1, min_overlap):
        return {"size": len(shingles)}
    rarest_first = np.argsort(frequencies, kind="stable")[-n_shared:]
    shared = shingles[rarest_first].view(np.int64)
    min_matches = choose_min_prefix_matches(
        frequencies[rarest_first], min_overlap, n_texts
    )
    return {
        "size": len(shingles),
        "shared": shared,
        "prefix": shared[: n_shared - min_overlap + min_matches],
        "n_shared": n_shared,
        "matches": min_matches,
        "typicality": np.log(frequencies).mean(),
    }


def _counting_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each shingle's bucket (high bits) and 31-bit fingerprint (low bits) into one key."""
    return ((shingles >> 32) * buckets >> 32 << 31 | shingles & 2**31 - 1).view(
        np.int64
    )


def _count_in_blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for block_id, rows in groupby(
        iter_rows(batches, "block", "content"), itemgetter(0)
    ):
        shingles = np.concatenate(
            [shingle_set(content, shingle_words) for _, content in rows]
        )
        keys, counts = np.unique(_counting_keys(shingles, buckets), return_counts=True)
        starts = np.flatnonzero(run_start_mask(keys >> 31))
        offsets = np.append(starts, len(keys))
        yield pa.record_batch(
            {
                "block": np.full(len(starts), block_id),
                "bucket": keys[starts] >> 31,
                "fingerprints": to_list_array(
                    (keys & 2**31 - 1).astype(np.int32), offsets
                ),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return, per block, the corpus-wide counts of its fingerprints that occur more than once."""
    fingerprints = flatten_lists(bucket["fingerprints"])
    _, inverse = np.unique(fingerprints, return_inverse=True)
    sums = np.bincount(inverse, flatten_lists(bucket["counts"]))
    totals = sums.clip(max=2**31 - 1).astype(np.int32)[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        shared_indices,
        lengths_to_offsets(pc.list_value_length(bucket["counts"]).to_numpy()),
    )
    columns = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "fingerprints": to_list_array(fingerprints[shared_indices], offsets),
        "counts": to_list_array(totals[shared_indices], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
