"""Exact substring deduplication with a sharded suffix array.

Each window of ``min_length`` bytes has an anchor (minimizer): the minimum hash of its shorter
substrings. The corpus is split into segments, one per run of windows that share an occurrence of
their anchor. Equal windows have equal anchors, so partitioning by anchor co-locates all matches.
A segment whose anchor occurs only once cannot match, so its content is never shuffled. Identical
segments are deduplicated and weighted by their count. ``burrows_wheeler`` finds the repeats in each
shard. All windows of a segment overlap, so its repeated windows cover one contiguous range.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowsmith.llm import burrows_wheeler
from rowsmith.llm.arrays import (
    chunk_by_weight,
    lengths_to_offsets,
    run_start_mask,
    iter_rows,
)
from rowsmith.llm.documents import AliasedDocuments, concat_bytes
from rowsmith.llm.runtime import save_step, ship_library
from rowsmith.operators.skew import lookup_join

# Long texts are scanned this many windows at a time.
_STRIDE = 2**14
_SHARD_BYTES = 2**19
_MAX_ANCHOR_BYTES = burrows_wheeler.MAX_BYTES - _SHARD_BYTES
_SEGMENTS = pa.schema(
    [(name, pa.int64()) for name in ("text_id", "copies", "anchor", "uses")]
    + [("start", pa.int32()), ("length", pa.int32()), ("digest", pa.binary())]
)
_RANGES = pa.schema(
    [("text_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)
_SPANS = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    text_column: str = "text",
    min_length: int = 400,
    anchor_bytes: int = _MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without those spans.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere,
    in the same row or another. Every occurrence is removed, so duplicate rows lose all their text,
    while nothing is removed from null, empty or short texts. Spans are maximal, zero-based and
    end-exclusive. They may split a multi-byte character, so ``kept_bytes`` is binary.

    ``anchor_bytes`` limits the bytes sent to a task for one anchor. It does not affect the result.
    """
    if not 0 < min_length <= _STRIDE or anchor_bytes > _MAX_ANCHOR_BYTES:
        raise ValueError(
            f"min_length is 1 to {_STRIDE}, anchor_bytes at most {_MAX_ANCHOR_BYTES}"
        )
    ship_library(documents.sparkSession)
    aliased_docs = AliasedDocuments(documents, text_column)
    texts = aliased_docs.distinct_texts()
    ranges = _find_repeated_ranges(
        texts, min_length, _anchor_lengths(min_length), anchor_bytes
    )
    spans = (
        _merged(ranges)
        .join(texts.select("text_id", "key"), "text_id")
        .select("key", "spans")
    )
    removed_spans = coalesce("spans", array().cast(_SPANS))
    return aliased_docs.restore(
        aliased_docs.joined_with(save_step(spans, "spans")),
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(aliased_docs.text, removed_spans),
    )


def _anchor_lengths(min_length: int) -> list[int]:
    """Return anchor lengths up to the window size, spaced to keep each re-split's fan-out low."""
    lengths = [max(1, min_length // 4)]
    while lengths[-1] < min_length:
        lengths.append(min_length - (min_length - lengths[-1]) // 6)
    return lengths


def _find_repeated_ranges(
    texts: DataFrame, min_length: int, anchor_lengths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Return the overlapping byte ranges ``(text_id, start, end)`` covered by repeated windows.

    A line that appears in many different contexts skews its anchor. Segments of skewed anchors are
    split recursively with longer anchors, ending with whole windows, which cannot be skewed.
    """
    anchor_length, *longer_lengths = anchor_lengths
    split_fn = partial(
        _split_into_segments, min_length=min_length, anchor_length=anchor_length
    )
    contents = texts.select("text_id", "copies", "content")
    segments = save_step(
        contents.mapInArrow(split_fn, from_arrow_schema(_SEGMENTS)), "segments"
    )
    counts = segments.groupBy("anchor").agg(F.sum("uses").alias("uses"))
    matched_segments = lookup_join(
        segments, counts.where("uses > 1").select("anchor"), "anchor"
    )
    candidates = save_step(matched_segments, "candidates")
    deduped = _store_distinct_segments(candidates, contents)

    is_skewed = (col("crowd_bytes") > anchor_bytes) & lit(bool(longer_lengths))
    ranges = (
        deduped.where(~is_skewed)
        .select("anchor", "text_id", "copies", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, min_length=min_length), from_arrow_schema(_RANGES)
        )
    )
    if not deduped.where(is_skewed).isEmpty():
        skewed_ranges = _find_repeated_ranges(
            deduped.where(is_skewed), min_length, longer_lengths, anchor_bytes
        )
        ranges = ranges.unionByName(_get_range_bounds(skewed_ranges, "text_id"))
    by_digest = save_step(ranges, "repeats").join(
        deduped.select("text_id", "digest"), "text_id"
    )
    spans = by_digest.select("digest", struct("start", "end").alias("span"))
    return lookup_join(candidates, spans, "digest").select(
        "text_id",
        (col("start") + col("span.start")).alias("start"),
        (col("start") + col("span.end")).alias("end"),
    )


def _store_distinct_segments(segments: DataFrame, contents: DataFrame) -> DataFrame:
    """Materialize each distinct segment as a new text, with the total byte size of its anchor."""
    source = F.min(struct("text_id", "start", "length")).alias("source")
    deduped = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), source
    )
    anchor_sizes = deduped.groupBy("anchor").agg(
        F.sum("source.length").alias("crowd_bytes")
    )
    segment_struct = struct("anchor", "digest", "copies", "crowd_bytes", "source")
    segments_by_text = (
        lookup_join(deduped, anchor_sizes, "anchor", keys_like=segments)
        .groupBy(col("source.text_id").alias("text_id"))
        .agg(collect_list(segment_struct).alias("requests"))
    )

    def extract_segments(content: Column) -> Column:
        def add_content(segment: Column) -> Column:
            start = segment["source"]["start"]
            length = segment["source"]["length"]
            return segment.withField("content", substring(content, start + 1, length))

        return transform("requests", add_content)

    segment_array = flatten(transform(array("content"), extract_segments))
    exploded = contents.join(segments_by_text, "text_id").select(inline(segment_array))
    with_ids = exploded.drop("source").withColumn(
        "text_id", monotonically_increasing_id()
    )
    return save_step(with_ids, "pieces")


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = ranges.withColumn("after_gap", col("start") > prev_max_end)
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("after_gap").over(window)
    )
    return (
        _get_range_bounds(with_span_ids, "text_id", "span")
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _get_range_bounds(ranges: DataFrame, *keys: str) -> DataFrame:
    return ranges.groupBy(*keys).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(content: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(content)),
            lambda start, end: substring(content, start + 1, end - start),
        )

    # Bind the text to a lambda variable so it is copied from its row once, not once per gap.
    return concat_bytes(flatten(transform(array(text.cast("binary")), extract_gaps)))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[tuple]:
        for text_id, copies, content in iter_rows(
            batches, "text_id", "copies", "content"
        ):
            for offset in range(0, len(content) - min_length + 1, _STRIDE):
                chunk = content[offset : offset + _STRIDE + min_length - 1]
                hashes = _substring_hashes(chunk, anchor_length)
                hashes_per_window = min_length - anchor_length + 1
                for anchor, start, end in _anchored_runs(hashes, hashes_per_window):
                    # Count every occurrence of the anchor to catch repeats within a segment.
                    count = copies * np.count_nonzero(
                        hashes[start : end + hashes_per_window - 1] == anchor
                    )
                    segment = chunk[start : end + min_length - 1]
                    digest = blake2b(segment, digest_size=16).digest()
                    yield text_id, copies, anchor, int(count), offset + start, len(
                        segment
                    ), digest

    for rows in batched(iter_segments(), 20_000):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), _SEGMENTS)


def _anchored_runs(
    hashes: np.ndarray, hashes_per_window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(anchor, start, end)`` runs of at most ``hashes_per_window`` windows.

    Periodic text has the same anchor throughout. Splitting long runs just after an occurrence of
    the anchor produces only a few distinct segments, regardless of the length of the run.
    """
    anchors = _sliding_minima(hashes, hashes_per_window)
    run_starts = np.flatnonzero(run_start_mask(anchors))
    runs = pairwise([*run_starts.tolist(), len(anchors)])
    for anchor, (start, end) in zip(anchors[run_starts].tolist(), runs, strict=True):
        while end - start > hashes_per_window:
            step = (
                int(
                    np.flatnonzero(hashes[start : start + hashes_per_window] == anchor)[
                        -1
                    ]
                )
                + 1
            )
            yield anchor, start, start + step
            start += step
        yield anchor, start, end


def _substring_hashes(content: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining hashes of shorter ones."""
    hashes = (np.frombuffer(content, np.uint8) + np.int64(1)) * 0x2545F4914F6CDD1D
    hashes ^= hashes >> 29
    for level, step in enumerate(_doubling_steps(length)):
        hashes = hashes[:-step] * (0x5851F42D4C957F2D + 8 * level) + hashes[step:]
    return hashes


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a window from 1 to ``length``, at most doubling each time."""
    return [
        min(2**power, length - 2**power) for power in range((length - 1).bit_length())
    ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole anchors into shards, and give the repeated range of each piece that has one."""
    rows = iter_rows(batches, "anchor", "text_id", "copies", "content")
    anchor_groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
    for shard in chunk_by_weight(
        anchor_groups, lambda group: sum(len(row[3]) for row in group), _SHARD_BYTES
    ):
        _, text_ids, copies, contents = zip(*chain.from_iterable(shard), strict=True)
        lengths = np.fromiter(map(len, contents), np.int64)
        offsets = lengths_to_offsets(lengths)
        text = np.frombuffer(b"".join(contents), np.uint8)
        # Windows that cross a segment boundary are not real occurrences and get zero weight.
        in_segment = np.arange(len(text)) + min_length <= offsets[1:].repeat(lengths)
        classes = burrows_wheeler.window_classes(text, min_length)
        is_repeated = np.bincount(classes, np.repeat(copies, lengths) * in_segment) > 1
        repeat_starts = np.flatnonzero(in_segment & is_repeated[classes])

        repeat_bounds = np.searchsorted(repeat_starts, offsets)
        segment_idx = np.flatnonzero(np.diff(repeat_bounds))
        starts = repeat_starts[repeat_bounds[segment_idx]] - offsets[segment_idx]
        ends = (
            repeat_starts[repeat_bounds[segment_idx + 1] - 1]
            - offsets[segment_idx]
            + min_length
        )
        yield pa.record_batch([np.take(text_ids, segment_idx), starts, ends], _RANGES)
