"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")


def iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns row by row. Only a few rows at a time become Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            few = batch.slice(start, 256)
            yield from zip(*[few[name].to_pylist() for name in names], strict=True)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Each row as a batch of its own."""
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def chunk_by_weight(
    items: Iterable[T], weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive items in lists, each closed as soon as its weight reaches the limit."""
    portion, total = [], 0
    for item in items:
        portion.append(item)
        total += weight(item)
        if total >= limit:
            yield portion
            portion, total = [], 0
    if portion:
        yield portion


def split_batch_by_keys(
    batch: pa.RecordBatch, *keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Cut a batch wherever one of the keys changes."""
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(*keys)), batch.num_rows]
    ):
        yield batch.slice(start, end - start)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and each row that differs from the one before."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The two halves of the distinct pairs in order, and the place of each pair among them."""
    width = int(second.max(initial=0)).bit_length()
    keys = first.astype(np.uint64) << width | second.astype(np.uint64)
    distinct, places = np.unique(keys, return_inverse=True)
    return (
        (distinct >> width).view(np.int64),
        (distinct & (1 << width) - 1).view(np.int64),
        places,
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """The values cut into lists at the offsets; without offsets, one list of them all."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of a column of lists, end to end."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Bytes cut into binary values at the offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_integers(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.BinaryArray:
    """Lists of non-negative integers as binary values, at seven bits a byte, high bits first."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, 8 * values.itemsize, 7):
        widths += values >= 1 << bits
    bounds = lengths_to_offsets(widths)
    data = np.empty(bounds[-1], np.uint8)
    places, more_follows = bounds[1:] - 1, 0
    while len(values):
        data[places] = values.astype(np.uint8) & 127 | more_follows
        longer = np.flatnonzero(values > 127)
        values = values[longer] >> 7
        places = places[longer] - 1
        more_follows = 128
    return to_binary_array(data, bounds[[0, -1] if offsets is None else offsets])


def unpack_integers(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that ``pack_integers`` was given."""
    parts = packed.to_pylist()
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    # Before the first value, index -1 finds the last byte of all, which never continues a value.
    longer = np.flatnonzero(data[ends - 1] > 127)
    back = 1
    while len(longer):
        places = ends[longer] - back
        values[longer] |= (data[places] & 127).astype(np.int64) << 7 * back
        longer = longer[data[places - 1] > 127]
        back = back + 1
    return values, np.searchsorted(
        ends, lengths_to_offsets(np.fromiter(map(len, parts), np.int64))
    )


def pack_rows(targets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of integers, in order of their targets, as one ``payload`` for each ``target``."""
    starts = np.flatnonzero(run_start_mask(targets))
    offsets = np.append(starts, len(targets)) * len(columns)
    payloads = pack_integers(np.column_stack(columns).ravel(), offsets)
    return pa.record_batch({"target": targets[starts], "payload": payloads})


def unpack_rows(payloads: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows of all the payloads, one after the other."""
    return unpack_integers(payloads)[0].reshape(-1, width)
