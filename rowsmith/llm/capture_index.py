"""Build a sorted index over any number of web archives using an external merge sort.

Each archive is scanned into sorted runs, which are materialized. Spark then range-partitions the
runs by sort key, and each task merges its run slices with a loser tree. The sort key ends with the
record's location, so even the captures of a single URL can span many partitions.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from rowsmith.llm.arrays import run_start_mask, iter_rows
from rowsmith.llm.runtime import save_step
from rowsmith.llm.warc import CAPTURE_SCHEMA, iter_captures, distribute_archives
from rowsmith.sources.storage import publish

T = TypeVar("T")

_KEY = ("url_key", "timestamp", "archive", "offset")
_RUN_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *CAPTURE_SCHEMA,
        ("run", pa.int64()),
        ("place", pa.int64()),
    ]
)
_URL = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?(?P<host>[^/?#]*?)(?P<port>:\d+)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def index_archives(
    archives: DataFrame, output_dir: str | None = None, captures_per_task: int = 200_000
) -> DataFrame:
    """Publish one row per capture, with its ``url_key``, for the files in column ``archive``.

    Both ``position`` and the stored rows are ordered by URL key and then timestamp, so the captures
    of a URL are contiguous in the index. Ties are broken by archive and offset. Each task holds
    about ``captures_per_task`` index rows at a time. Empty input produces an empty index.
    """
    spark = archives.sparkSession
    build_runs = partial(_build_sorted_runs, run_length=captures_per_task)
    schema = from_arrow_schema(_RUN_SCHEMA)
    runs = save_step(
        distribute_archives(archives).mapInArrow(build_runs, schema), "runs"
    )
    n_ranges = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(runs.count() / captures_per_task),
    )
    merged = (
        runs.repartitionByRange(n_ranges, *_KEY)
        .sortWithinPartitions("archive", "run", "place")
        .mapInArrow(_merge_slices, schema)
        .drop("run", "place")
        .withColumn("position", monotonically_increasing_id())
    )
    with publish(spark, output_dir) as directory:
        return save_step(merged, "captures", directory)


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures of a URL, oldest first. Only the matching index range is scanned."""
    return index.where(col("url_key") == url_key(url)).orderBy("position")


def url_key(url: str) -> str:
    """The sort-friendly form of a URL: ``http://www.a.org/B?y&x#z`` is ``org,a)/b?x&y``."""
    match = _URL.fullmatch(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    port = "" if port == _DEFAULT_PORTS.get(scheme) else port
    return f"{labels}{port}){path or '/'}{'?' * bool(query)}{'&'.join(sorted(query.split('&')))}"


def merge_runs(runs: Iterable[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with a loser tree, using about log2(k) comparisons per item.

    Each internal node stores the run that lost the comparison at that node. When the winning run
    advances, its new head is compared only with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] < heads[right]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + n_runs
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[pa.RecordBatch]:
    for (archive,) in iter_rows(batches, "archive"):
        captures = (
            capture | {"url_key": url_key(capture["url"]), "payload": None}
            for capture in iter_captures(archive)
        )
        for run_id, chunk in enumerate(batched(captures, run_length)):
            run = sorted(chunk, key=itemgetter(*_KEY))
            for position, capture in enumerate(run):
                capture.update(run=run_id, place=position)
            yield pa.RecordBatch.from_pylist(run, _RUN_SCHEMA)


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition, whose input consists of consecutive sorted run slices."""
    if not (input_batches := list(batches)):
        return
    captures = pa.concat_batches(input_batches)
    keys = [
        (*key, row_index) for row_index, key in enumerate(iter_rows([captures], *_KEY))
    ]
    archive_ids = captures["archive"].dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(run_start_mask(archive_ids, captures["run"].to_numpy()))
    slices = (keys[start:end] for start, end in pairwise([*starts, len(keys)]))
    yield captures.take([key[-1] for key in merge_runs(slices)])
