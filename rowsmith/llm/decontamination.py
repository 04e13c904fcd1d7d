"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles. A passage that meets the containment threshold
must contain one of the rarest few (the window's prefix), so only those are joined with the corpus.
Each match gives a candidate position for the window, which is verified by comparing the words.

Words are runs of ASCII letters, digits and non-ASCII characters, and only A to Z are lowercased.
An item shorter than the window size forms a single window; an item with no words matches nothing.
Items with the same id count as one. Items with a null id count toward ``n_hit`` but are omitted
from ``item_ids``.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from rowsmith.functions.columns import column_named
from rowsmith.llm.documents import AliasedDocuments, digest, null_to_empty
from rowsmith.llm.runtime import repartition_small_input, save_step
from rowsmith.operators.skew import lookup_join

_WORD = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items and the settings used to match them.

    ``containment`` is the fraction of a window's shingles that must match at their expected
    offsets; 1 requires an exact match. Up to ``broadcast_shingles`` 8-byte hashes are broadcast to
    filter the corpus during the scan. Larger benchmarks use a shuffle join instead.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_column: str = "text"
    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    broadcast_shingles: int = 10_000_000

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into a window, and containment lies in (0, 1]"
            )


def find_contamination(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a match) and the sorted ``item_ids``.

    Null and empty texts have zero words, and an empty benchmark matches nothing.
    """
    docs = AliasedDocuments(repartition_small_input(documents), text_column)
    contaminated = _find_contaminated_texts(docs, benchmark)
    # Count words before the join so the text column can be pruned unless the caller needs it.
    n_words = regexp_count(docs.text, lit(_WORD)).cast("long")
    with_word_counts = docs.keyed().withColumn("n_words", n_words)
    return docs.restore(
        lookup_join(with_word_counts, contaminated, "key", "left"),
        n_words=col("n_words"),
        n_hit=coalesce("n_hit", lit(0)),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Return the rows that do not match any benchmark window."""
    docs = AliasedDocuments(repartition_small_input(documents), text_column)
    joined = docs.joined_with(
        _find_contaminated_texts(docs, benchmark).select("key", "n_hit")
    )
    return docs.restore(joined.filter(isnull("n_hit")))


def _find_contaminated_texts(docs: AliasedDocuments, benchmark: Benchmark) -> DataFrame:
    """Return ``key``, ``n_hit`` and ``item_ids`` for each distinct text with a match."""
    windows = save_step(_build_windows(benchmark), "windows")
    shingles = save_step(
        _build_shingles(windows.select("window").distinct(), benchmark), "shingles"
    )
    matches = save_step(_find_shingle_matches(docs, shingles, benchmark), "sightings")
    candidates = lookup_join(
        matches, _select_prefix_shingles(shingles, matches), "shingle"
    )
    hits = save_step(_verified(candidates), "hits")

    hit_positions = sequence("start", col("start") + size("window") - 1)
    counts = (
        hits.select("key", explode(hit_positions)).distinct().groupBy("key").count()
    )
    item_ids = (
        lookup_join(
            hits.select("key", "window").distinct(), windows, "window", keys_like=hits
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return save_step(
        counts.withColumnRenamed("count", "n_hit").join(item_ids, "key"), "findings"
    )


def _words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _places(count: Column) -> Column:
    """Generate one row for each position from 1 to ``count``."""
    return explode(when(count > 0, sequence(lit(1), count)))


def _build_windows(benchmark: Benchmark) -> DataFrame:
    items = benchmark.items.select(
        column_named(benchmark.id_column).cast("string").alias("item_id"),
        _words(null_to_empty(column_named(benchmark.text_column))).alias("words"),
    )
    n_windows = greatest(size("words") - benchmark.window_words + 1, lit(1))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", _places(n_windows))
        .select(
            "item_id",
            F.slice("words", col("start"), benchmark.window_words).alias("window"),
        )
        .distinct()
    )


def _build_shingles(windows: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Explode windows into shingles. ``missing`` is the number of mismatches a window allows."""
    n_shingles = size("window") - col("width") + 1
    min_matches = ceil(n_shingles * lit(benchmark.containment).cast("decimal(10, 9)"))
    return (
        windows.withColumn("width", least(size("window"), lit(benchmark.shingle_words)))
        .withColumn("missing", n_shingles - min_matches)
        .withColumn("offset", _places(n_shingles))
        .withColumn("shingle", xxhash64(F.slice("window", col("offset"), col("width"))))
    )


def _find_shingle_matches(
    docs: AliasedDocuments, shingles: DataFrame, benchmark: Benchmark
) -> DataFrame:
    """Find every occurrence of a benchmark shingle in the texts, with its surrounding words."""
    widths, n_shingles = shingles.agg(
        collect_set("width"), count_distinct("shingle")
    ).first()
    shingle_hashes = shingles.select("shingle").distinct()
    if n_shingles <= benchmark.broadcast_shingles:
        shingle_hashes = broadcast(shingle_hashes)
    # Emit the key and words from a generator so they are computed once per text, not per position.
    tokenized = struct(digest(docs.text).alias("key"), _words(docs.text).alias("words"))
    context_start = greatest(col("place") - benchmark.window_words + 1, lit(1))
    return (
        docs.rows.select(inline(array(tokenized)))
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .withColumn("place", _places(size("words") - col("width") + 1))
        .select(
            "key",
            "place",
            size("words").alias("n_words"),
            xxhash64(F.slice("words", col("place"), col("width"))).alias("shingle"),
            context_start.alias("context_start"),
            F.slice("words", context_start, 2 * benchmark.window_words - 1).alias(
                "context"
            ),
        )
        .join(shingle_hashes, "shingle", "left_semi")
        .distinct()
    )


def _select_prefix_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's prefix: the ``missing + 1`` shingles that are rarest in the corpus."""
    frequencies = matches.groupBy("shingle").count()
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        lookup_join(shingles, frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("missing") + 1) & isnotnull("count"))
        .drop("rank", "count")
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Return verified ``(key, start, window)`` hits. Comparing words rules out hash collisions."""
    length, width = size("window"), col("width")
    start = col("place") - col("offset") + 1
    long_enough = length <= col("n_words")
    in_bounds = (start >= 1) & (start + length - 1 <= col("n_words"))

    def is_mismatch(offset: Column) -> Column:
        actual = F.slice("context", start - col("context_start") + offset, width)
        return actual != F.slice("window", offset, width)

    n_mismatches = size(F.filter(sequence(lit(1), length - width + 1), is_mismatch))
    is_match = when(long_enough & in_bounds, n_mismatches <= col("missing"))
    return candidates.filter(is_match).select("key", start.alias("start"), "window")
