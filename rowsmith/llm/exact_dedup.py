"""Exact deduplication that avoids shuffle skew from heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and their
winning entries are broadcast, so their duplicates are resolved map-side. Only the remaining digests
are shuffled, and none of them accounts for more than ``1 / counters`` of the rows.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts are duplicates of each other. The longest text in each group is kept, with ties broken by the
smallest id, nulls last. If rows tie on both, exactly one is kept.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    struct,
)

from rowsmith.llm.documents import WHITE_SPACE, AliasedDocuments, digest
from rowsmith.llm.runtime import save_step, ship_library
from rowsmith.operators.skew import top_n_per_key

_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "weight": pa.int64()})


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``counters`` limits the size of each summary and of the broadcast table. It defaults to four
    times the number of shuffle partitions.
    """
    ranked = _ranked(AliasedDocuments(documents, text_column), id_column)
    entries, heavy_hitters = _build_entries_and_heavy_hitters(ranked, counters)
    by_digest = Window.partitionBy("digest")
    frequent = entries.join(heavy_hitters, "digest")
    infrequent = entries.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("entry").over(by_digest),
            "group_size": count("*").over(by_digest),
        }
    )
    return frequent.unionByName(infrequent).select(
        col("entry.rank.id").alias(id_column),
        col("winner.rank.id").alias("keep_id"),
        "group_size",
        (col("entry.number") == col("winner.number")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the deduplicated rows, preserving all columns."""
    docs = AliasedDocuments(documents, text_column)
    ranked = _ranked(docs, id_column)
    _, heavy_hitters = _build_entries_and_heavy_hitters(ranked, counters)
    is_candidate = isnull("winner") | (col("rank") == col("winner.rank"))
    candidates = ranked.join(heavy_hitters, "digest", "left").filter(is_candidate)
    return docs.restore(top_n_per_key(candidates, ["digest"], ["rank"], 1))


def misra_gries(chunks: Iterable[Iterable[bytes]], counters: int) -> Counter:
    """Return up to ``counters`` items, including all with frequency above 1 / (counters + 1)."""
    summary = Counter()
    for chunk in chunks:
        summary.update(chunk)
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - cutoff for item, n in summary.items() if n > cutoff}
            )
    return summary


def _ranked(docs: AliasedDocuments, id_column: str) -> DataFrame:
    """Add ``digest`` and a ``rank`` sort key that is smallest for the row to keep."""
    normalized = docs.text
    for character in WHITE_SPACE:
        normalized = replace(normalized, lit(character))
    rank = struct(
        (-length(docs.text)).alias("brevity"),
        docs[id_column].isNull().alias("nameless"),
        docs[id_column].alias("id"),
    )
    return docs.rows.withColumns({"digest": digest(normalized), "rank": rank})


def _build_entries_and_heavy_hitters(
    ranked: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return a compact numbered entry per row, and each heavy hitter's winner and exact count."""
    spark = ranked.sparkSession
    ship_library(spark)
    counters = counters or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry = struct("rank", monotonically_increasing_id().alias("number"))
    entries = save_step(ranked.select("digest", entry.alias("entry")), "digests")
    candidates = (
        entries.select("digest")
        .mapInArrow(
            partial(_summarize, counters=counters), "digest binary, weight long"
        )
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "digest")
        .limit(counters)
    )
    heavy_hitters = (
        entries.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("entry").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, entries.count() // (counters + 1)))
    )
    return entries, broadcast(save_step(heavy_hitters, "winners"))


def _summarize(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    summary = misra_gries((batch["digest"].to_pylist() for batch in batches), counters)
    yield pa.record_batch([list(summary), list(summary.values())], _SUMMARY_SCHEMA)
