"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
They follow the ``rowsmith.llm`` rules for nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm.decontamination import Benchmark, drop_contaminated
from rowsmith.llm.exact_dedup import drop_exact_duplicates
from rowsmith.llm.jaccard_join import NearDuplicates
from rowsmith.llm.jobs import read_table, train_toxicity_model_from_dir, with_token_ids
from rowsmith.llm.runtime import save_step
from rowsmith.sources.storage import publish


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    The model is trained on the labels in ``sf_dir``. Nothing is dropped if there are no labels.
    """
    return train_toxicity_model_from_dir(sf_dir, spark).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null and blank texts count as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, and all rows with no words."""
    return NearDuplicates(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, Benchmark(read_table("benchmark", spark, sf_dir)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and digests of the ids and decoded text. Null and empty texts have no tokens."""
    return with_token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the filtered, tokenized corpus.

    Each stage's output is materialized as Parquet. The outputs are published together as a new
    version of ``output_dir``, or in a scratch directory if it is not set.
    """
    docs = read_table("documents", spark, sf_dir)
    with publish(spark, output_dir) as version_dir:
        for name, stage in STAGES:
            docs = save_step(stage(spark, docs, sf_dir), name, version_dir)
    return docs
