"""Jobs that run each operator on a full table in a data directory and return per-row results.

A data directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``,
each stored as ``<name>.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR`` unless an
explicit path is given.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from rowsmith.llm import chat
from rowsmith.llm.byte_bpe import ByteBpe
from rowsmith.llm.capture_index import index_archives
from rowsmith.llm.decontamination import Benchmark, find_contamination
from rowsmith.llm.documents import null_to_empty
from rowsmith.llm.exact_dedup import find_exact_duplicates
from rowsmith.llm.jaccard_join import NearDuplicates
from rowsmith.llm.language_model import LanguageModel
from rowsmith.llm.substring_dedup import remove_repeated_passages
from rowsmith.llm.token_blocks import encode_corpus
from rowsmith.llm.token_counts import token_count, with_prefix_counts
from rowsmith.llm.toxicity import ToxicityModel, train_toxicity_model
from rowsmith.llm.warc import write_archives

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, and hash its token ids and decoded bytes."""
    encoded = with_token_ids(_read_documents(spark, data_dir), tokenizer_path)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report the retained copy of each document."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Remove repeated substrings of at least ``min_length`` bytes and report per-document stats."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir), min_length=min_length
    )
    return cleaned.select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document, and flag those that exceed the context length."""
    path = tokenizer_path or _get_tokenizer_path(WORD_BPE_FILE)
    n_tokens = token_count(col("prefixes")).alias("n_tokens")
    with_counts = with_prefix_counts(_read_documents(spark, data_dir), path)
    sizes = with_counts.select("doc_id", _n_bytes().alias("n_bytes"), n_tokens)
    return sizes.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that are covered by an n-gram from a benchmark item."""
    benchmark = Benchmark(
        read_table("benchmark", spark, data_dir), window_words=window_words
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation, masking out all but the assistant messages."""
    return format_turns(read_table("conversations", spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, and return their records from the merged index.

    The archives are published to ``<output_dir>/warc`` and the index to ``<output_dir>/index``.
    """
    pages = read_table("pages", spark, data_dir)
    archives = write_archives(pages, output_dir and f"{output_dir}/warc")
    index = index_archives(archives, output_dir and f"{output_dir}/index")
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    documents = _read_documents(spark, data_dir)
    near_duplicates = NearDuplicates(
        documents, shingle_words=shingle_words, threshold=threshold
    )
    return near_duplicates.groups().select("doc_id", "n_shingles", "component_id")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity, with a quarter of the labels held out from training."""
    scored = train_toxicity_model_from_dir(data_dir, spark).score(
        _read_documents(spark, data_dir)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", predicted
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model, holding out a seventh of them from training.

    The model is published to ``output_dir``.
    """
    corpus = encode_corpus(
        _read_documents(spark, data_dir), learn_from=~_is_held_out(7)
    )
    model = LanguageModel.train(corpus, output_dir)
    return model.score(corpus).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def read_table(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model_from_dir(data_dir: str, spark: SparkSession) -> ToxicityModel:
    """Train a toxicity model on the data directory's labels, excluding the held-out fold."""
    train_labels = read_table("labels", spark, data_dir).filter(~_is_held_out(4))
    return train_toxicity_model(_read_documents(spark, data_dir), train_labels)


def with_token_ids(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 hashes of the ids and the decoded bytes."""
    tokenizer = ByteBpe.from_file(tokenizer_path or _get_tokenizer_path(BYTE_BPE_FILE))
    serialized_ids = btrim(to_json("token_ids").cast("binary"), lit(b"[]"))
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(serialized_ids, 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        tokenizer.decode(tokenizer.encode(documents))
        .withColumns(summary_columns)
        .drop("decoded")
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns into one row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``."""
    conversations = chat.format_reply_chains(turns)
    return conversations.select(
        col("tree_id").alias("conv_id"), "formatted", "loss_spans"
    )


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and return sizes and hashes of the turns and loss-span text."""
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        array_join(chat.extract_masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table("documents", spark, data_dir)


def _n_bytes() -> Column:
    return octet_length(null_to_empty("text")).cast("long")


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the evaluation fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)
