"""Encode a corpus as blocks of word ids.

A block holds a few megabytes of whole documents. Only its distinct words are joined with the
vocabulary, as one packed row per hash bucket, so even a frequent word is shuffled once per block.

Texts are split on ASCII whitespace, with A to Z lowercased, and terminated by an end-of-document
token (the empty string). Null and empty texts contain only that token. Rows are not deduplicated,
and columns other than the id and the text are ignored.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from rowsmith.functions.columns import column_named
from rowsmith.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_integers,
    pack_rows,
    iter_single_row_batches,
    split_batch_by_keys,
    unpack_integers,
    unpack_rows,
)
from rowsmith.llm.documents import null_to_empty
from rowsmith.llm.runtime import (
    repartition_small_input,
    save_step,
    compute_shard_count,
    ship_library,
)
from rowsmith.sources.storage import temporary_dir

_BLOCK_BYTES = 2**23
_WORDS_PER_BUCKET = 500_000
# monotonically_increasing_id() uses this many low bits for the row, and the rest for the partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``word``, ``count`` and ``id``. Ids start at 0, in descending frequency order.

    Out-of-vocabulary words have the id ``size``. ``name`` uniquely identifies this id mapping.
    """

    words: DataFrame
    size: int
    name: str


@dataclass(frozen=True)
class Corpus:
    """Blocks of documents with their ``ids``, ``learn`` flags, ``lengths`` and packed ``tokens``.

    Each block starts with an extra end-of-document token as context for its first word.
    """

    blocks: DataFrame
    vocabulary: Vocabulary


def encode_corpus(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    learn_from: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> Corpus:
    """Encode documents as word ids and store them for model training or scoring.

    If no vocabulary is given, one is built from all words in the rows where ``learn_from`` is true.
    """
    spark = documents.sparkSession
    ship_library(spark)
    input_df = repartition_small_input(documents).select(
        column_named(id_column).alias("id"),
        null_to_empty(column_named(text_column)).alias("text"),
        coalesce(lit(learn_from), lit(False)).alias("learn"),
    )
    id_type = input_df.schema["id"].dataType.simpleString()
    schema = f"ids array<{id_type}>, learn array<boolean>, lengths array<long>, tokens binary"
    tokenized = input_df.mapInArrow(
        _split_into_blocks, f"{schema}, words string, counts binary, n_words long"
    )

    with temporary_dir(spark, "words") as temp_dir:
        with_block_ids = tokenized.withColumn("block", monotonically_increasing_id())
        blocks = save_step(with_block_ids, "blocks", temp_dir)
        n_words = blocks.agg(zeroifnull(F.sum("n_words"))).first()[0]
        buckets = compute_shard_count(spark, n_words, _WORDS_PER_BUCKET)
        by_bucket = (
            blocks.select("block", "words", "counts")
            .mapInArrow(
                partial(_partition_words, buckets=buckets),
                "target long, payload binary, words string, block long",
            )
            .groupBy("target")
        )
        vocabulary = vocabulary or _count_words(by_bucket, temp_dir)
        bucket = (crc32("word") % buckets).alias("bucket")
        vocab_by_bucket = vocabulary.words.select(bucket, "word", "id").groupBy(
            "bucket"
        )
        id_mappings = by_bucket.cogroup(vocab_by_bucket).applyInArrow(
            _lookup_word_ids, "block long, lexicon binary"
        )
        encoded = (
            blocks.drop("words", "counts")
            .unionByName(id_mappings, allowMissingColumns=True)
            .groupBy("block")
            .applyInArrow(
                _make_token_remapper(vocabulary.size), f"block long, {schema}"
            )
        )
        return Corpus(save_step(encoded, "blocks"), vocabulary)


def _count_words(by_bucket: GroupedData, folder: str) -> Vocabulary:
    def sum_counts(received: pa.Table) -> pa.Table:
        _, counts = unpack_rows(received["payload"], 2).T
        words = pa.table({"word": _extract_words(received), "count": counts}).filter(
            counts > 0
        )
        totals = words.group_by("word", use_threads=False).aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"})

    totals = save_step(
        by_bucket.applyInArrow(sum_counts, "word string, count long"), "totals", folder
    )
    ranked = totals.orderBy(desc("count"), "word")
    stored = save_step(
        ranked.withColumn("number", monotonically_increasing_id()), "vocabulary"
    )
    # The generated ids have gaps between partitions. Use row counts to make them contiguous.
    partition_id = shiftright("number", _ROW_NUMBER_BITS).cast("int")
    sizes = dict(stored.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        np.array([sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)])
    )
    word_id = lit(offsets.tolist())[partition_id] + col("number") % 2**_ROW_NUMBER_BITS
    words = stored.select("word", "count", word_id.alias("id"))
    return Vocabulary(words, sum(sizes.values()), uuid.uuid4().hex)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        block_count = offsets[-1] // _BLOCK_BYTES + 1
        yield from map(
            _build_block,
            split_batch_by_keys(batch, offsets[:-1] * block_count // offsets[-1]),
        )


def _build_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode documents with block-local word ids. Id 0 is the end-of-document token."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(documents["text"]))
    flat_words = word_lists.flatten()
    encoded = pa.concat_arrays(
        [pa.array([""], flat_words.type), flat_words]
    ).dictionary_encode()
    local_ids = encoded.indices.to_numpy()[1:]
    words = encoded.dictionary
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = local_ids > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    tokens = np.insert(local_ids[is_word], offsets, 0)
    lengths = np.diff(offsets) + 1
    train_mask = documents["learn"].to_numpy(zero_copy_only=False).repeat(lengths)
    return pa.record_batch(
        {
            "ids": to_list_array(documents["id"]),
            "learn": to_list_array(documents["learn"]),
            "lengths": to_list_array(lengths),
            "tokens": pack_integers(tokens),
            "words": pc.binary_join(to_list_array(words), " "),
            "counts": pack_integers(
                np.bincount(tokens[1:][train_mask], minlength=len(words))
            ),
            "n_words": [len(words)],
        }
    )


def _extract_words(rows: pa.Table | pa.RecordBatch) -> pa.Array | pa.ChunkedArray:
    return pc.list_flatten(pc.split_pattern(rows["words"], " "))


def _partition_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition words into one row per block and bucket, with their local ids and counts."""
    for block in iter_single_row_batches(batches):
        hashes = map(zlib.crc32, block["words"][0].as_buffer().to_pybytes().split(b" "))
        bucket_ids = np.fromiter(hashes, np.int64) % buckets
        local_ids = np.argsort(bucket_ids, kind="stable")
        counts, _ = unpack_integers(block["counts"])
        rows = pack_rows(bucket_ids[local_ids], local_ids, counts[local_ids])
        offsets = np.searchsorted(
            bucket_ids[local_ids], np.append(rows["target"], buckets)
        )
        words = pc.binary_join(
            to_list_array(_extract_words(block).take(local_ids), offsets), " "
        )
        rows = rows.append_column("words", words)
        yield rows.append_column("block", pa.repeat(block["block"][0], len(rows)))


def _lookup_word_ids(received: pa.Table, known: pa.Table) -> pa.Table:
    """Return packed (local id, vocabulary id) pairs for each block's in-vocabulary words."""
    indices = pc.index_in(_extract_words(received), known["word"].combine_chunks())
    indices = indices.fill_null(-1).to_numpy()
    matched = np.flatnonzero(indices >= 0)
    payload, offsets = unpack_integers(received["payload"])
    id_pairs = np.column_stack(
        [payload[::2][matched], known["id"].to_numpy()[indices[matched]]]
    )
    id_mappings = pack_integers(
        id_pairs.ravel(), 2 * np.searchsorted(matched, offsets // 2)
    )
    return pa.table({"block": received["block"], "lexicon": id_mappings})


def _make_token_remapper(unknown_id: int) -> Callable[[pa.Table], pa.Table]:
    def remap_tokens(rows: pa.Table) -> pa.Table:
        block = rows.filter(pc.is_valid(rows["tokens"]))
        local_ids, vocab_ids = unpack_rows(rows["lexicon"].drop_null(), 2).T
        id_mapping = np.full(block["n_words"][0].as_py(), unknown_id)
        id_mapping[local_ids] = vocab_ids
        tokens = pack_integers(id_mapping[unpack_integers(block["tokens"])[0]])
        return block.select(["block", "ids", "learn", "lengths"]).append_column(
            "tokens", tokens
        )

    return remap_tokens
