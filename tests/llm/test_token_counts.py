import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rowsmith.llm import jobs
from rowsmith.llm.token_counts import (
    PrefixCounter,
    token_count,
    truncate,
    with_prefix_counts,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    tokenizer_file,
    collect_without_extra_columns,
)

FRAGMENTS = [
    *"aelrstv'!.<| \n\xa0\x1c7éİΣß漢🙂̸́가Å",
    *[
        "the",
        "ing",
        "tion",
        "aaaa",
        "!!!",
        "'re",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(jobs.WORD_BPE_FILE)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter.from_file(path)


@pytest.fixture(scope="module")
def count(path):
    reference_tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30))
@example(
    [prose(1, 30).replace(" ", ""), " ", prose(2, 90).replace(" ", "é"), "!" * 200]
)
def test_prefix_counts_match_encoding_each_prefix_separately(counter, count, fragments):
    [(normalized_text, prefix_counts)] = counter.count_prefixes(["".join(fragments)])
    assert prefix_counts[-1] == count("".join(fragments))
    assert prefix_counts.tolist() == [
        count(normalized_text[:length]) for length in range(len(normalized_text) + 1)
    ]


def test_prefix_counts_support_token_count_and_truncate(spark, path, count):
    def truncate_to_budget(text, max_tokens):
        return max(
            (text[:end] for end in range(200) if count(text[:end]) <= max_tokens),
            key=len,
        )

    long_words = [prose(2, 5000).replace(" ", ""), "a" * 9999]
    texts = ["an internationalization", prose(1, 30_000), *long_words]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    prefixes = col("prefixes")
    count_columns = {"all": token_count(prefixes), "some": token_count(prefixes, 9)}
    counts_df = with_prefix_counts(make_corpus(spark, rows), path).withColumns(
        count_columns
    )
    result = counts_df.withColumn("cut", truncate(prefixes, 2)).drop("prefixes")
    expected = [
        (
            doc_id,
            text,
            count(text),
            count((text or "")[:9]),
            truncate_to_budget(text or "", 2),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(collect_without_extra_columns(result), expected)


def test_empty_input_returns_no_rows(spark, path):
    assert (
        collect_without_extra_columns(with_prefix_counts(make_corpus(spark, []), path))
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        PrefixCounter.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_count_tokens_job_matches_reference(spark, small_dir, count):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 2048)
        for doc_id, text in rows
    ]
    assert_same_rows(jobs.count_tokens(spark, small_dir), expected)
