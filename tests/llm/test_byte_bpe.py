import base64
import random
from hashlib import sha256
from itertools import batched

import pytest
import tiktoken

from rowsmith.llm import jobs
from rowsmith.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    tokenizer_file,
    collect_without_extra_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file(tokenizer_file(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, tokenizer_file(jobs.BYTE_BPE_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("shared_words", [0, 50])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer, library, shared_words
):
    rng = random.Random(1)
    texts = [
        "a" * 30_001,
        " " * 5000 + "x",
        "!?" * 4000,
        "<|endoftext|>",
        prose(1, 20_000),
    ]
    texts += ["".join(rng.choices("aab  \n'sé漢🙂1.\x85", k=300)) for _ in range(30)]
    texts += [
        "".join(rng.choices("lrevZ@[`{×ɏ'  \n\n\r\t\xa0,", k=300)) for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("aanoé", k=length)) for length in (*range(1, 40), 5000)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    encoded_df = tokenizer.encode(make_corpus(spark, rows), shared_words=shared_words)
    result = tokenizer.decode(encoded_df)
    assert (
        "literal#" not in get_physical_plan(result)
        and len(get_physical_plan(result)) < 50_000
    )
    expected = [
        (doc_id, text, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(collect_without_extra_columns(result), expected)


def test_encoding_matches_tiktoken_for_full_vocabulary(spark, tokenizer, library):
    tokens = [token.decode(errors="ignore") for token in library.token_byte_values()]
    rows = list(enumerate("\n".join(batch) for batch in batched(tokens, 500)))
    encoded_df = tokenizer.encode(make_corpus(spark, rows))
    assert_same_rows(
        collect_without_extra_columns(encoded_df),
        [(doc_id, text, library.encode_ordinary(text)) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    encoded_df = tokenizer.encode(make_corpus(spark, []))
    assert (
        collect_without_extra_columns(encoded_df) == []
        and encoded_df.columns[-1] == "token_ids"
    )


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="Token 256"):
        ByteBpe({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_encode_documents_job_hashes_all_documents_without_shuffle(
    spark, small_dir, library, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100k")

    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text)
        joined_ids = ",".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *[sha256(value.encode()).hexdigest() for value in (joined_ids, text)],
        )

    result = jobs.encode_documents(spark, small_dir)
    documents = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(result, [build_expected_row(*row) for row in documents])
    assert "Exchange" not in get_physical_plan(result)
