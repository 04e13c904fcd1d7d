"""Small synthetic corpora with edge-case rows."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df, rows_of

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "digest",
    "rank",
    "place",
    "_salt",
    "_0",
    "count",
    "content",
    "block",
    "a.b",
]

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (None, None),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id for"),
    (904, "two different texts"),
    (
        905,
        "Ünï ÄÖ 漢字 🙂🙂 İstanbul ΟΔΟΣ\xa0no　break\x00nul\x1c   it's we'RE they'll 12٣ ½",
    ),
]


def prose(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate reproducible text from random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with CONFLICTING_COLUMNS added."""
    df = make_df(spark, rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_without_extra_columns(df: DataFrame) -> list[tuple]:
    """Assert that CONFLICTING_COLUMNS are unchanged and return the rows without them."""
    num_input_columns = 2 + len(CONFLICTING_COLUMNS)
    assert df.columns[:num_input_columns] == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = rows_of(df)
    assert all(list(row[2:num_input_columns]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] + row[num_input_columns:] for row in rows]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return rows_of(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def tokenizer_file(filename: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {filename}", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"], filename)
