"""Tests for CSV directories and uploaded documents. The corrupted text is synthetic test data."""

import csv
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from rowsmith.plans import cleaning, csv_exchange
from rowsmith.sources.csv_documents import (
    split_document_lines,
    read_file_lines,
    infer_columns,
    parse_lines,
)
from rowsmith.sources.csv_files import read_csv, write_csv
from rowsmith.sources.storage import get_current_version
from tests.helpers import assert_same_rows, make_df, rows_of, write_tables
from tests.odd_rows import HEADER, make_edge_case_tables


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        *'"",\\\n\r \t#\0é😀',
        "\r\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "null",
        "N/A",
    ]

    def make_random_cell():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randint(0, 4)))] * 9]
        )

    rows = [
        (make_random_cell(), rng.choice([None, -(2**63), 1]), make_random_cell())
        for _ in range(5000)
    ]
    rows += [(None, None, None)] * 2
    df = make_df(spark, rows, "a string, n long, b string").repartition(3)
    assert_same_rows(write_csv(df, str(tmp_path / "out")), rows)

    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a", "n", "b"]
        stdlib_rows += map(tuple, records)
    assert_same_rows(
        stdlib_rows, [tuple("" if c is None else str(c) for c in r) for r in rows]
    )


def test_round_trip_preserves_double_precision(spark, tmp_path):
    rows = [(1, 0.1 + 0.2), (2, 1e-300), (3, -1.7976931348623157e308), (4, None)]
    written_df = write_csv(
        make_df(spark, rows, "id long, x double"), str(tmp_path / "out")
    )
    assert sorted(rows_of(written_df)) == rows


def test_round_trip_preserves_timestamp_microseconds(spark, tmp_path):
    rows = [(1, datetime(2024, 4, 6, 14, 30, 0, 123456, UTC)), (2, None)]
    assert_same_rows(
        write_csv(make_df(spark, rows, "id long, t timestamp"), f"{tmp_path}/out"), rows
    )


def test_exports_table_with_embedded_csv_documents(spark, odd_dir):
    exported_df = csv_exchange.csv_sink(spark, odd_dir, "order_files")
    assert_same_rows(exported_df, make_edge_case_tables()["order_files"])


def test_round_trip_preserves_single_column_null_rows(spark, tmp_path):
    rows = [(1,), (None,), (None,)]
    assert_same_rows(
        write_csv(make_df(spark, rows, "n long"), str(tmp_path / "out")), rows
    )


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\nx,2\n", "a,b\n1,2,3\n"])
def test_read_fails_on_header_mismatch_or_malformed_record(spark, tmp_path, content):
    (tmp_path / "data.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a long, b long")).collect()


def test_lines_are_numbered_padded_and_flagged(spark):
    content = '\n \nid,name\r\n1,"a,""b"""\n\n2\nx,y\n3,"open\n4,a,\nNA, N/A\n'
    lines_df = split_document_lines(
        make_df(spark, [(7, content)], "doc long, body string"), "body", ["doc"]
    )
    assert_same_rows(
        parse_lines(lines_df, StructType.fromDDL("id long, name string")),
        [
            (7, 4, 1, 'a,"b"', None),
            (7, 6, 2, None, None),
            (7, 7, None, None, "x,y"),
            (7, 8, None, None, '3,"open'),
            (7, 9, None, None, "4,a,"),
            (7, 10, None, " N/A", None),
        ],
    )


def test_types_are_inferred_per_document(spark):
    documents = [
        (1, " a, b,c,d\n1, 2 ,x\n-2,2.5,NA\n"),
        (2, "a\n1,2"),
        (3, " "),
        (4, "only"),
    ]
    assert_same_rows(
        infer_columns(
            make_df(spark, documents, "doc long, body string"), "body", "doc"
        ),
        [
            (1, 1, "a", "bigint", 2, 0),
            (1, 2, " b", "double", 2, 0),
            (1, 3, "c", "string", 2, 1),
            (1, 4, "d", "double", 2, 2),
            (2, 0, None, None, None, None),
            (3, 0, None, None, None, None),
            (4, 1, "only", "double", 0, 0),
        ],
    )


def test_file_lines_match_document_lines_across_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "97")
    configure("spark.sql.files.openCostInBytes", "1")
    contents = [
        content for *_, content in make_edge_case_tables()["order_files"][-12:-1]
    ]
    contents.append("\n" * 300 + contents[0])
    documents = []
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
        documents.append((f"file:{tmp_path}/{index}.csv", content))
    df = make_df(spark, documents, "file_id string, content string")
    expected = rows_of(split_document_lines(df, "content", ["file_id"]))
    assert_same_rows(read_file_lines(spark, str(tmp_path)), expected)


def test_cleans_each_file_in_folder_independently(spark, tmp_path):
    (tmp_path / "in").mkdir()
    line = '1, Ola,uk,Lamp,"1,200.50",2.0,2024-01-01'
    for name in "ab":
        (tmp_path / "in" / f"{name}.csv").write_text(
            f'{HEADER}\n{line}\n{line}\n2,"open\n'
        )
    output_dir = str(tmp_path / "out")
    cleaned_df = cleaning.clean_order_folder(
        spark, str(tmp_path / "in"), "standard", output_dir
    )
    expected_row = (2, "standard", 1, "Ola", "Uk", "Lamp", 1200.5, 2, "2024-01-01")
    assert_same_rows(cleaned_df.drop("file_id"), [expected_row] * 2)
    bad_lines_df = spark.read.parquet(
        f"{get_current_version(spark, output_dir)}/bad_lines"
    )
    assert_same_rows(bad_lines_df.drop("file_id"), [(4, '2,"open')] * 2)


def test_bad_lines_and_unknown_recipes_are_quarantined(spark, tmp_path):
    timestamp = make_edge_case_tables()["order_files"][0][2]
    files = [
        (1, "standard", timestamp, f"{HEADER}\n1,Ola\nx,y"),
        (2, "other", timestamp, f"{HEADER}\n1,Bo"),
    ]
    data_dir = write_tables(tmp_path, {"order_files": files})
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert cleaning.clean_order_files(spark, data_dir, output_dir).count() == 1
    version_dir = get_current_version(spark, output_dir)
    assert rows_of(spark.read.parquet(f"{version_dir}/bad_lines")) == [(1, 3, "x,y")]
    assert rows_of(spark.read.parquet(f"{version_dir}/unknown_recipes")) == files[1:]
