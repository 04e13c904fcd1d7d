import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.llm import jobs, substring_dedup
from rowsmith.llm.burrows_wheeler import window_classes
from rowsmith.llm.runtime import save_step
from rowsmith.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    collect_without_extra_columns,
)


def expected_removals(rows, window_size):
    """Yield each text's removed spans and remaining bytes, computed by counting every window."""
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for data in contents
        for i in range(len(data) - window_size + 1)
    )
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if window_counts[content[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 24)
)
def test_windows_share_class_iff_equal(text, window_size):
    windows = [
        bytes((text * 25)[start : start + window_size]) for start in range(len(text))
    ]
    classes = window_classes(np.uint8(text), window_size).tolist()
    assert (
        len(set(windows))
        == len(set(classes))
        == len(set(zip(windows, classes, strict=True)))
    )


@pytest.mark.parametrize(
    "anchor_bytes", [10**6, 150], ids=["whole anchors", "crowded anchors"]
)
def test_removes_exactly_the_repeated_passages(spark, anchor_bytes):
    rng = random.Random(3)
    passage = prose(1, 100)
    texts = [
        f"{prose(i, 9)}<{passage[: 25 + i % 30]}>{prose(-i, 9, 99_999)}"
        for i in range(10, 70)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=400)) for _ in range(5)]
    texts += [
        "z" * 40,
        "y" * 41,
        "é" * 40_000,
        prose(2, 12_000) + prose(2, 11),
        passage[100:139],
    ]
    texts += [
        passage[200:220],
        passage[220:260],
        passage[200:250],
        prose(3, 30),
        prose(3, 30),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result = remove_repeated_passages(
        make_corpus(spark, rows), "text", 40, anchor_bytes
    )
    expected = [
        (*row, *removal)
        for row, removal in zip(rows, expected_removals(rows, 40), strict=True)
    ]
    assert_same_rows(collect_without_extra_columns(result), expected)


@pytest.mark.parametrize(
    "original",
    ["Buy it now. " * 200, prose(4, 200)],
    ids=["one phrase over and over", "prose"],
)
def test_near_duplicates_do_not_explode_into_one_row_per_window(
    spark, monkeypatch, original
):
    row_counts = []

    def save_and_count(df, label):
        saved_df = save_step(df, label)
        row_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(substring_dedup, "save_step", save_and_count)
    # Synthetic near-duplicates: each copy has one insertion at a different position.
    positions = random.Random(5).sample(range(len(original)), 400)
    rows = [(pos, f"{original[:pos]}<{pos}>{original[pos:]}") for pos in positions]
    result = remove_repeated_passages(make_corpus(spark, rows), anchor_bytes=8000)
    expected = [
        (*row, *removal)
        for row, removal in zip(rows, expected_removals(rows, 400), strict=True)
    ]
    assert_same_rows(collect_without_extra_columns(result), expected)
    assert max(row_counts) < 30 * len(rows)


def test_min_passage_length_is_measured_in_bytes_not_words(spark):
    short_passage = prose(6, 200)[:399]
    long_passage = prose(7, 200)[:400]
    rows = list(
        enumerate(
            [
                f"<{short_passage}>",
                f"[{short_passage}]",
                f"<{long_passage}>",
                f"[{long_passage}]",
            ]
        )
    )
    result = remove_repeated_passages(make_corpus(spark, rows)).select(
        "doc_id", "kept_bytes"
    )
    assert len(short_passage.split()) > 80
    assert_same_rows(
        result, enumerate([rows[0][1].encode(), rows[1][1].encode(), b"<>", b"[]"])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_without_extra_columns(remove_repeated_passages(make_corpus(spark, [])))
        == []
    )


def test_repeated_passages_job_matches_reference(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_bytes := len(text.encode()),
            num_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, expected_removals(rows, 400), strict=True
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
