import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rowsmith.llm import jobs
from rowsmith.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_stored_rows,
    collect_without_extra_columns,
)

ITEM_WORDS = prose(1, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[:12])),
    (10, "Same row"),
    (11, "la " * 11),
    (12, "Ünï"),
    (13, "one two three four five six seven"),
    (14, "?!"),
    (15, None),
    (None, "without an id"),
]
TEXTS = [
    ", ".join(ITEM_WORDS).upper(),
    " ".join(ITEM_WORDS[3:12]),
    " ".join(ITEM_WORDS[5:15] + ["break"] + ITEM_WORDS[15:24]),
    " ".join(reversed(ITEM_WORDS)),
    prose(2, 30_000) + " " + " ".join(ITEM_WORDS[20:]),
    "la " * 9,
    "la " * 500,
    "ünï one two three four five six",
    "x_one-two three four five six seven",
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


def expected_overlaps(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_shingle = defaultdict(set)
    for item_id, text in items:
        for start in range(max(1, len(tokenize(text)) - 9) if tokenize(text) else 0):
            item_ids_by_shingle[tokenize(text)[start : start + 10]].add(item_id)
    for _, text in rows:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_shingle)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_shingle:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_shingle[words[start : start + length]]
        yield len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


def make_benchmark(spark, items, **kwargs):
    return Benchmark(make_df(spark, items, "item_id long, text string"), **kwargs)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_find_contamination_matches_brute_force(spark, no_broadcast, limit):
    benchmark = make_benchmark(spark, BENCHMARK_ITEMS, broadcast_shingles=limit)
    expected = [
        (*row, *overlap)
        for row, overlap in zip(
            ROWS, expected_overlaps(ROWS, BENCHMARK_ITEMS), strict=True
        )
    ]
    assert_same_rows(
        collect_without_extra_columns(
            find_contamination(make_corpus(spark, ROWS), benchmark)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(ROWS, BENCHMARK_ITEMS), (EDGE_CASE_ROWS, []), ([], BENCHMARK_ITEMS)],
)
def test_drop_contaminated_keeps_only_clean_rows(spark, rows, items):
    clean_rows = collect_without_extra_columns(
        drop_contaminated(make_corpus(spark, rows), make_benchmark(spark, items))
    )
    overlaps = expected_overlaps(rows, items)
    assert_same_rows(
        clean_rows,
        [
            row
            for row, (_, num_matched, _) in zip(rows, overlaps, strict=True)
            if not num_matched
        ],
    )


def test_lower_containment_threshold_tolerates_word_substitutions(spark):
    def replace_words(*positions):
        return " ".join(
            "other" if i in positions else word
            for i, word in enumerate(ITEM_WORDS[:10])
        )

    rows = [
        *[(i, replace_words(i, i + 1)) for i in range(9)],
        (9, replace_words(1, 4, 8)),
    ]
    benchmark = make_benchmark(
        spark, [(1, replace_words())], shingle_words=1, containment=0.8
    )
    assert (
        collect_without_extra_columns(
            drop_contaminated(make_corpus(spark, rows), benchmark)
        )
        == rows[-1:]
    )


def test_benchmark_overlap_job_matches_reference(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    overlaps = expected_overlaps(
        rows, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for (doc_id, _), (num_words, num_matched, item_ids) in zip(
            rows, overlaps, strict=True
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir), expected)
