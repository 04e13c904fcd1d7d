import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from rowsmith.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    collect_without_extra_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, "very common" + " " * (i % 3)) for i in range(60)],
    *[(70, "a flood of one row")] * 30,
    (None, "very common  "),
    (80, "a b"),
    (81, "a\xa0b"),
    (82, "A b"),
    (79, "ab"),
    (83, prose(1, 200_000)),
    (84, prose(1, 200_000) + "\n"),
]


def expected_dedup_decisions(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rank, row in enumerate(group):
            yield *row, group[0][0], len(group), rank == 0, sha256(
                normalized_text.encode()
            ).hexdigest()


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_dedup_decisions_are_independent_of_hot_key_detection(spark, counters):
    result = find_exact_duplicates(make_corpus(spark, ROWS), counters=counters)
    assert_same_rows(
        result, [row[:1] + row[2:] for row in expected_dedup_decisions(ROWS)]
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_keeps_one_row_per_normalized_text(spark, rows):
    deduplicated_rows = collect_without_extra_columns(
        drop_exact_duplicates(make_corpus(spark, rows), counters=4)
    )
    assert_same_rows(
        deduplicated_rows, [row[:2] for row in expected_dedup_decisions(rows) if row[4]]
    )


def test_hot_key_does_not_cause_partition_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    text = when(col("id") % 3 == 0, "common").otherwise(col("id").cast("string"))
    documents_df = (
        spark.range(30_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    by_partition = find_exact_duplicates(documents_df).groupBy(spark_partition_id())
    partition_stats = rows_of(by_partition.agg(F.count("keep_id"), F.max("group_size")))
    assert (
        max(row[1] for row in partition_stats) < 4000
        and max(row[2] for row in partition_stats) == 10_000
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(2)
    items = [int(rng.paretovariate(0.5)) for _ in range(20_000)]
    summary = misra_gries(batched(items, 50), 15)
    assert len(summary) <= 15
    assert all(
        0 <= count - summary[item] <= len(items) / 16
        for item, count in Counter(items).items()
    )
