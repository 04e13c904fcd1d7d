from hashlib import sha256

import pytest

import corpus_pipeline
from rowsmith.sources.storage import get_current_version
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    collect_without_extra_columns,
)


def write_data_dir(spark, folder, rows, labels, benchmark_items):
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def make_synthetic_corpus():
    """Return rows to retain, rows each filter stage should drop, labels and benchmark items."""
    clean = [(doc_id, prose(doc_id, 80)) for doc_id in range(150)] + [
        (150, "and on " * 100_000)
    ]
    toxic = [
        (doc_id, f"{prose(doc_id, 80)} you blithering nincompoop")
        for doc_id in range(200, 240)
    ]
    exact_duplicates = [
        (300, clean[0][1].replace(" ", "")),
        (900, None),
        (901, ""),
        *EDGE_CASE_ROWS[4:6],
    ]
    near_duplicates = [(301, f"{clean[1][1]} more"), (302, clean[2][1].upper())]
    contaminated = [(303, f"{prose(303, 50)} {prose(999, 10)}")]
    edge_cases = [EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[6:]]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic]
    return (
        clean + edge_cases,
        [toxic, exact_duplicates, near_duplicates, contaminated],
        labels,
        [(1, prose(999, 30))],
    )


@pytest.mark.parametrize(
    "case", [make_synthetic_corpus(), ([], [[]] * 4, [], [])], ids=["full", "empty"]
)
def test_each_stage_drops_only_expected_rows(spark, tmp_path, case):
    retained_rows, dropped_by_stage, labels, benchmark_items = case
    data_dir = write_data_dir(
        spark,
        tmp_path / "in",
        sum(dropped_by_stage, retained_rows),
        labels,
        benchmark_items,
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    version_dir = get_current_version(spark, str(tmp_path / "out"))
    for stage_number, (stage_name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_rows = collect_without_extra_columns(
            spark.read.parquet(f"{version_dir}/{stage_name}")
        )
        assert_same_rows(
            stage_rows, sum(dropped_by_stage[stage_number:], retained_rows)
        )
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in retained_rows
    ]
    assert_same_rows(result.select("doc_id", "decoded_sha256"), expected)
