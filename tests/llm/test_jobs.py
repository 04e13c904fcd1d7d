import math
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from rowsmith.cli import build_parser, get_module_jobs
from rowsmith.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import read_stored_rows


@pytest.mark.parametrize("name", ["exact_duplicates", "archive_pages"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    result = getattr(jobs, name)(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, rows_of(expected))


def test_formatted_conversations_round_trip(spark, sample_dir):
    turn_texts = defaultdict(list)
    assistant_texts = defaultdict(str)
    turns = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        turn_texts[conv_id].append(f"{role}\n{text}\n")
        assistant_texts[conv_id] += text if role == "assistant" else ""

    def get_length_and_hash(parts):
        return len(parts), sha256("".join(parts).encode()).hexdigest()

    audit_df = jobs.audit_conversations(jobs.format_conversations(spark, sample_dir))
    expected = [
        (
            conv_id,
            *get_length_and_hash(turn_texts[conv_id]),
            *get_length_and_hash(assistant_texts[conv_id]),
        )
        for conv_id in turn_texts
    ]
    assert_same_rows(audit_df.drop("formatted_chars"), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    tokens = {doc_id: [*text.encode().lower().split(), b""] for doc_id, text in rows}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id):
        unigram_log_prob = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens[doc_id]
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(tokens[doc_id]),
            sum(token in counts for token in tokens[doc_id]),
            total,
            unigram_log_prob,
        )

    scores = rows_of(jobs.language_model_scores(spark, sample_dir))
    assert_same_rows([row[:6] for row in scores], map(build_expected_row, tokens))
    assert sum(row[6] > row[5] for row in scores if row[1]) > 0.8 * len(held_out_ids)


def test_cli_exposes_all_jobs():
    module_jobs = get_module_jobs(jobs)
    args = build_parser(module_jobs).parse_args(
        ["count_tokens", "--data-dir", "d", "--limit", "9"]
    )
    assert len(module_jobs) == 10 and (args.job, args.limit) == (jobs.count_tokens, 9)
