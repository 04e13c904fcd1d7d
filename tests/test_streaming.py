"""Test that streams match batch results regardless of batch boundaries, arrival order or restarts."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from rowsmith.operators import csv_grading
from rowsmith.sources.storage import list_obsolete_folders
from rowsmith.streaming import agents, agents_sql, orders, orders_sql, sinks
from rowsmith.streaming.sinks import AppendTable, KeyedTable, TotalsTable
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_tables,
)
from tests.odd_rows import make_edge_case_tables

# Map each job to its source table and the reference SQL for its final result.
STREAMING_CASES = {
    orders.stream_clean_orders: ("dirty_orders", orders_sql.STREAM_CLEAN_ORDERS),
    orders.stream_upsert_orders: ("dirty_orders", orders_sql.STREAM_UPSERT_ORDERS),
    orders.stream_feed_quality: ("dirty_orders", orders_sql.STREAM_FEED_QUALITY),
    orders.stream_completed_revenue: (
        "shop_orders",
        orders_sql.STREAM_COMPLETED_REVENUE,
    ),
    orders.stream_replica_check: ("order_replica", orders_sql.STREAM_REPLICA_CHECK),
    agents.stream_episode_state: ("attempts", agents_sql.STREAM_EPISODE_STATE),
    agents.stream_grade_submissions: (
        "csv_submissions",
        agents_sql.STREAM_GRADE_SUBMISSIONS,
    ),
}


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash between the sink write and Spark's checkpoint commit."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_CASES, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_late_files_and_replay(spark, tmp_path, job):
    table_name, sql = STREAMING_CASES[job]
    tables = make_edge_case_tables()
    rows = tables.pop(table_name)
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")

    add_file(data_dir, table_name, rows[2::3])
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql)
    delete_last_checkpoint_commit(output_dir)
    add_file(data_dir, table_name, rows[1::3])
    add_file(data_dir, table_name, rows[0::3])
    job(spark, data_dir, output_dir, files_per_batch=1)
    delete_last_checkpoint_commit(output_dir)
    job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql)


@pytest.mark.parametrize(
    ("job", "second_table", "first_table", "count"),
    [
        (agents.stream_grade_submissions, "scoreboard", "scores", "sum(submissions)"),
        (
            orders.stream_replica_check,
            "days",
            "repairs",
            "sum(changed_rows + unknown_rows)",
        ),
    ],
)
def test_failure_between_sink_writes_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, job, second_table, first_table, count
):
    original_new_version = sinks.new_version

    def fail_in_second_batch(spark, root, number, kind):
        if root.endswith(second_table) and number == 1:
            raise OSError("stopped")
        return original_new_version(spark, root, number, kind)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(sinks, "new_version", fail_in_second_batch)
        job(spark, odd_dir, str(tmp_path), files_per_batch=2)

    result_df = job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result_df, odd_dir, STREAMING_CASES[job][1])
    stored_df = AppendTable(spark, str(tmp_path / first_table)).read()
    assert stored_df.count() == result_df.selectExpr(count).first()[0]


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path, monkeypatch):
    rows = make_edge_case_tables()["dirty_orders"]
    data_dir = write_tables(tmp_path / "data", {"dirty_orders": rows[::2]})
    output_dir = str(tmp_path / "out")
    original_upsert = KeyedTable.upsert

    def add_file_then_interrupt(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError("interrupted")
        add_file(data_dir, "dirty_orders", rows[1::2])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="interrupt"
    ):
        patch.setattr(KeyedTable, "upsert", add_file_then_interrupt)
        orders.stream_feed_quality(spark, data_dir, output_dir, interval="1 second")
    result_df = orders.stream_feed_quality(spark, data_dir, output_dir)
    assert_matches_sql(result_df, data_dir, orders_sql.STREAM_FEED_QUALITY)


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        orders.stream_clean_orders(spark, str(tmp_path))


def test_rows_without_an_order_id_are_quarantined(spark, odd_dir, tmp_path):
    orders.stream_upsert_orders(spark, odd_dir, str(tmp_path))
    expected = [
        row for row in make_edge_case_tables()["dirty_orders"] if row[0] is None
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_late_event_can_revert_solved_state(spark, tmp_path):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    tables = {
        "exercises": make_edge_case_tables()["exercises"],
        "episodes": [(1, 2, "ant", start)],
    }
    data_dir = write_tables(tmp_path / "data", tables)

    def process_events(*events):
        rows = [
            (n, 1, start + timedelta(n), start, "submit_query", s, None)
            for n, s in events
        ]
        add_file(data_dir, "attempts", rows)
        [state] = agents.stream_episode_state(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        return state.scores, state.solved

    assert process_events((3, 0.2), (4, 0.5), (5, 1.0)) == ("0.200,0.500,0.990", True)
    assert process_events((2, 0.4), (4, 0.5)) == ("0.400,0.200,0.500", False)
    assert process_events((1, 0.99)) == ("0.990", True)


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_DELTAS", 2)
    schema = "key long, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    assert table.read().count() == 0
    for batch_id in range(6):
        updates = {
            batch_id % 3: str(batch_id),
            10 + batch_id: None,
            9: [None, "x"][batch_id % 2],
        }
        table.upsert(make_df(spark, updates.items(), schema), batch_id)
        table.upsert(make_df(spark, [(0, "replayed")], schema), batch_id)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_same_rows(
        table.rows_for(make_df(spark, [(1,), (1,), (7,)], "key long")), [(1, "4")]
    )


def test_untouched_buckets_are_neither_read_nor_rewritten(spark, tmp_path, monkeypatch):
    schema = "key long, value long"
    untouched_key = 5 * KeyedTable.BUCKET_WIDTH
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(make_df(spark, [(1, 0), (2, 0), (untouched_key, 0)], schema), 0)
    [untouched_file] = tmp_path.glob("*/bucket=5/*.parquet")
    original_bytes = untouched_file.read_bytes()
    # Deliberately corrupt the file so that any batch that reads it fails.
    untouched_file.write_bytes(bytes(len(original_bytes)))
    with monkeypatch.context() as patch:
        patch.setattr(
            sinks, "versions", Mock(side_effect=AssertionError("listed again"))
        )
        for batch_id in range(1, 21):
            table.upsert(make_df(spark, [(1, batch_id)], schema), batch_id)
        assert_same_rows(
            table.rows_for(make_df(spark, [(1,), (2,)], "key long")), [(1, 20), (2, 0)]
        )
    untouched_file.write_bytes(original_bytes)

    assert list(tmp_path.glob("*/bucket=5/*.parquet")) == [untouched_file]
    stored_df = KeyedTable(spark, str(tmp_path), keys=["key"]).read()
    assert_same_rows(stored_df, [(1, 20), (2, 0), (untouched_key, 0)])
    obsolete_versions = [
        int(Path(path).name[:8]) for path in list_obsolete_folders(spark, str(tmp_path))
    ]
    assert obsolete_versions == list(range(1, KeyedTable.MAX_DELTAS + 1))


def test_order_files_are_cleaned_once_across_micro_batches(spark, odd_dir, monkeypatch):
    trusted_rows_spy = Mock(wraps=csv_grading.trusted_rows)
    monkeypatch.setattr(csv_grading, "trusted_rows", trusted_rows_spy)
    result_df = agents.stream_grade_submissions(spark, odd_dir, files_per_batch=1)
    assert_matches_sql(result_df, odd_dir, agents_sql.STREAM_GRADE_SUBMISSIONS)
    assert trusted_rows_spy.call_count == 1


def test_partially_written_batch_is_not_visible_to_readers(spark, tmp_path):
    schema = "key long, amount long"
    table = TotalsTable(spark, str(tmp_path), schema, ["key"])
    table.add(make_df(spark, [(1, 1), (1, 2)], schema), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.add(spark.range(2).selectExpr("id AS key", "1 div id AS amount"), 1)
    assert_same_rows(table.read(), [(1, 3)])
    table.add(make_df(spark, [(1, 4), (2, 5)], schema), 1)
    assert_same_rows(table.read(), [(1, 7), (2, 5)])
