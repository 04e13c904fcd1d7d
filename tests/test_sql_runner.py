"""Test untrusted SQL execution. Malicious queries are synthetic and target only temp directories."""

import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from rowsmith.operators import sql_runner
from rowsmith.operators.sql_results import count_evaluated, with_unique_names
from rowsmith.operators.sql_runner import QueryError, SqlRunner, run_requests_in_batches
from rowsmith.plans.grading import grade_sql_exact
from rowsmith.sources import storage
from rowsmith.sources.storage import get_current_version, publish
from rowsmith.sources.tables import SALE_RECORDS
from tests.helpers import assert_same_rows, rows_of, write_tables

SALES_ROWS = [(n, "North", "Ann", "Software", 1.5, n, "1", 2024) for n in range(3)]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, {"sale_records": SALES_ROWS})


def run(spark, data_dir, queries, action=rows_of, **options):
    runner = SqlRunner(spark, data_dir, [SALE_RECORDS], **options)
    return runner.run_each([(sql, action) for sql in queries])


def test_rejects_queries_that_could_modify_state_or_leak_data(spark, data_dir):
    spark.range(1).createOrReplaceTempView("private_view")
    files_before = sorted(Path(data_dir).rglob("*"))
    queries = [
        None,
        " \n",
        ";",
        "-- only a comment",
        "DROP VIEW sale_records",
        "DELETE FROM sale_records",
        "TRUNCATE TABLE sale_records",
        "INSERT INTO sale_records SELECT * FROM sale_records",
        "WITH s AS (SELECT * FROM sale_records) INSERT INTO sale_records SELECT * FROM s",
        "FROM sale_records INSERT INTO sale_records SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{data_dir}/new' USING parquet SELECT 1",
        "CREATE OR REPLACE TEMPORARY VIEW sale_records AS SELECT 1",
        "SELECT 1; DROP VIEW sale_records",
        "SELECT 1; /* a */ DROP VIEW sale_records /* b */",
        "SELECT 1; -- a\rDROP VIEW sale_records",
        r"SELECT '\'; DROP VIEW sale_records --'",
        "BEGIN DROP VIEW sale_records; END",
        "EXECUTE IMMEDIATE 'DROP VIEW sale_records'",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE sale_records",
        "DESCRIBE sale_records",
        f"SELECT TRANSFORM(region) USING 'touch {data_dir}/new' FROM sale_records",
        "WITH t AS (SELECT (SELECT TRANSFORM(1) USING 'cat' AS a)) SELECT * FROM t",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRY_REFLECT('java.lang.System', 'getenv', 'HOME')",
        f"SELECT * FROM parquet.`{SALE_RECORDS.path(data_dir)}`",
        "SELECT * FROM private_view",
    ]
    runner = SqlRunner(spark, data_dir, [SALE_RECORDS])
    results = runner.run_each([(sql, rows_of) for sql in queries])
    results_by_query = dict(zip(queries, results, strict=True))
    accepted_queries = [
        sql for sql in queries if not isinstance(results_by_query[sql], QueryError)
    ]
    assert accepted_queries == []
    assert all(str(result) for result in results)
    assert runner.run_each([("SELECT * FROM sale_records", rows_of)]) == [SALES_ROWS]
    assert sorted(Path(data_dir).rglob("*")) == files_before
    assert spark.sql("SELECT reflect('java.lang.Math', 'abs', -1)").first()[0] == "1"


def test_accepts_safe_syntax_variants(spark, data_dir):
    cases = {
        "select 'a';": "a",
        "\N{NO-BREAK SPACE}/* drop */ SELECT 'a' ; -- done; really\n": "a",
        "-- note; more\nSELECT 'a' -- end;": "a",
        "SELECT ';--' ;": ";--",
        "SELECT 'a' -- ;\n || ';'": "a;",
        "(SELECT 'DELETE FROM x; transform')": "DELETE FROM x; transform",
        "SELECT '${env:HOME}'": "${env:HOME}",
        "SELECT 'it''s {x}'": "it's {x}",
        r"SELECT 'C:\new'": r"C:\new",
        r"SELECT '\' || r'\t' || '\''';": r"\\t\'",
        r"SELECT 'a_b' LIKE '%\_%' ESCAPE '\' AND 'ab' NOT LIKE '%\_%' ESCAPE '\';": True,
        'SELECT DISTINCT "region" FROM "sale_records"': "North",
    }
    assert run(spark, data_dir, cases) == [[(value,)] for value in cases.values()]


def test_errors_are_detected_in_any_column_and_isolated_per_query(spark, data_dir):
    cases = {
        "SELECT region, 1 / units_sold FROM sale_records": "DIVIDE_BY_ZERO",
        "SELECT region, (SELECT sale_id FROM sale_records) FROM sale_records": "TOO_MANY_ROWS",
        "SELECT revenue * 2 AS r FROM sale_records WHERE r > 1": "UNRESOLVED_COLUMN",
        "SELECT region, MAX(revenue) FROM sale_records": "MISSING_GROUP_BY",
        "SELECT region revenue units_sold FROM sale_records": "PARSE_SYNTAX_ERROR",
        "SELECT " + "NOT " * 50_000 + "true": "",
    }
    mixed_types_sql = "SELECT map(1, 2), NULL, INTERVAL '1' YEAR, parse_json('1'), 1, 1 FROM sale_records"
    *errors, row_count = run(
        spark, data_dir, [*cases, mixed_types_sql], count_evaluated
    )
    assert row_count == 3
    for error, expected in zip(errors, cases.values(), strict=True):
        assert expected in str(error) and "\n" not in str(error)


def test_table_read_failure_propagates(spark, data_dir):
    (Path(SALE_RECORDS.path(data_dir)) / "damaged.parquet").write_text(
        "made up, and not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run(
            spark,
            data_dir,
            ["SELECT region, COUNT(*) FROM sale_records GROUP BY region"],
        )


def test_timeout_cancels_only_the_slow_query(spark, data_dir):
    slow_sql = "SELECT max(xxhash64(id)) FROM range(0, 1000000000000000, 1, 64)"
    fast_sql = "SELECT region, COUNT(*) FROM sale_records GROUP BY region"
    run(spark, data_dir, [fast_sql])
    start = time.monotonic()
    timeout_error, fast_result = run(
        spark, data_dir, [slow_sql, fast_sql], time_limit=3
    )
    assert "limit of 3 seconds" in str(timeout_error)
    assert fast_result == [("North", 3)]
    assert time.monotonic() - start < 30


def test_query_queued_behind_slow_query_does_not_time_out(spark, data_dir):
    num_cores = spark.sparkContext.defaultParallelism
    slow_sql = (
        f"SELECT max(xxhash64(id)) FROM range(0, 1000000000000000, 1, {num_cores})"
    )
    fast_sql = "SELECT region, COUNT(*) FROM sale_records GROUP BY region"

    def collect_after_delay(df):
        time.sleep(1.5)
        return rows_of(df)

    run(spark, data_dir, [fast_sql])
    runner = SqlRunner(spark, data_dir, [SALE_RECORDS], time_limit=5)
    timeout_error, fast_result = runner.run_each(
        [(slow_sql, rows_of), (fast_sql, collect_after_delay)]
    )
    assert "limit of 5 seconds" in str(timeout_error)
    assert fast_result == [("North", 3)]


def test_timed_out_query_is_not_retried(spark, data_dir):
    calls = []

    def sleep_on_first_call(df):
        calls.append(df)
        time.sleep(3 if len(calls) == 1 else 0)

    [result] = run(
        spark, data_dir, ["SELECT 1"], sleep_on_first_call, time_limit=2, at_once=1
    )
    assert isinstance(result, QueryError) and len(calls) == 1


def test_storage_failure_preserves_current_version(
    spark, small_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "scores")
    with publish(spark, output_dir) as version_dir:
        (tmp_path / "file").touch()
    monkeypatch.setattr(
        storage, "scratch_dir", lambda *_: str(tmp_path / "file" / "unwritable")
    )
    with pytest.raises(Py4JJavaError):
        grade_sql_exact(spark, small_dir, output_dir)
    assert get_current_version(spark, output_dir) == version_dir


def test_duplicate_and_empty_column_names_are_made_unique(spark):
    df = spark.sql("SELECT 1, 2, 3, 4, 5").toDF("a", "A", "", "a_5", "a")
    assert with_unique_names(df).columns == ["a", "A_2", "_3", "a_5", "a_5_5"]


def test_requests_are_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(sql_runner, "_TEXTS_PER_BATCH", 4)
    batch_sizes = []

    def process_batch(batch):
        batch_sizes.append(len(batch))
        return [{"id": row.id} for row in batch]

    result_df = run_requests_in_batches(
        spark.range(10), process_batch, "id long, note string"
    )
    assert_same_rows(result_df, [(n, None) for n in range(10)])
    assert batch_sizes == [4, 4, 2]
