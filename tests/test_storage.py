from types import SimpleNamespace

import pytest

from rowsmith.plans.csv_exchange import csv_round_trip
from rowsmith.plans.outputs import list_versions
from rowsmith.sources.csv_files import read_csv
from rowsmith.sources.storage import (
    get_current_version,
    list_obsolete_folders,
    publish,
    scratch_dir,
    store,
    versions,
)
from rowsmith.sources.tables import RAW_ORDER_SCHEMA
from tests.helpers import rows_of


def test_current_version_is_latest_successful_publish(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        get_current_version(spark, output_dir)
    for row_count in (1, 2):
        with publish(spark, output_dir) as version_dir:
            store(spark.range(row_count), f"{version_dir}/rows")
    with pytest.raises(RuntimeError), publish(spark, output_dir) as version_dir:
        store(spark.range(3), f"{version_dir}/rows")
        raise RuntimeError("stopped half way")

    assert (
        spark.read.parquet(f"{get_current_version(spark, output_dir)}/rows").count()
        == 2
    )
    assert [version.number for version in versions(spark, output_dir)] == [2, 1]
    assert list_obsolete_folders(spark, output_dir) == [
        list(versions(spark, output_dir))[1].path
    ]


def test_publish_preserves_unrelated_files_and_previous_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with publish(spark, str(tmp_path)) as version_dir:
        previous_df = store(spark.range(1), f"{version_dir}/rows")
    with publish(spark, str(tmp_path)) as version_dir:
        store(spark.range(5), f"{version_dir}/rows")
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert rows_of(previous_df) == [(0,)]


def test_rerun_supersedes_previous_export(spark, odd_dir, empty_dir, tmp_path):
    output_dir, version_dirs = str(tmp_path), []
    for data_dir in (odd_dir, empty_dir):
        csv_round_trip(spark, data_dir, output_dir)
        version_dirs.append(get_current_version(spark, output_dir))
    assert read_csv(spark, f"{version_dirs[1]}/orders", RAW_ORDER_SCHEMA).count() == 0
    dirs_by_status = dict(rows_of(list_versions(spark, output_dir)))
    assert dirs_by_status == {"obsolete": version_dirs[0], "current": version_dirs[1]}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_dir(spark, "x")
    second = scratch_dir(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert scratch_dir(session_without_checkpoint_dir("local[2]"), "x").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(session_without_checkpoint_dir("yarn"), "x")
