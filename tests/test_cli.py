import pytest

from rowsmith import cli
from rowsmith.plans import sales
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    options = [
        "--data-dir",
        sample_dir,
        "--year",
        "2023",
        "--calendar",
        "--save",
        output_dir,
    ]
    cli.main(["cumulative_running_total", *options])
    expected = rows_of(
        sales.cumulative_running_total(spark, sample_dir, 2023, calendar=True)
    )
    assert_same_rows(spark.read.parquet(output_dir), expected)
    sorted_rows = sorted(expected, key=lambda row: row[2])
    assert [row[0] for row in sorted_rows] == [str(month) for month in range(1, 13)]


def test_prints_result(sample_dir, capsys):
    categories = ["--categories", "Services", "Training"]
    cli.main(
        [
            "salesperson_category_matrix",
            "--data-dir",
            sample_dir,
            *categories,
            "--show",
            "2",
        ]
    )
    assert "training_rev" in capsys.readouterr().out


def test_every_job_supports_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *[[name] for name in cli.find_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--output-dir" in capsys.readouterr().out
