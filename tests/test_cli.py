"""Tests for the command-line interface."""

import pytest

from farelane.cli import main
from farelane.jobs import discover_jobs
from farelane.sources.history_csv import STANDARD_HEADER
from tests.support import assert_same_rows, query_with_shared_relations


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith((".", "?")) for line in lines)


def test_run_applies_filters_and_writes_output(spark, odd_dir, tmp_path, warehouse):
    output = str(tmp_path / "cards")
    path_args = ["--data", odd_dir, "--warehouse", warehouse, "--output", output]
    main(
        [
            "run",
            "ops_kpi_cards",
            *path_args,
            "--source",
            "Quay",
            "--first-date",
            "2019-02-06",
        ]
    )
    statement = """
        SELECT count(*) AS rides, sum(fare) AS total_revenue FROM priced_rides
        WHERE source = 'Quay' AND ride_date >= '2019-02-06'"""
    cards_df = spark.read.parquet(output).select("rides", "total_revenue")
    assert_same_rows(cards_df, query_with_shared_relations(odd_dir, statement))


def test_run_rejects_unsupported_job_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "latest_rides", "--data", odd_dir, "--every", "1 second"])
    assert "latest_rides takes no pace options" in capsys.readouterr().err


def test_run_reports_missing_input_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "latest_rides", "--data", str(tmp_path)])
    assert "live_rides.parquet" in capsys.readouterr().err


def test_clean_csv_reports_row_counts_or_missing_input(spark, tmp_path, capsys, caplog):
    args = ["clean-csv", str(tmp_path / "rides.csv"), str(tmp_path / "out")]
    with pytest.raises(SystemExit):
        main(args)
    assert "rides.csv does not exist" in capsys.readouterr().err
    (tmp_path / "rides.csv").write_text(
        f"{STANDARD_HEADER}\na,1,,,,,,9.5\nb,2,,,,,,NA\n"
    )
    main(args)
    assert "Loaded 2 rows and dropped 1 without a price" in caplog.text
