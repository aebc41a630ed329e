"""End-to-end CLI tests, from CSV ingestion to model scoring."""

import logging

import pytest

from lendmart.cli import main
from lendmart.jobs.incremental_refresh import IncrementalMart
from lendmart.jobs.label_runs import LabelMart
from lendmart.jobs.modelling import model_table
from lendmart.policy import STANDARD_LABEL
from tests.support import rows_of, write_sources


@pytest.fixture(autouse=True)
def restored_log_level(caplog):
    caplog.set_level(logging.INFO, "lendmart")


@pytest.fixture
def feed_options(spark, tmp_path):
    return [
        f"--{name.replace('_', '-')}={path}"
        for name, path in write_sources(tmp_path).items()
    ]


def test_scheduled_jobs_run_end_to_end(spark, tmp_path, feed_options, capsys):
    root = str(tmp_path / "mart")
    label_options = ["--root", root, "--dpd", "30", "--mob", "6"]
    assert main(["refresh", "--root", root, *feed_options]) == 0
    assert main(["labels", *label_options, feed_options[0], "2024-07-01"]) == 0
    assert main(["backfill", *label_options, feed_options[0]]) == 0
    assert rows_of(
        LabelMart(spark, root).labels(STANDARD_LABEL).read(), "loan_id", "label"
    ) == [("L1", 1)]
    assert [
        main([job, *label_options]) for job in ("check-model", "train", "score")
    ] == [0, 0, 0]
    assert "verdict" in capsys.readouterr().out
    assert rows_of(
        model_table(spark, root, STANDARD_LABEL, "scores").read(), "loan_id"
    ) == [("L1",)]


def test_applies_batch_from_csv(spark, tmp_path, feed_options):
    root = str(tmp_path / "mart")
    assert main(["apply-batch", "--root", root, "--batch-id", "1", *feed_options]) == 0
    assert rows_of(IncrementalMart(spark, root).feature_store(), "annual_income") == [
        (52_000,),
        (52_000,),
    ]


def test_profiles_source(tmp_path, feed_options, capsys):
    assert main(["profile", str(tmp_path / "loan_ledger")]) == 0
    assert "installment_num|int" in capsys.readouterr().out


def test_query_prints_or_writes_results_without_overwriting(
    spark, tmp_path, odd_data_dir, capsys
):
    command = ["query", "profiling.row_count", "--data-dir", odd_data_dir]
    assert main(command) == 0
    assert "clickstream" in capsys.readouterr().out
    assert main([*command, "--output", str(tmp_path / "counts")]) == 0
    with pytest.raises(Exception, match="already exists"):
        main([*command, "--output", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 4


@pytest.mark.parametrize(
    "name",
    ["row_count", "profiling.absent", "profiling.PREVIEW_ROWS", "profiling.union_all"],
)
def test_unknown_query_is_usage_error(name, capsys):
    with pytest.raises(SystemExit):
        main(["query", name, "--data-dir", "feeds"])
    assert "is no query" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["refresh", "refresh-branches"])
def test_refresh_fails_when_no_features_are_produced(tmp_path, feed_options, job):
    assert main([job, "--root", str(tmp_path / "mart")]) == 1


def test_malformed_date_is_usage_error(tmp_path, feed_options, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "labels",
                "--root",
                str(tmp_path / "mart"),
                "--dpd",
                "30",
                "--mob",
                "6",
                feed_options[0],
                "2024-7-1",
            ]
        )
    assert "not a date" in capsys.readouterr().err
