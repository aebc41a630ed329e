"""Tests for label store reruns, backfills and incremental reprocessing."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart.jobs import label_runs
from lendmart.jobs.label_runs import LabelMart
from lendmart.operators.columns import MissingColumnsError
from lendmart.plans.labels import build_default_labels, ledger_snapshots
from lendmart.policy import STANDARD_LABEL, LabelDefinition
from lendmart.sources.feeds import LEDGER
from lendmart.sources.snapshots import MissingInputError
from tests.support import day, make_feed_df, get_file_mtimes, rows_of

JUNE = day("2024-06-01")
JULY = day("2024-07-01")
AUGUST = day("2024-08-01")


@pytest.fixture
def mart(spark, tmp_path):
    return LabelMart(spark, str(tmp_path))


def make_mob_6_ledger(spark, *loans):
    """Build a ledger with one row at 6 months on book per (loan ID, snapshot date, missed installments) tuple."""
    base_row = {"installment_num": "6", "due_amt": "1"}
    rows = [
        {"loan_id": loan_id, "snapshot_date": str(dt), "overdue_amt": str(missed)}
        for loan_id, dt, missed in loans
    ]
    return make_feed_df(spark, LEDGER, *(base_row | row for row in rows))


def get_partition_mtimes(mart, partition_date):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(mart.root).items()
        if f"={partition_date}" in path
    }


def read_stored_labels(mart, definition=STANDARD_LABEL):
    return rows_of(mart.labels(definition).read(), "loan_id", "label")


def test_rerun_overwrites_or_clears_only_requested_partitions_in_every_layer(
    spark, mart
):
    label_runs.run_label_pipeline(
        mart,
        make_mob_6_ledger(spark, ("a", JUNE, 0), ("b", JULY, 0), ("c", AUGUST, 1)),
        STANDARD_LABEL,
    )
    june_mtimes = get_partition_mtimes(mart, JUNE)
    restated_df = make_mob_6_ledger(spark, ("a", JUNE, 1), ("b", JULY, 1))
    for _ in range(2):
        assert (
            label_runs.run_label_pipeline(
                mart, restated_df, STANDARD_LABEL, [JULY, AUGUST]
            )
            == 1
        )
    assert read_stored_labels(mart) == [("a", 0), ("b", 1)]
    assert (
        mart.extracts.read([AUGUST]).count()
        == mart.snapshots.read([AUGUST]).count()
        == 0
    )
    assert june_mtimes and get_partition_mtimes(mart, JUNE) == june_mtimes


def test_writes_header_only_extract_for_date_without_rows(spark, mart):
    assert (
        label_runs.run_label_pipeline(
            mart, make_mob_6_ledger(spark, ("a", JUNE, 0)), STANDARD_LABEL, [JULY]
        )
        == 0
    )
    (extract_path,) = Path(mart.extracts.folder(JULY)).glob("*.csv")
    assert extract_path.read_text().splitlines() == [",".join(LEDGER.columns)]


def test_writes_nothing_for_malformed_date_or_missing_column(spark, mart):
    ledger_df = make_mob_6_ledger(spark, ("a", JULY, 0))
    with pytest.raises(ValueError, match="2024-7-1"):
        label_runs.run_label_pipeline(
            mart, ledger_df, STANDARD_LABEL, [JULY, "2024-7-1"]
        )
    with pytest.raises(MissingColumnsError, match="due_amt"):
        label_runs.run_label_pipeline(
            mart, ledger_df.drop("due_amt"), STANDARD_LABEL, [JULY]
        )
    assert not get_file_mtimes(mart.root)


def test_stage_with_missing_input_fails_without_modifying_files(spark, mart):
    stages = [
        partial(label_runs.build_snapshots, mart),
        partial(label_runs.build_labels, mart, STANDARD_LABEL),
    ]
    for stage in stages:
        with pytest.raises(MissingInputError):
            stage()
    # July has labels but no extract or snapshot; August is missing only its extract.
    ledger_df = make_mob_6_ledger(
        spark, ("a", JUNE, 0), ("b", JULY, 1), ("c", AUGUST, 0)
    )
    label_runs.extract_ledger(mart, ledger_df, [JUNE])
    mart.snapshots.replace(ledger_snapshots(ledger_df), [JUNE, AUGUST])
    mart.labels(STANDARD_LABEL).replace(
        build_default_labels(ledger_snapshots(ledger_df), STANDARD_LABEL)
    )
    mtimes_before = get_file_mtimes(mart.root)
    for stage, missing_date in zip(stages, [AUGUST, JULY]):
        for dates in ([missing_date], [JUNE, missing_date], None):
            with pytest.raises(MissingInputError, match=str(missing_date)):
                stage(dates)
    assert get_file_mtimes(mart.root) == mtimes_before
    assert rows_of(label_runs.layer_report(mart, STANDARD_LABEL)) == [
        (JUNE, 1, 1, 1, 0),
        (JULY, None, None, 1, 1),
        (AUGUST, None, 1, 1, 0),
    ]


def test_extra_columns_from_any_run_are_preserved_in_bronze_and_silver_only(
    spark, mart
):
    extra_columns_by_date = {
        JUNE: {},
        JULY: {"desk.code": " 07 ", "dpd": "x"},
        AUGUST: {"dpd": "y", "extract_date": "z"},
    }
    for dt, extra_columns in extra_columns_by_date.items():
        ledger_df = make_mob_6_ledger(spark, ("a", dt, 0)).withColumns(
            {name: F.lit(value) for name, value in extra_columns.items()}
        )
        label_runs.run_label_pipeline(mart, ledger_df, STANDARD_LABEL, [dt])
    expected = [(" 07 ", "x", None), (None, "y", "z"), (None, None, None)]
    assert (
        rows_of(mart.extracts.read(), "`desk.code`", "dpd", "source_extract_date")
        == expected
    )
    assert (
        rows_of(
            mart.snapshots.read(),
            "`desk.code`",
            "loan_ledger_dpd",
            "source_extract_date",
        )
        == expected
    )
    assert rows_of(mart.snapshots.read(), "dpd") == [(0,)] * 3
    assert len(mart.labels(STANDARD_LABEL).read().columns) == 5


def test_label_definitions_do_not_overwrite_each_other(spark, mart):
    lenient_definition = LabelDefinition(dpd=60, mob=6)
    label_runs.run_label_pipeline(
        mart, make_mob_6_ledger(spark, ("a", JULY, 1)), STANDARD_LABEL
    )
    label_runs.build_labels(mart, lenient_definition)
    assert (read_stored_labels(mart), read_stored_labels(mart, lenient_definition)) == (
        [("a", 1)],
        [("a", 0)],
    )


def test_interrupted_backfill_resumes_with_pending_dates(spark, mart, monkeypatch):
    ledger_df = make_mob_6_ledger(
        spark, ("a", JUNE, 0), ("b", JULY, 1), ("c", AUGUST, 0), ("d", "n/a", 0)
    )
    original_build_labels = label_runs.build_labels

    def interrupt_on_july(mart, definition, dates):
        if JULY in dates:
            raise InterruptedError
        return original_build_labels(mart, definition, dates)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(label_runs, "build_labels", interrupt_on_july)
        label_runs.backfill(mart, ledger_df, STANDARD_LABEL, dates_per_step=1)
    june_mtimes = get_partition_mtimes(mart, JUNE)

    assert label_runs.backfill(mart, ledger_df, STANDARD_LABEL) == [JULY, AUGUST]
    assert label_runs.backfill(mart, ledger_df, STANDARD_LABEL) == []
    assert get_partition_mtimes(mart, JUNE) == june_mtimes
    assert rows_of(label_runs.backfill_report(mart, STANDARD_LABEL)) == [
        (JUNE, 1, 1, 1, 0, 1),
        (JULY, 1, 1, 1, 1, 2),
        (AUGUST, 1, 1, 1, 0, 2),
    ]


def test_reprocesses_only_dates_affected_by_new_rows(spark, mart):
    existing_df = make_mob_6_ledger(spark, ("a", JUNE, 0), ("b", JULY, 0))
    new_df = make_mob_6_ledger(spark, ("c", JULY, 1), ("d", AUGUST, 0))
    label_runs.run_label_pipeline(mart, existing_df, STANDARD_LABEL)
    june_mtimes = get_partition_mtimes(mart, JUNE)
    report_df = label_runs.reprocess_affected_dates(
        mart, existing_df.union(new_df), new_df, STANDARD_LABEL
    )
    assert rows_of(report_df) == [(JULY, 1, 1, 2, 0, 1), (AUGUST, 1, 0, 1, 0, 0)]
    assert read_stored_labels(mart) == [("a", 0), ("b", 0), ("c", 1), ("d", 0)]
    assert get_partition_mtimes(mart, JUNE) == june_mtimes
