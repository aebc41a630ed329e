"""Tests for file sources and stored tables. The edge-case and corrupt text is synthetic test data."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendmart import runtime
from lendmart.runtime import create_small_df
from lendmart.sources import csv, landing
from lendmart.sources.feeds import CUSTOMER_SNAPSHOT_KEY
from lendmart.sources.histories import HistoryTable
from lendmart.sources.merged import MergedTable, min_month_filter
from lendmart.sources.snapshots import SnapshotTable
from lendmart.sources.tables import BatchLog, ChangeLog, ParquetTable
from tests.odd_feeds import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    get_physical_plan,
    rows_of,
    corrupt_parquet_files,
    count_parquet_rows,
)

JULY = day("2024-07-01")
AUGUST = day("2024-08-01")
SEPTEMBER = day("2024-09-01")
SNAPSHOT_SCHEMA = "key string, snapshot_date date, x int"
CUSTOMER_SNAPSHOT_SCHEMA = "customer_id string, snapshot_date date, x int"


def with_failing_column(df):
    """Return a DataFrame with the same columns that fails the job when a positive ``x`` is evaluated."""
    return df.repartition(1).withColumn(
        "x", F.when(F.col("x") > 0, F.raise_error("stopped")).otherwise(0)
    )


@pytest.mark.parametrize("partitions", [1, len(EDGE_CASE_TEXTS)])
def test_csv_round_trips_edge_case_text(spark, tmp_path, partitions):
    df = create_small_df(
        spark,
        [(text, text, text) for text in EDGE_CASE_TEXTS],
        "a string, b string, c string",
    )
    csv.write_csv(df.repartition(partitions), str(tmp_path / "out"))
    assert_same_rows(
        csv.read_csv(spark, str(tmp_path / "out"), multiline=True), df.replace("", None)
    )


def test_read_csv_handles_ragged_rows_and_mixed_case_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Customer_ID,Age\r\nc1\r\n"c,2",3,4\r\n,""\r\n')
    df = csv.read_csv(spark, str(tmp_path))
    assert (df.columns, rows_of(df)) == (
        ["customer_id", "age"],
        [("c,2", "3"), ("c1", None), (None, None)],
    )
    assert csv.read_typed_csv(spark, str(tmp_path)).dtypes == [
        ("customer_id", "string"),
        ("age", "int"),
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("broadcast_limit", [0, runtime.MAX_BROADCAST_BYTES])
def test_read_rows_applies_header_to_every_file_split(
    spark, tmp_path, configure, monkeypatch, broadcast_limit
):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(landing, "_STRETCH_BYTES", 3000)
    monkeypatch.setattr(
        landing, "_SCHEMES_OF_ARROW", ("file:",) if broadcast_limit else ()
    )
    (tmp_path / "long one.csv").write_text(
        "\n \nY,X\n" + "".join(f"y{n},x{n}\n" for n in range(1000))
    )
    (tmp_path / "short.csv").write_text(
        "\ufeffx,z\r\nx,z" + ",surplus" * 30_000, encoding="utf-8"
    )
    headers_df = landing.read_headers(spark, str(tmp_path))
    df = landing.read_rows(spark, str(tmp_path), headers_df, ["x", "y"])
    assert rows_of(df, "x", "y") == [
        ("x", None),
        *sorted((f"x{n}", f"y{n}") for n in range(1000)),
    ]


def test_read_headers_does_not_read_entire_file(spark, tmp_path):
    # The file is deliberately truncated, so reading it to the end would fail.
    lines = "".join(f"{n * 7919},{n}\n" for n in range(500_000))
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(f"\nX,y\n{lines}".encode(), 1)[:-5000]
    )
    assert rows_of(landing.read_headers(spark, str(tmp_path)), "header") == [
        (["x", "y"],)
    ]


def test_read_valid_files_rejects_too_many_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "wide.csv").write_text(
        ",".join(f"c{n}" for n in range(landing.MAX_COLUMNS + 1))
    )
    with pytest.raises(ValueError, match="different columns"):
        landing.read_valid_files(
            spark,
            str(tmp_path / "in"),
            ["c0"],
            ["c0"],
            ParquetTable(spark, str(tmp_path / "out")),
        )


def test_write_files_splits_long_file_and_repeats_header(spark, tmp_path):
    lines = [
        ("f", "a.csv", line_no, text)
        for line_no, text in enumerate(["", "h", "1", "2", "3", "4"])
    ]
    schema = "feed string, file_name string, line_no long, line_text string"
    landing.write_files(
        create_small_df(spark, lines, schema), str(tmp_path / "out"), lines_per_part=4
    )
    assert sorted(path.read_text() for path in tmp_path.rglob("part-*.txt")) == [
        "h\n1\n2\n",
        "h\n3\n4\n",
    ]


def test_parquet_table_overwrites_all_rows_and_is_missing_after_failed_write(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    assert [table.replace(spark.range(count)) for count in (5, 0, 2)] == [5, 0, 2]
    assert rows_of(table.read()) == [(0,), (1,)]
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_failing_column(spark.range(3).toDF("x")))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_log_overwrites_replayed_batch_and_sorts_ids_numerically(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    for batch_id, rows in [
        (2, [("a", 1), ("b", 1)]),
        (10, [("a", 7)]),
        (10, [("a", 5)]),
    ]:
        log.write(create_small_df(spark, rows, "key string, x int"), batch_id)
    with pytest.raises(Exception, match="stopped"):
        log.write(with_failing_column(log.read()), 11)
    assert (log.batch_ids(), rows_of(log.read())) == (
        [2, 10],
        [("a", 1), ("a", 5), ("b", 1)],
    )


def test_change_log_reads_latest_state_and_subsequent_changes(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), ["key"], batches_per_state=3)
    expected = {}
    for batch_id, changes in [
        (0, {"a": 1, "b": 1}),
        (1, {"a": 7}),
        (2, {"a": None}),
        (2, {"a": None}),
        (3, {"b": 5}),
    ]:
        log.publish(
            create_small_df(spark, changes.items(), "key string, x int"), batch_id
        )
        expected |= changes
        assert rows_of(log.read()) == sorted(expected.items())
    input_dirs = {"/".join(Path(path).parts[-3:-1]) for path in log.read().inputFiles()}
    assert input_dirs == {"states/batch_id=2", "changes/batch_id=3"}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_snapshot_table_overwrites_or_clears_only_requested_partitions(
    spark, tmp_path, file_format
):
    table = SnapshotTable(spark, str(tmp_path / "table"), SNAPSHOT_SCHEMA, file_format)
    assert table.read().count() == table.read([JULY]).count() == 0
    assert (
        table.replace(
            create_small_df(
                spark,
                [("a", date, 1) for date in (JULY, AUGUST, SEPTEMBER, None)],
                SNAPSHOT_SCHEMA,
            )
        )
        == 3
    )
    original_mtimes = get_file_mtimes(table.folder(SEPTEMBER))

    assert (
        table.replace(
            create_small_df(
                spark, [("b", JULY, 2), ("b", SEPTEMBER, 2)], SNAPSHOT_SCHEMA
            ),
            [JULY, "2024-08-01"],
        )
        == 1
    )
    assert rows_of(table.read()) == [("a", SEPTEMBER, 1), ("b", JULY, 2)]
    assert get_file_mtimes(table.folder(SEPTEMBER)) == original_mtimes
    assert rows_of(table.read([AUGUST])) == []
    assert all("2024-07-01" in path for path in table.read([JULY]).inputFiles())


@pytest.mark.parametrize("broadcast_limit", [0, runtime.MAX_BROADCAST_BYTES])
def test_merge_is_incremental_and_atomic(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
    table = MergedTable(
        spark, str(tmp_path), CUSTOMER_SNAPSHOT_KEY, batches_per_state=3
    )

    def merge(*rows):
        return table.merge(create_small_df(spark, rows, CUSTOMER_SNAPSHOT_SCHEMA))

    assert merge(("a", JULY, 1), ("b", JULY, 1), ("a", AUGUST, 1)) == 3
    original_df = table.read()
    original_mtimes = get_file_mtimes(tmp_path)
    assert (merge(("a", JULY, 2), ("a", JULY, 2)), merge()) == (1, 0)
    assert (
        count_parquet_rows(tmp_path) == 4
        and original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )

    with pytest.raises(Exception, match="stopped"):
        table.merge(
            with_failing_column(
                create_small_df(spark, [("a", AUGUST, 3)], CUSTOMER_SNAPSHOT_SCHEMA)
            )
        )
    assert rows_of(table.read()) == [("a", JULY, 2), ("a", AUGUST, 1), ("b", JULY, 1)]
    assert rows_of(original_df, "x") == [(1,)] * 3 and table.superseded_folders() == []

    merge(("b", JULY, 5))
    assert rows_of(table.read()) == [("a", JULY, 2), ("a", AUGUST, 1), ("b", JULY, 5)]
    assert all("states/batch_id=3" in path for path in table.read().inputFiles())
    assert len(table.superseded_folders()) == 4
    corrupt_parquet_files(tmp_path, f"month={JULY}")
    assert rows_of(
        table.read(lambda df: df.filter(min_month_filter(day("2024-08-15"))))
    ) == [("a", AUGUST, 1)]


def test_merged_table_accepts_empty_first_batch(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), CUSTOMER_SNAPSHOT_KEY)
    for rows in ([], [("a", JULY, 1)]):
        table.merge(create_small_df(spark, rows, CUSTOMER_SNAPSHOT_SCHEMA))
        assert rows_of(table.read()) == rows


def test_history_lookup_reads_only_batch_customers_as_of_batch_dates(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "10000")
    rows = [(f"c{n}", date, n) for n in range(50) for date in (JULY, AUGUST, SEPTEMBER)]
    HistoryTable(ParquetTable(spark, str(tmp_path)), buckets=5).replace(
        create_small_df(spark, rows, CUSTOMER_SNAPSHOT_SCHEMA)
    )
    history = HistoryTable(ParquetTable(spark, str(tmp_path)))
    result_df = history.rows_for(
        create_small_df(spark, [("c7", day("2024-08-31"), 0)], CUSTOMER_SNAPSHOT_SCHEMA)
    )
    assert rows_of(result_df) == [("c7", AUGUST, 7)]
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "EqualTo(customer_id,c7)" in get_physical_plan(result_df)
    assert "PartitionFilters: []" not in get_physical_plan(result_df)
    assert (
        rows_of(history.rows_for(create_small_df(spark, [], CUSTOMER_SNAPSHOT_SCHEMA)))
        == []
    )
    assert history.replace(create_small_df(spark, [], CUSTOMER_SNAPSHOT_SCHEMA)) == 0
    assert (
        rows_of(
            history.rows_for(create_small_df(spark, rows, CUSTOMER_SNAPSHOT_SCHEMA))
        )
        == []
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
