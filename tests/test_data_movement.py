"""Tests that jobs avoid unnecessary shuffle and write volume. All rows are synthetic."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendmart.model import challenger, examples, logistic
from lendmart.operators import sieve
from lendmart.operators.temporal import build_timeline_with_counts
from lendmart.plans import features, silver
from lendmart.queries.inputs import export_csv
from lendmart.runtime import create_small_df
from lendmart.sources.csv import read_csv
from lendmart.sources.feeds import CLICKSTREAM, CUSTOMER_SNAPSHOT_KEY, LEDGER
from lendmart.sources.histories import HistoryTable
from lendmart.sources.tables import ChangeLog, ParquetTable, last_published
from tests.support import day, make_feed_df, get_physical_plan, rows_of


@pytest.mark.parametrize("slots, most", [(1, 5000), (sieve.SLOTS, 505)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, slots, most
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 500")
    matched, unmatched = map(
        rows_of, sieve.KeyBloomFilter(keys_df, F.xxhash64("key")).split(df)
    )
    assert set(rows_of(keys_df)) <= set(matched) and len(matched) <= most
    assert len(matched + unmatched) == len(set(matched + unmatched)) == 5000


def test_ledger_deduplication_compares_only_rows_with_duplicate_keys(
    spark, monkeypatch
):
    key = {"customer_id": "A", "snapshot_date": "2024-01-01"}
    duplicates = [key | {"loan_id": "", "balance": "2"}, key | {"balance": "1"}]
    bronze_df = make_feed_df(
        spark,
        LEDGER,
        *duplicates,
        *(key | {"loan_id": f"L{n}"} for n in range(20)),
        {"loan_id": "L"},
    )
    expected = rows_of(silver.silver_loans(bronze_df))
    input_counts = []
    keep_lowest = silver.keep_lowest
    monkeypatch.setattr(
        silver,
        "keep_lowest",
        lambda df, key: input_counts.append(df.count()) or keep_lowest(df, key),
    )
    assert rows_of(silver.silver_loans(bronze_df, sieved=True)) == expected
    assert (len(expected), input_counts) == (21, [2])


def test_unchanged_rows_skip_deduplication_when_changes_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    def last_published_spy(versions_df, key):
        input_counts.append(versions_df.count())
        return last_published(versions_df, key)

    monkeypatch.setattr("lendmart.runtime.MAX_BROADCAST_BYTES", 0)
    change_log = ChangeLog(
        spark, str(tmp_path), ["id"], batches_per_state=2, choose=last_published_spy
    )
    input_counts = []
    change_log.publish(spark.range(100).selectExpr("id", "1 AS x"), 1)
    change_log.publish(spark.range(97, 102).selectExpr("id", "2 AS x"), 2)
    assert rows_of(change_log.read()) == [(n, 1 + (n >= 97)) for n in range(102)]
    assert rows_of(
        change_log.read(lambda df: df.filter("id IN (5, 98)"), many=True)
    ) == [(5, 1), (98, 2)]
    assert input_counts[-2:] == [8, 2]


def test_sources_and_tables_are_compressed_and_round_trip(spark, tmp_path):
    ledger_df = make_feed_df(
        spark, LEDGER, {"loan_id": ' two\n"lines", é '}, {"customer_id": "A"}
    )
    source = export_csv(spark, {LEDGER: ledger_df}, str(tmp_path))[LEDGER.name]
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.replace(read_csv(spark, source, multiline=True))
    assert rows_of(table.read()) == rows_of(ledger_df, *LEDGER.columns)
    assert {path.suffix for path in (tmp_path / LEDGER.name).glob("part-*")} == {".gz"}
    footers = [pq.read_metadata(path) for path in (tmp_path / "table").glob("part-*")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_click_timeline_and_windows_share_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        {"customer_id": "A", "snapshot_date": f"2024-01-0{n}", "fe_1": str(n)}
        for n in (1, 2, 3)
    ]
    clicks_df = silver.typed_clicks(make_feed_df(spark, CLICKSTREAM, *rows))
    features_df = features.build_click_features(
        clicks_df,
        build_timeline_with_counts(
            [clicks_df.filter("fe_1 = 2")], CUSTOMER_SNAPSHOT_KEY
        ),
    )
    assert re.findall("Exchange|Join", get_physical_plan(features_df))[0] == "Join"
    assert rows_of(features_df, "snapshot_date", "fe_1_sum_90d") == [
        (day("2024-01-02"), 3)
    ]


def test_click_windows_are_computed_only_for_timeline_with_identical_rounding(spark):
    key_exprs = (
        "nullif(string(id % 4), '3') AS customer_id",
        "date_from_unix_date(int(id DIV 4)) AS snapshot_date",
    )
    measure_exprs = (
        f"IF(id DIV 4 % {n} = 0, NULL, sqrt(id + {n})) AS fe_{n}" for n in range(1, 21)
    )
    clicks_df = (
        spark.range(800)
        .filter("id % 7 > 0")
        .selectExpr(*key_exprs, *measure_exprs)
        .repartition(3)
    )
    loans_df = spark.range(0, 1000, 5).filter("id % 4 > 0").selectExpr(*key_exprs)
    features_df = features.build_click_features(
        clicks_df,
        build_timeline_with_counts([loans_df, loans_df], CUSTOMER_SNAPSHOT_KEY),
    )
    assert "Window" not in get_physical_plan(features_df)
    expected_df = features.build_click_features(clicks_df).join(
        loans_df, list(CUSTOMER_SNAPSHOT_KEY), "semi"
    )
    assert features_df.dtypes == expected_df.dtypes
    assert rows_of(features_df) == rows_of(expected_df) != []


def test_gradient_check_does_not_explode_features(spark):
    values = np.arange(80.0).reshape(40, 2) ** 2 + [0, 1e9]
    labels = np.arange(40) % 2
    df = create_small_df(
        spark,
        zip(labels.tolist(), values.tolist()),
        "label int, features array<double>",
    )
    stats_df = logistic._residual_stats(df.repartition(3), (-1.0, 0.001, 0.0))
    assert "Generate" not in get_physical_plan(stats_df)
    residuals = 1 / (1 + np.exp(1 - 0.001 * values[:, 0])) - labels
    for row, column in zip(rows_of(stats_df)[1:], values.T, strict=True):
        covariance = np.cov(residuals, column, bias=True)[0, 1]
        assert row[1:] == pytest.approx(
            (residuals.mean(), np.abs(residuals).max(), covariance, column.std(ddof=1))
        )


def test_late_arriving_row_does_not_load_full_history_for_all_customers(
    spark, tmp_path
):
    schema = "customer_id string, snapshot_date date"
    dates = [day(f"2024-0{month}-01") for month in (1, 2, 3)]
    history = HistoryTable(ParquetTable(spark, str(tmp_path)), buckets=2)
    history.replace(
        create_small_df(
            spark,
            [(f"c{n}", snapshot_date) for n in range(400) for snapshot_date in dates],
            schema,
        )
    )
    batch = [
        ("c0", day("2024-01-15")),
        *((f"c{n}", day("2024-03-15")) for n in range(1, 300)),
    ]
    # c345 hashes to the same slot as c0, so the same dates are looked up for both.
    expected = [
        ("c0", dates[0]),
        ("c345", dates[0]),
        *((f"c{n}", dates[2]) for n in range(1, 300)),
    ]
    assert rows_of(history.rows_for(create_small_df(spark, batch, schema))) == sorted(
        expected
    )


def test_random_forest_task_count_exceeds_cores_only_to_limit_memory(spark, configure):
    configure("spark.sql.shuffle.partitions", "600")
    task_counts = [
        challenger.training_task_count(spark, row_count)
        for row_count in (100, 1_000_000, 10_000_000)
    ]
    assert task_counts == [1, spark.sparkContext.defaultParallelism, 40]


def test_opening_features_aggregates_only_earliest_rows_per_loan(spark, monkeypatch):
    rows = [
        (f"L{n}", "A", day(f"2024-0{month}-01"), float(month))
        for n in (1, 2, 3)
        for month in range(n, 9)
    ]
    feature_store_df = create_small_df(
        spark, rows, "loan_id string, customer_id string, snapshot_date date, x double"
    )
    input_counts = []
    first_values = examples.first_values
    monkeypatch.setattr(
        examples,
        "first_values",
        lambda df, *key: input_counts.append(df.count()) or first_values(df, *key),
    )
    assert rows_of(examples.opening_features(feature_store_df), "loan_id", "x") == [
        ("L1", 1),
        ("L2", 2),
        ("L3", 3),
    ]
    assert input_counts == [3]
