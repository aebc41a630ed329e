"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from lendmart.queries import (
    features,
    landing,
    model,
    portfolio,
    profiling,
    quality,
    steps,
)
from tests.support import get_physical_plan

LARGE_RESULT_QUERIES = (
    features.asof_join,
    features.click_window_at_loan_date,
    features.forward_fill,
    landing.csv_scan_infer,
    model.roc_auc,
    model.training_set,
    portfolio.prior_default_history,
    portfolio.vintage_default_curves,
    profiling.feature_store_profile,
    quality.duplicate_key_conflicts,
    quality.late_data_leakage,
)


@pytest.fixture(autouse=True)
def tables_count_as_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize(
    "query", LARGE_RESULT_QUERIES, ids=lambda query: query.__name__
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, odd_data_dir, query
):
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, odd_data_dir)),
    )


@pytest.mark.parametrize(
    "query, table, most",
    [
        (model.training_set, "loan_ledger", 2),
        (features.gold_feature_store, "silver_loans", 2),
        (portfolio.prior_default_history, "loan_ledger", 1),
        (portfolio.delinquency_episodes, "loan_ledger", 1),
    ],
)
def test_query_avoids_redundant_ledger_scans(
    spark, odd_data_dir, configure, monkeypatch, query, table, most
):
    configure("spark.sql.adaptive.enabled", "false")
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(query(spark, odd_data_dir)))
    assert 1 <= "".join(plans).count(f"/{table}.parquet]") <= most


def test_label_query_avoids_shuffle_and_prunes_columns(spark, odd_data_dir):
    plan = get_physical_plan(steps.label_definition(spark, odd_data_dir))
    assert "Exchange" not in plan and "balance" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, odd_data_dir):
    assert "EqualTo(snapshot_date,2024-07-01)" in get_physical_plan(
        steps.snapshot_filter(spark, odd_data_dir)
    )


def test_key_only_deduplication_prunes_amount_columns(spark, odd_data_dir):
    assert "loan_amt" not in get_physical_plan(
        features.asof_join_rolling(spark, odd_data_dir)
    )


def test_all_click_features_share_one_window(spark, odd_data_dir):
    assert (
        get_physical_plan(features.rolling_click_features(spark, odd_data_dir)).count(
            "Window ["
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [steps.dedup_by_key, steps.profile_inner_join, steps.rolling_sum],
    ids=lambda query: query.__name__,
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, odd_data_dir, configure, capsys, query
):
    configure("spark.sql.adaptive.enabled", "false")
    query(spark, odd_data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
