"""Tests that sketch-based approximate queries stay within their documented error bounds."""

import pytest

from lendmart.queries import (
    model,
    model_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
)
from tests.brute_force import rank_error
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(params=["large_data_dir", "odd_data_dir"])
def feeds(request):
    return request.getfixturevalue(request.param)


def test_approx_quantile_within_error_bound(spark, feeds):
    cells = run_sql(
        f"SELECT * FROM ({profiling_sql.NUMERIC_CELLS}) WHERE source_table LIKE 'customer%'",
        feeds,
    )
    values = {
        name: group.dropna().to_numpy()
        for name, group in cells.to_pandas().groupby("column_name")["value"]
    }
    estimates = profiling.approx_quantile(spark, feeds).collect()
    assert len(estimates) == 64
    for name, percentile, count, estimate in estimates:
        assert count == len(values[name])
        assert (
            rank_error(values[name], estimate, percentile / 100) <= 0.0001 * count + 1
        )


def test_approx_cardinality_within_error_bound(spark, feeds):
    sql = f"SELECT source_table, column_name, count(value), count(DISTINCT value) FROM ({profiling_sql.RAW_CELLS})"
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(f"{sql} GROUP BY ALL", feeds).to_pylist()
    )
    assert sorted(profiling.approx_cardinality(spark, feeds).collect()) == [
        (*exact_fields, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *exact_fields, distinct_count in exact_rows
    ]


def test_approx_roc_auc_within_error_bound(spark, feeds):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(model_sql.FEATURE_AUCS, feeds).to_pylist()
    )
    assert sorted(model.approx_roc_auc(spark, feeds).collect()) == [
        (*exact_fields, pytest.approx(auc, abs=0.002))
        for *exact_fields, auc in exact_rows
    ]


def test_imputes_anomalies_with_one_approx_median_per_column(spark, feeds):
    result_df = quality.median_impute(spark, feeds)
    expected_sql = f"""
        SELECT rule_name AS column_name, customer_id, snapshot_date, parsed_value, reason IS NOT NULL AS imputed
        FROM ({quality_sql.CHECKED_VALUES}) WHERE rule_name != 'annual_income'
    """
    assert_matches_sql(result_df.drop("repaired_value"), expected_sql, feeds)
    for _, group in result_df.toArrow().to_pandas().groupby("column_name"):
        (median,) = set(group.repaired_value[group.imputed])
        values = group.parsed_value.dropna().to_numpy()
        assert rank_error(values, median, 0.5) <= 0.01 * len(values) + 1
        assert (group.repaired_value == group.parsed_value)[~group.imputed].all()


def test_winsorizes_incomes_at_one_approx_percentile(spark, feeds):
    result_df = quality.winsorize_upper(spark, feeds)
    result_pdf = result_df.toArrow().to_pandas()
    values = result_pdf.parsed_income.dropna().to_numpy()
    cap = result_pdf.repaired_income.max()
    assert rank_error(values, cap, 0.99) <= 0.0001 * len(values) + 1
    expected_sql = f"""
        SELECT customer_id, snapshot_date, parsed_value AS parsed_income,
            IF(parsed_value >= 0, least(parsed_value, {cap}), 0) AS repaired_income
        FROM ({quality_sql.CHECKED_VALUES}) WHERE rule_name = 'annual_income'
    """
    assert_matches_sql(result_df, expected_sql, feeds)
