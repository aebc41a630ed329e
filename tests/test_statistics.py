"""Tests for quantiles, range rules, running totals, AUC, drift, profiling and splits against brute-force results."""

import logging
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.operators import profiling, quality, roc, splits
from lendmart.operators.cumulative import add_running_totals
from lendmart.operators.drift import compute_psi
from lendmart.operators.quantiles import (
    exact_quantiles,
    quantiles_from_counts,
    count_values,
)
from lendmart.operators.type_inference import with_inferred_types
from lendmart.runtime import create_small_df
from tests.brute_force import pairwise_auc
from tests.support import rows_of

NAN = float("nan")

_RNG = np.random.default_rng(5)
DISTRIBUTIONS = {
    "spread": _RNG.lognormal(10, 2, 200_001),
    "one value holds a third": np.concatenate(
        [np.full(30_000, 0.5), _RNG.random(60_000)]
    ),
    "two clusters": np.concatenate(
        [_RNG.normal(-1e9, 1e-3, 25_000), _RNG.normal(1e9, 1, 25_000)]
    ),
    "few values": _RNG.integers(0, 4, 50_000).astype(float),
    "tiny": np.array([3.0, 1.0]),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_are_exact_after_candidate_pruning(spark, shape):
    values = DISTRIBUTIONS[shape]
    probabilities = (0.0, 0.001, 0.25, 0.5, 0.99, 1.0)
    df = (
        create_small_df(spark, [(value,) for value in [*values, None, NAN]], "x double")
        .repartition(8)
        .cache()
    )
    quantile_specs = [("x", p) for p in probabilities]
    assert exact_quantiles(df, quantile_specs, max_candidates=1) == list(
        np.quantile(values, probabilities, method="inverted_cdf")
    )
    interpolated = exact_quantiles(
        df, quantile_specs, interpolate=True, max_candidates=1
    )
    assert interpolated == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12, abs=1e-6
    )
    df.unpersist()


def test_quantiles_from_batch_counts_match_exact_quantiles(spark):
    df = spark.range(300).selectExpr(
        "id", "IF(id < 200, double(id * id % 37), double('NaN')) AS x", "int(NULL) AS y"
    )
    quantile_specs = [("x", p) for p in (0.0, 0.07, 0.5, 0.99, 1.0)] + [
        ("id", 0.07),
        ("id", 0.99),
        ("y", 0.5),
    ]
    even_counts, odd_counts = (
        count_values(df.filter(f"id % 2 = {remainder}"), df.columns)
        for remainder in (0, 1)
    )
    assert quantiles_from_counts(
        even_counts.union(odd_counts), quantile_specs
    ) == exact_quantiles(df, quantile_specs)


def test_quantile_of_all_null_column_is_none(spark):
    assert exact_quantiles(
        create_small_df(spark, [(None,)], "x double"), [("x", 0.5)]
    ) == [None]


def test_severity_uses_exclusive_thresholds_and_sets_log_level(spark, caplog):
    expected = {
        0: "OK",
        1: "INFO",
        5: "INFO",
        6: "WARNING",
        20: "WARNING",
        21: "CRITICAL",
    }
    counts = [("x", bad_rows, 100) for bad_rows in expected] + [("x", 0, 0)]
    with caplog.at_level(logging.INFO, "lendmart"):
        rates = quality.add_severity(
            create_small_df(
                spark, counts, "rule_name string, bad_rows long, total_rows long"
            )
        )
        assert [row.severity for row in quality.log_findings(rates).collect()] == [
            *expected.values(),
            "OK",
        ]
    assert [record.levelname for record in caplog.records] == [
        "INFO",
        *list(expected.values())[1:],
        "INFO",
    ]


def test_imputation_and_winsorization_replace_only_invalid_values(spark):
    df = create_small_df(
        spark, [(value,) for value in (17.0, 18.0, 100.0, 101.0, None, NAN)], "x double"
    )

    def collect_values(column):
        return [row[0] for row in df.select(column).collect()]

    bounded_rule = quality.RangeRule("x", 18, 100)
    min_only_rule = quality.RangeRule("x", 18)
    assert collect_values(bounded_rule.reason()) == [
        "low",
        None,
        None,
        "high",
        "missing",
        "missing",
    ]
    assert collect_values(quality.imputed(bounded_rule, 30)) == [
        30,
        18,
        100,
        30,
        30,
        30,
    ]
    assert collect_values(quality.imputed(bounded_rule, None)) == [
        None,
        18,
        100,
        None,
        None,
        None,
    ]
    assert collect_values(quality.winsorize(min_only_rule, 99)) == [0, 18, 99, 99, 0, 0]
    assert collect_values(quality.winsorize(min_only_rule, None)) == [
        0,
        18,
        100,
        101,
        0,
        0,
    ]


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_sizes = {"large": 500, "small": 2}
    rows = [(group, n, n) for group, size in group_sizes.items() for n in range(size)]
    totals = add_running_totals(
        create_small_df(spark, rows, "g string, x int, n long"), ["g"], "x", ["n"]
    )
    assert rows_of(totals) == [
        (group, x, n, sum(range(x)), sum(range(group_sizes[group])))
        for group, x, n in rows
    ]


def test_auc_gives_ties_half_weight_and_requires_both_classes(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    labels = np.array([rng.random() < 0.2 for _ in range(6000)], dtype=int)
    scores = {
        "smooth": labels + np.array([rng.gauss() for _ in labels]),
        "constant": np.ones(len(labels)),
    }
    scores["tied"] = scores["smooth"].round()
    rows = [
        (name, float(x), int(label))
        for name, values in scores.items()
        for x, label in zip(values, labels)
    ]
    rows += [("smooth", None, 1), ("smooth", NAN, 0), ("one label", 0.3, 1)]
    df = create_small_df(spark, rows, "g string, score double, label int")
    expected = {
        name: pairwise_auc(values, labels) for name, values in scores.items()
    } | {"one label": None}
    assert dict(
        rows_of(roc.exact_auc(df, ["g"], "score"), "g", "auc")
    ) == pytest.approx(expected, abs=1e-12)
    assert dict(
        rows_of(roc.approx_auc(df, ["g"], "score"), "g", "auc_estimate")
    ) == pytest.approx(expected, abs=0.002)


def test_roc_curve_counts_rows_at_or_above_each_threshold(spark):
    df = create_small_df(
        spark, [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, label int"
    )
    assert rows_of(roc.roc_curve(df, "score")) == [
        (0.1, 2, 2, 1.0, 1.0, 0.875, "normal"),
        (0.4, 2, 1, 1.0, 0.5, 0.875, "normal"),
        (0.8, 1, 0, 0.5, 0.0, 0.875, "normal"),
    ]


def test_auc_verdict_normal_range_is_inclusive(spark):
    expected = {
        0.499: "worse_than_random",
        0.5: "normal",
        0.99: "normal",
        0.991: "leakage",
        None: None,
    }
    df = create_small_df(spark, [(auc,) for auc in expected], "auc double")
    assert dict(df.select("auc", roc.auc_verdict(F.col("auc"))).collect()) == expected


def test_psi_is_zero_for_identical_distributions_and_counts_nulls(spark):
    rows = [
        (is_baseline, n, n if is_baseline else None)
        for is_baseline in (True, False)
        for n in range(100)
    ]
    df = create_small_df(spark, rows, "early boolean, steady int, vanished int")
    expected_psi = 10 * (0.0001 - 0.1) * math.log(0.0001 / 0.1) + (
        1 - 0.0001
    ) * math.log(1 / 0.0001)
    assert rows_of(compute_psi(df, ["steady", "vanished"], F.col("early"))) == [
        ("steady", 10, 0.0),
        ("vanished", 11, pytest.approx(expected_psi)),
    ]
    assert rows_of(compute_psi(df, ["steady"], F.lit(False))) == [("steady", 1, None)]


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        (["+7", "-2147483648", None], "int"),
        (["1", "2147483648", ""], "bigint"),
        (["1", "99999999999999999999", None], "double"),
        ([" 1 ", "1e2", "NaN"], "double"),
        (["2024-02-29", None, None], "date"),
        (["2024-02-29", "2024-7-1", None], "string"),
        (["2024-02-29", "1", None], "string"),
        (["1", "23_", "2"], "string"),
        (["1", "1d", "2"], "string"),
        ([None, "", None], "string"),
    ]
    schema = ", ".join(f"c{i} string" for i in range(len(cases)))
    typed_df = with_inferred_types(
        create_small_df(spark, zip(*(values for values, _ in cases)), schema)
    )
    assert [data_type for _, data_type in typed_df.dtypes] == [
        data_type for _, data_type in cases
    ]


def test_profile_selects_metrics_by_column_type(spark):
    rows = [
        (1.0, "a", None),
        (3.0, "A", None),
        (NAN, "NaN", None),
        (None, None, None),
        (2.0, "a", None),
    ]
    df = create_small_df(spark, rows, "x double, s string, d date")
    assert rows_of(profiling.profile(df)) == [
        ("d", "date", 5, 5, None, None, None, None, None),
        ("s", "string", 5, 1, None, None, None, None, 3),
        ("x", "double", 5, 2, 2.0, 1.0, 1.0, 3.0, None),
    ]
    assert rows_of(profiling.null_counts(df)) == [("d", 5), ("s", 1), ("x", 2)]
    assert rows_of(profiling.summary_stats(df)) == [("x", 5, 2, 2.0, 1.0, 1.0, 3.0)]
    assert rows_of(profiling.string_cardinality(df)) == [("s", 3)]
    assert rows_of(profiling.string_cardinality(df.drop("s"))) == []


def test_approx_cardinality_is_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr("string(id) AS x")
    estimate = profiling.approx_cardinality(df).first().distinct_estimate
    assert estimate == pytest.approx(300_000, rel=0.05)
    assert (
        profiling.approx_cardinality(df.union(df).repartition(7))
        .first()
        .distinct_estimate
        == estimate
    )


def test_random_split_depends_only_on_key_and_seed(spark):
    def get_holdout_rows(partitions, seed):
        split_col = splits.random_split(["id"], {"train": 4, "test": 1}, seed)
        return rows_of(
            spark.range(10_000, numPartitions=partitions).filter(split_col == "test")
        )

    assert get_holdout_rows(1, 42) == get_holdout_rows(7, 42) != get_holdout_rows(7, 43)
    assert len(get_holdout_rows(1, 42)) == pytest.approx(2000, abs=160)
    fold_sizes = dict(
        spark.range(10_000).groupBy(splits.random_fold(["id"], 5, 42)).count().collect()
    )
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 2000), abs=160)
