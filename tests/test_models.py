"""Compare fitted models with converged NumPy reference fits on the same examples, selected with SQL."""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lendmart.jobs import modelling
from lendmart.jobs.modelling import SCORECARD_FEATURES
from lendmart.model import challenger, validation
from lendmart.model.examples import assign_train_test_split
from lendmart.model.logistic import CONVERGENCE_SETTINGS, FitSettings, LogisticModel
from lendmart.model.scorecard import Scorecard, fit_scorecard
from lendmart.operators.splits import random_fold
from lendmart.queries import features_sql, model, model_sql, steps_sql, streams
from lendmart.queries.model_sql import FEATURES
from lendmart.runtime import create_small_df
from lendmart.sources.feeds import LOAN_KEY
from lendmart.sources.tables import ParquetTable
from tests.brute_force import log_loss, fit_logistic_newton, pairwise_auc, probabilities
from tests.support import day, rows_of, run_sql

CUTOFF = day("2025-05-01")


@pytest.fixture(scope="module")
def examples(large_data_dir):
    return run_sql(model_sql.TRAINING_SET, large_data_dir).to_pandas()


@pytest.fixture(scope="module")
def complete(examples):
    return examples.dropna(subset=FEATURES)


@pytest.fixture(scope="module")
def scorecard_examples(examples):
    return examples.dropna(subset=SCORECARD_FEATURES)


def fit_reference_weights(pdf, features=FEATURES, penalty=0.0):
    return fit_logistic_newton(
        pdf[list(features)].to_numpy(), pdf.label.to_numpy(), penalty
    )


def predicted(weights, pdf, features=FEATURES):
    return probabilities(np.array(weights), pdf[list(features)].to_numpy())


def reference_auc(train, test, features=FEATURES, penalty=0.0):
    return pairwise_auc(
        predicted(fit_reference_weights(train, features, penalty), test, features),
        test.label.to_numpy(),
    )


def get_random_values_by_loan(spark, pdf, random_expr):
    """Evaluate a key-based random expression for each loan."""
    loans_df = create_small_df(
        spark, pdf[list(LOAN_KEY)].to_numpy(), "loan_id string, customer_id string"
    )
    return np.array([row[0] for row in loans_df.select(random_expr).collect()])


def test_random_split_holds_out_20_percent_per_class(spark, large_data_dir, complete):
    split = model.random_split(spark, large_data_dir).toArrow().to_pandas()
    assert (
        len(split)
        == len(complete)
        == len(split.merge(complete, on=[*LOAN_KEY, "label"]))
    )
    for subset in (split, split[split.label == 0], split[split.label == 1]):
        assert abs(
            (subset.split_name == "test").sum() - 0.2 * len(subset)
        ) <= 1 + 1.6 * math.sqrt(len(subset))


def test_model_check_reports_holdout_auc(spark, large_data_dir, examples, complete):
    is_test = (
        get_random_values_by_loan(spark, complete, assign_train_test_split()) == "test"
    )
    expected_auc = pytest.approx(
        reference_auc(complete[~is_test], complete[is_test]), abs=0.01
    )
    assert rows_of(model.model_check(spark, large_data_dir)) == [
        (
            len(examples),
            len(examples) - len(complete),
            (~is_test).sum(),
            is_test.sum(),
            expected_auc,
            "normal",
        )
    ]


def test_model_check_scores_both_splits_with_model_fitted_on_train_split(
    spark, large_data_dir, complete
):
    predictions = (
        model.model_check_predictions(spark, large_data_dir).toArrow().to_pandas()
    )
    scored = complete.merge(predictions, on=[*LOAN_KEY, "label"])
    assert len(scored) == len(predictions) == len(complete)
    assert (
        scored.split_name
        == get_random_values_by_loan(spark, scored, assign_train_test_split())
    ).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    train = scored[scored.split_name == "train"]
    train_only_model = modelling.train(
        spark.createDataFrame(pa.Table.from_pandas(train)), FEATURES
    )
    assert scored.probability.to_numpy() == pytest.approx(
        predicted(train_only_model.weights, scored), abs=1e-6
    )
    optimal_loss = log_loss(predicted(fit_reference_weights(train), train), train.label)
    assert log_loss(train.probability, train.label) <= optimal_loss + 0.005


def test_binned_scorecard_matches_numpy(spark, large_data_dir, examples):
    train = examples[examples.label_date < CUTOFF]
    actual = rows_of(model.credit_scorecard(spark, large_data_dir))
    labels = train.label.to_numpy()
    expected = []
    woe_features = {}
    for name in sorted(FEATURES):
        values = np.sort(train[name].dropna())
        edges = sorted(
            {values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)}
        )
        bin_ids = np.where(train[name].isna(), -1, np.searchsorted(edges, train[name]))
        bins, inverse_indices = np.unique(bin_ids, return_inverse=True)
        good, bad = (
            np.bincount(inverse_indices, labels == label) + 0.5 for label in (0, 1)
        )
        woe = np.log(good / good.sum() / (bad / bad.sum()))
        information_value = (good / good.sum() - bad / bad.sum()) @ woe
        if information_value >= 0.1:
            woe_features[name] = woe[inverse_indices]
        for bin_id, *metrics in zip(bins, good + bad - 1, bad - 0.5, woe):
            expected.append(
                (
                    name,
                    bin_id,
                    dict(enumerate(edges)).get(bin_id),
                    *metrics,
                    information_value,
                )
            )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:7] for row in actual] == [pytest.approx(row[5:]) for row in expected]
    intercept, *coefficients = fit_logistic_newton(
        np.column_stack(list(woe_features.values())), labels
    )
    weights = dict(zip(woe_features, coefficients))
    for name, *_, woe, _, selected, log_odds, actual_intercept in actual:
        assert (selected, actual_intercept) == (
            name in weights,
            pytest.approx(intercept, abs=1e-5),
        )
        assert log_odds == (
            pytest.approx(weights[name] * woe, abs=1e-5) if selected else None
        )


def test_challenger_scores_all_loans_within_tolerance_of_baseline_metrics(
    spark, large_data_dir, examples, complete
):
    scores = model.challenger_model(spark, large_data_dir).toArrow().to_pandas()
    assert (
        len(scores) == len(examples.merge(scores)) == len(examples)
        and scores.probability.between(0, 1).all()
    )
    train, oot = (group for _, group in complete.groupby(complete.label_date >= CUTOFF))
    oot = oot.merge(scores)
    assert set(oot.dataset_split) == {"OOT"}
    assert (
        pairwise_auc(oot.probability.to_numpy(), oot.label.to_numpy())
        >= reference_auc(train, oot) - 0.02
    )
    baseline_loss = log_loss(predicted(fit_reference_weights(train), oot), oot.label)
    assert log_loss(oot.probability, oot.label) <= baseline_loss + 0.015


def test_baseline_has_near_optimal_loss_and_scores_full_portfolio(
    spark, large_data_dir, complete
):
    model_rows = model.logistic_fit(spark, large_data_dir).collect()
    coefficients = {row.term: row.coefficient for row in model_rows}
    assert len(model_rows) == 62 and {row.examples for row in model_rows} == {
        len(complete)
    }
    weights = [coefficients[term] for term in ("intercept", *FEATURES)]
    optimal_loss = log_loss(
        predicted(fit_reference_weights(complete), complete), complete.label
    )
    assert (
        log_loss(predicted(weights, complete), complete.label) <= optimal_loss + 0.005
    )

    portfolio = (
        run_sql(model_sql.OPENING_ROWS, large_data_dir)
        .to_pandas()
        .dropna(subset=FEATURES)
    )
    scores = model.logistic_score(spark, large_data_dir).toArrow().to_pandas()
    scored = portfolio.merge(
        scores,
        left_on=[*LOAN_KEY, "snapshot_date"],
        right_on=[*LOAN_KEY, "feature_date"],
    )
    assert len(scored) == len(scores) == len(portfolio) > len(complete)
    assert scored.probability.to_numpy() == pytest.approx(
        predicted(weights, scored), abs=1e-6
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_scorecard_matches_maximum_likelihood_fit(
    spark, large_data_dir, scorecard_examples, caplog
):
    with caplog.at_level(logging.INFO, "lendmart"):
        coefficients_df = model.logistic_fit_converged(spark, large_data_dir)
    expected = dict(
        zip(
            ("intercept", *SCORECARD_FEATURES),
            fit_reference_weights(scorecard_examples, SCORECARD_FEATURES),
        )
    )
    assert dict(rows_of(coefficients_df, "term", "coefficient")) == pytest.approx(
        expected, rel=1e-6
    )
    assert f"the fit on {len(scorecard_examples)} examples converged" in caplog.text


def test_calibration_bands_use_out_of_time_loans(
    spark, large_data_dir, scorecard_examples
):
    train, oot = (
        group
        for _, group in scorecard_examples.groupby(
            scorecard_examples.label_date >= CUTOFF
        )
    )
    probs = predicted(
        fit_reference_weights(train, SCORECARD_FEATURES), oot, SCORECARD_FEATURES
    )
    bands = rows_of(model.score_calibration(spark, large_data_dir))
    assert [band[0] for band in bands] == list(range(10))
    for band, *metrics in bands:
        in_band = np.floor(probs * 10) == band
        means = (
            [probs[in_band].mean(), oot.label[in_band].mean()]
            if in_band.any()
            else [None, None]
        )
        assert metrics == pytest.approx(
            [in_band.sum(), oot.label[in_band].sum(), *means], abs=1e-6
        )


@pytest.mark.parametrize("feeds", ["data_dir", "odd_data_dir"])
def test_stream_scores_new_loans_with_saved_scorecard(request, spark, feeds):
    data_dir = request.getfixturevalue(feeds)
    train = (
        run_sql(model_sql.TRAINING_SET, data_dir)
        .to_pandas()
        .dropna(subset=SCORECARD_FEATURES)
    )
    sql = f"""
        SELECT * FROM ({steps_sql.LOANS_WITH_VALID_KEYS}) JOIN ({features_sql.FILLED_PROFILE}) USING (customer_id, snapshot_date)
        WHERE installment_num = 0
    """
    key = [*LOAN_KEY, "snapshot_date"]
    new_loans = run_sql(sql, data_dir).to_pandas().sort_values(key, ignore_index=True)
    scores = (
        streams.stream_loan_scoring(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(key, ignore_index=True)
    )
    assert scores[key].equals(new_loans[key])
    expected = predicted(
        fit_reference_weights(train, SCORECARD_FEATURES), new_loans, SCORECARD_FEATURES
    )
    assert scores.probability.to_numpy() == pytest.approx(
        expected, abs=1e-6, nan_ok=True
    )


def test_out_of_time_model_trains_only_on_labels_before_cutoff(
    spark, large_data_dir, complete
):
    train, oot = (group for _, group in complete.groupby(complete.label_date >= CUTOFF))
    assert rows_of(model.oot_validation(spark, large_data_dir)) == [
        (
            name,
            len(split),
            split.label.sum(),
            pytest.approx(reference_auc(train, split), abs=0.01),
            "normal",
        )
        for name, split in (("OOT", oot), ("Train", train))
    ]


def test_walk_forward_backtest_trains_on_prior_quarters(
    spark, large_data_dir, complete
):
    quarters = (
        pd.to_datetime(complete.label_date).dt.to_period("Q").dt.start_time.dt.date
    )
    report = rows_of(model.walk_forward_backtest(spark, large_data_dir))
    assert [row[0] for row in report] == sorted(set(quarters))
    assert report[0][-1] is None
    for quarter, *counts, auc in report:
        train = complete[quarters < quarter]
        test = complete[quarters == quarter]
        assert counts == [len(train), len(test), test.label.sum()]
        if len(train) >= 5000:
            # The fit does not converge in ten iterations, so only a fit with the same limit matches exactly.
            baseline = modelling.train(
                spark.createDataFrame(pa.Table.from_pandas(train)), FEATURES
            )
            baseline_auc = pairwise_auc(
                predicted(baseline.weights, test), test.label.to_numpy()
            )
            assert auc == pytest.approx(baseline_auc, abs=1e-5)
            assert auc == pytest.approx(reference_auc(train, test), abs=0.04)


def test_cross_validation_compares_penalties_on_same_customer_folds(
    spark, large_data_dir, complete, caplog
):
    fold_ids = get_random_values_by_loan(
        spark, complete, random_fold(["customer_id"], 5, 42)
    )
    report = model.penalty_cross_validation(spark, large_data_dir).collect()
    assert sorted(row.penalty for row in report) == [0, 0.01, 0.1, 1]
    assert [row for row in report if row.chosen] == [
        max(report, key=lambda row: row.mean_auc)
    ]
    for row in report:
        aucs = [
            reference_auc(
                complete[fold_ids != k], complete[fold_ids == k], penalty=row.penalty
            )
            for k in range(5)
        ]
        assert (row.examples, row.mean_auc) == (
            len(complete),
            pytest.approx(np.mean(aucs), abs=5e-4),
        )
    assert validation.FOR_RANKING.tolerance <= 1e-6 and not caplog.records


def test_label_date_features_inflate_auc(spark, large_data_dir, complete):
    at_label = (
        run_sql(model_sql.LABEL_DATE_ROWS, large_data_dir)
        .to_pandas()
        .dropna(subset=features_sql.DOUBLE_COLUMNS)
    )
    at_opening = complete.merge(at_label[list(LOAN_KEY)])
    at_label = at_label.merge(complete[list(LOAN_KEY)])
    label_date_auc = reference_auc(at_label, at_label, features_sql.DOUBLE_COLUMNS)
    assert rows_of(
        model.leakage_probe(spark, large_data_dir), "feature_set", "examples", "auc"
    ) == [
        ("at_label_date", len(at_label), pytest.approx(label_date_auc, abs=0.03)),
        (
            "at_opening",
            len(at_opening),
            pytest.approx(reference_auc(at_opening, at_opening), abs=0.04),
        ),
    ]


def make_small_training_df(spark, labels):
    rows = [
        (f"L{n}", f"c{n}", label, label + n / 1000, 7.0)
        for n, label in enumerate(labels)
    ]
    rows += [("null", "c", 1, None, 7.0), ("nan", "c", 1, math.nan, 7.0)]
    return create_small_df(
        spark,
        rows,
        "loan_id string, customer_id string, label int, telling double, constant double",
    )


def test_model_round_trips_and_gives_constant_feature_zero_weight(spark, tmp_path):
    train_df = make_small_training_df(spark, [0, 1] * 50)
    fitted = modelling.train(train_df)
    table = ParquetTable(spark, str(tmp_path / "model"))
    modelling.save_model(fitted, table)
    assert modelling.load_model(table) == fitted
    assert (fitted.features, fitted.examples, fitted.weights[2]) == (
        ("telling", "constant"),
        100,
        0,
    )
    assert set(rows_of(fitted.score(train_df), "label", "prediction")) == {
        (0, 0),
        (1, 1),
        (1, None),
    }


def test_fit_on_separable_labels_is_not_reported_as_converged(spark, caplog):
    assert not modelling.train(
        make_small_training_df(spark, [0, 1] * 50), settings=CONVERGENCE_SETTINGS
    ).converged
    assert [
        (record.levelname, "separate" in record.message) for record in caplog.records
    ] == [("WARNING", True)]


def test_cross_validation_warns_when_fit_does_not_converge(spark, caplog, monkeypatch):
    monkeypatch.setattr(validation, "FOR_RANKING", FitSettings(max_iterations=1))
    validation.cross_validate(
        make_small_training_df(spark, [0, 1] * 20), penalties=[0.1], folds=2
    )
    assert ["stopped short" in record.message for record in caplog.records] == [
        True,
        True,
    ]


def test_reloaded_scorecard_predicts_default_rate_per_bin(spark):
    rows = [
        (int(n < defaults), x, 7.0)
        for x, defaults in ((None, 30), (1.0, 10))
        for n in range(40)
    ]
    train_df = create_small_df(spark, rows, "label int, x double, constant double")
    scorecard = Scorecard.from_table(fit_scorecard(train_df).to_table(spark))
    assert [
        (*feature_bin[:5], feature_bin.selected) for feature_bin in scorecard.bins
    ] == [
        ("constant", 0, 7, 80, 40, False),
        ("x", -1, None, 40, 30, True),
        ("x", 0, 1, 40, 10, True),
    ]
    test_df = create_small_df(spark, [(-5.0,), (9.0,), (None,)], "x double")
    assert scorecard.converged and [
        row[1] for row in rows_of(scorecard.score(test_df))
    ] == pytest.approx([0.25, 0.5, 0.75])
    assert fit_scorecard(train_df.where("x = 1")).intercept == pytest.approx(
        math.log(1 / 3)
    )


def test_reloaded_challenger_handles_nulls_and_known_and_unseen_categories(
    spark, tmp_path
):
    cases = [(None, "a", 1), (1.0, "a", 0), (1.0, "b", 1)]
    rows = [(f"L{n}", "c", *cases[n % 3]) for n in range(600)]
    train_df = create_small_df(
        spark,
        rows,
        "loan_id string, customer_id string, x double, grade string, label int",
    )
    challenger.train(train_df, ["x"], ["grade"], trees=20).save(spark, str(tmp_path))
    test_df = create_small_df(
        spark,
        [*cases, (2.0, "unseen", None), (None, None, None)],
        "x double, grade string, label int",
    )
    scores = rows_of(challenger.Challenger.load(spark, str(tmp_path)).score(test_df))
    assert all(
        0 <= prob <= 1 and label in (None, round(prob)) for *_, label, prob in scores
    )
    assert scores == rows_of(
        challenger.train(train_df.repartition(5), ["x"], ["grade"], trees=20).score(
            test_df
        )
    )


def test_holdout_evaluation_warns_on_label_leakage(spark, caplog):
    assert rows_of(
        validation.evaluate_random_holdout(make_small_training_df(spark, [0, 1] * 50)),
        "auc",
        "verdict",
    ) == [(1, "leakage")]
    assert [
        (record.levelname, "leakage" in record.message) for record in caplog.records
    ] == [("WARNING", True)]


def test_single_class_yields_null_coefficients_scores_and_verdict(spark):
    train_df = make_small_training_df(spark, [0] * 30)
    fitted = modelling.train(train_df)
    assert set(rows_of(fitted.to_table(spark), "coefficient", "examples")) == {
        (None, 30)
    }
    assert set(rows_of(fitted.score(train_df), "probability", "prediction")) == {
        (None, None)
    }
    assert rows_of(
        validation.evaluate_random_holdout(train_df),
        "examples",
        "skipped",
        "auc",
        "verdict",
    ) == [(32, 2, None, None)]
    assert set(rows_of(validation.cross_validate(train_df), "mean_auc", "chosen")) == {
        (None, False)
    }


def test_temporal_validation_trains_only_on_past_labels_under_concept_drift(spark):
    sign_by_date = {"2025-01-31": 1, "2025-04-30": 1, "2025-07-01": -1}
    rows = [
        (day(date), n % 2, sign * (n % 2) + n / 1000)
        for date, sign in sign_by_date.items()
        for n in range(20)
    ]
    rows += [(day("2025-07-01"), n % 2, -(n % 2)) for n in range(200)] + [
        (day("2024-01-01"), 1, None)
    ]
    examples_df = create_small_df(spark, rows, "label_date date, label int, x double")
    assert rows_of(validation.out_of_time(examples_df)) == [
        ("OOT", 220, 110, 0, "worse_than_random"),
        ("Train", 40, 20, 1, "leakage"),
    ]
    assert rows_of(validation.run_walk_forward_validation(examples_df)) == [
        (day("2025-01-01"), 0, 20, 10, None),
        (day("2025-04-01"), 20, 20, 10, 1),
        (day("2025-07-01"), 40, 220, 110, 0),
    ]


def test_leakage_check_uses_repayment_columns_only_in_label_date_model(spark):
    open_date = day("2024-01-01")
    label_date = day("2024-07-01")
    rows = [
        (
            f"L{n}",
            "c",
            date,
            label_date,
            n % 2,
            None if (n, date) in ((0, open_date), (1, label_date)) else 7.0,
            float(n % 2),
        )
        for n in range(100)
        for date in (open_date, label_date)
    ]
    schema = "loan_id string, customer_id string, snapshot_date date, label_date date, label int, x double"
    assert rows_of(
        validation.check_leakage(
            create_small_df(spark, rows, f"{schema}, overdue_amt double")
        )
    ) == [
        ("at_label_date", 98, 1, "leakage"),
        ("at_opening", 98, 0.5, "normal"),
    ]


def test_calibration_bands_include_lower_bound_and_last_band_includes_one(spark):
    scored_df = create_small_df(
        spark,
        [(0.0, 0), (0.5, 0), (0.5, 1), (1.0, 1), (None, 1)],
        "probability double, label int",
    )
    nonempty_bands = {0: (1, 0, 0, 0), 5: (2, 1, 0.5, 0.5), 9: (1, 1, 1, 1)}
    expected = [
        (band, *nonempty_bands.get(band, (0, 0, None, None))) for band in range(10)
    ]
    assert rows_of(validation.compute_calibration(scored_df)) == expected


def test_score_loans_skips_loans_with_missing_features(spark, tmp_path):
    model_table, scores_table = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("model", "scores")
    )
    modelling.save_model(
        LogisticModel(("constant", "telling"), (-7.0, 1.0, 5000.0), 2, True),
        model_table,
    )
    loans_df = make_small_training_df(spark, [0, 1, -1]).selectExpr(
        "*", "DATE '2024-01-01' AS snapshot_date"
    )
    assert modelling.score_loans(loans_df, model_table, scores_table) == 2
    saved_scores = rows_of(scores_table.read(), "loan_id", "probability", "prediction")
    assert saved_scores == [("L0", 0.5, 0), ("L1", 1, 1), ("L2", 0, 0)]
