"""Queries for training data, default prediction models and model validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.functions.dates import temporal_split
from lendmart.jobs import feature_refresh, modelling
from lendmart.jobs.modelling import SCORECARD_FEATURES
from lendmart.model import challenger, examples, scorecard, validation
from lendmart.model.logistic import CONVERGENCE_SETTINGS, LogisticModel
from lendmart.operators import roc
from lendmart.operators.columns import melt, select_columns
from lendmart.operators.correlation import pairwise_correlations
from lendmart.operators.rows import split_by_date
from lendmart.plans.features import pack_clicks
from lendmart.policy import OUT_OF_TIME_START, STANDARD_LABEL
from lendmart.queries.inputs import FeedFolder
from lendmart.runtime import run_concurrently, materialize
from lendmart.sources.feeds import LOAN_KEY
from lendmart.sources.tables import ParquetTable

SEGMENTS = ("occupation", "marital_status", "credit_grade")


def _save_model(folder: FeedFolder, model: LogisticModel) -> ParquetTable:
    table = folder.scratch_table("model")
    modelling.save_model(model, table)
    return table


def stored_scorecard(folder: FeedFolder) -> ParquetTable:
    """Fit the five-feature scorecard to convergence, save it and return the model table."""
    examples_df = folder.profile_examples(SCORECARD_FEATURES)
    return _save_model(
        folder, modelling.train(examples_df, SCORECARD_FEATURES, CONVERGENCE_SETTINGS)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's label and first-snapshot features, excluding features that leak the target."""
    return pack_clicks(FeedFolder(spark, data_dir).examples)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble features into an array column for training examples with no missing values."""
    assembled_df, _ = modelling.assemble(FeedFolder(spark, data_dir).examples)
    return assembled_df


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete examples to a deterministic train/test split of approximately 80/20."""
    return assemble_features(spark, data_dir).select(
        *LOAN_KEY, "label", examples.assign_train_test_split().alias("split_name")
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by occupation, marital status and credit grade as of loan origination."""
    return examples.default_rates(
        FeedFolder(spark, data_dir).profile_examples(SEGMENTS), SEGMENTS
    )


def roc_auc(
    spark: SparkSession, data_dir: str, score: str = "outstanding_debt"
) -> DataFrame:
    """Compute the full ROC curve, exact AUC and AUC verdict using a profile column as the risk score."""
    return roc.roc_curve(FeedFolder(spark, data_dir).profile_examples([score]), score)


def auc_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC and its verdict for each scorecard feature."""
    examples_df = FeedFolder(spark, data_dir).profile_examples(SCORECARD_FEATURES)
    auc_df = roc.exact_auc(
        melt(examples_df, SCORECARD_FEATURES, keep=["label"]), ["column_name"], "value"
    )
    return auc_df.withColumn("verdict", roc.auc_verdict(auc_df["auc"]))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training feature's univariate AUC for predicting default."""
    return examples.estimate_feature_signal(FeedFolder(spark, data_dir).examples)


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen feature store columns for target leakage using their values on the label date."""
    folder = FeedFolder(spark, data_dir)
    label_date_df = examples.first_and_label_rows(folder.loans, folder.openings).filter(
        "snapshot_date = label_date"
    )
    return examples.screen_for_leakage(folder.with_features(label_date_df))


def _check_stored_tables(folder: FeedFolder) -> DataFrame:
    build_tasks = [
        partial(feature_refresh.refresh, folder.feature_mart, start_at="silver"),
        partial(folder.label_mart.labels(STANDARD_LABEL).replace, folder.labels),
    ]
    run_concurrently(folder.spark, build_tasks)
    return modelling.check_model(folder.feature_mart, folder.label_mart, STANDARD_LABEL)


def model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature and label tables, then train and test the baseline model on them and grade its AUC."""
    return _check_stored_tables(FeedFolder(spark, data_dir))


def model_check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-loan predictions from the :func:`model_check` model for the train and test splits."""
    folder = FeedFolder(spark, data_dir)
    _check_stored_tables(folder)
    return modelling.model_table(
        spark, folder.feature_mart.root, STANDARD_LABEL, "check_predictions"
    ).read()


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on all complete examples and return its saved coefficients."""
    folder = FeedFolder(spark, data_dir)
    return (
        _save_model(folder, modelling.train(folder.examples))
        .read()
        .select("term", "coefficient", "examples")
    )


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-feature scorecard to convergence and return its saved coefficients."""
    return (
        stored_scorecard(FeedFolder(spark, data_dir))
        .read()
        .select("term", "coefficient", "examples")
    )


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan with the saved baseline model, including loans too recent to have a label."""
    folder = FeedFolder(spark, data_dir)
    features_df = materialize(
        folder.with_features(examples.opening_rows(folder.loan_rows))
    )
    model = modelling.train(examples.with_labels(features_df, folder.labels))
    scores_table = folder.scratch_table("scores")
    modelling.score_loans(features_df, _save_model(folder, model), scores_table)
    return scores_table.read()


def oot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data before the cutoff and evaluate how well the model ranks out-of-time defaults."""
    return validation.out_of_time(FeedFolder(spark, data_dir).examples)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC for each quarter, retraining the model on labels dated before that quarter."""
    return validation.run_walk_forward_validation(FeedFolder(spark, data_dir).examples)


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated AUC for four regularization penalties, with folds grouped by customer."""
    return validation.cross_validate(FeedFolder(spark, data_dir).examples)


def leakage_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much label-date features inflate model performance compared with origination features."""
    folder = FeedFolder(spark, data_dir)
    return validation.check_leakage(
        folder.with_features(
            examples.first_and_label_rows(folder.loans, folder.openings)
        )
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard's predicted default rates with observed rates in the out-of-time period."""
    examples_df = materialize(
        FeedFolder(spark, data_dir).profile_examples(SCORECARD_FEATURES)
    )
    train_df, oot_df = split_by_date(examples_df, "label_date", OUT_OF_TIME_START)
    return validation.compute_calibration(
        modelling.train(train_df, SCORECARD_FEATURES, CONVERGENCE_SETTINGS).score(
            oot_df
        )
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant training features before fitting."""
    examples_df = FeedFolder(spark, data_dir).examples
    return pairwise_correlations(examples_df, examples.feature_names(examples_df))


def credit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight-of-evidence scorecard on the training period and return its saved feature bins and log odds."""
    folder = FeedFolder(spark, data_dir)
    train_df, _ = split_by_date(folder.examples, "label_date", OUT_OF_TIME_START)
    scorecard_table = folder.scratch_table("scorecard")
    scorecard_table.replace(scorecard.fit_scorecard(train_df).to_table(spark))
    return scorecard_table.read().drop("converged")


def challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's default probability with a saved random forest fitted on the training period only."""
    folder = FeedFolder(spark, data_dir)
    openings_df = folder.with_features(folder.openings)
    numeric_features = examples.feature_names(openings_df)
    examples_df = materialize(
        select_columns(
            openings_df,
            (*LOAN_KEY, *examples.LABEL_COLUMNS, *SEGMENTS, *numeric_features),
        )
    )
    train_df, _ = split_by_date(examples_df, "label_date", OUT_OF_TIME_START)
    challenger.train(train_df, numeric_features, SEGMENTS).save(
        spark, folder.scratch("challenger")
    )
    predictions_df = challenger.Challenger.load(
        spark, folder.scratch("challenger")
    ).score(examples_df)
    split_col = temporal_split(predictions_df["label_date"], OUT_OF_TIME_START).alias(
        "dataset_split"
    )
    scores_df = materialize(
        predictions_df.select(*LOAN_KEY, "label", split_col, "probability")
    )
    validation.log_out_of_time_auc(scores_df)
    return scores_df
