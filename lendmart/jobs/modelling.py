"""Train, persist, score and validate loan default models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.jobs.feature_refresh import FEATURE_STORE, FeatureMart
from lendmart.jobs.label_runs import LabelMart
from lendmart.model.examples import feature_names, feature_vector, training_set
from lendmart.model.logistic import (
    BASELINE_SETTINGS,
    FitSettings,
    LabelCounts,
    LogisticModel,
    FitOutcome,
    fit,
    log_convergence,
)
from lendmart.model.validation import Holdout
from lendmart.policy import LabelDefinition
from lendmart.runtime import materialize
from lendmart.sources import files
from lendmart.sources.feeds import LOAN_KEY
from lendmart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Features for the scorecard model, kept small enough for a credit committee to interpret.
SCORECARD_FEATURES = (
    "age",
    "num_of_loan",
    "interest_rate",
    "delay_from_due_date",
    "outstanding_debt",
)


def assemble(
    examples_df: DataFrame, features: Sequence[str] | None = None
) -> tuple[DataFrame, LabelCounts]:
    """Assemble ``features`` into an array column and return the examples with their label counts.

    Rows with null features are dropped, and the number dropped is logged.
    """
    vector = feature_vector(features or feature_names(examples_df))
    assembled_df = materialize(
        examples_df.select(*LOAN_KEY, "label", vector.alias("features"))
    )
    dropped_count, row_count, default_count = assembled_df.selectExpr(
        "count_if(features IS NULL)",
        "count(features)",
        "count_if(features IS NOT NULL AND label = 1)",
    ).first()
    log.info(
        "%d examples assembled, %d dropped for null features", row_count, dropped_count
    )
    return assembled_df.filter("features IS NOT NULL"), LabelCounts(
        row_count, default_count
    )


def train(
    examples_df: DataFrame,
    features: Sequence[str] | None = None,
    settings: FitSettings = BASELINE_SETTINGS,
) -> LogisticModel:
    """Fit a logistic model on all examples without null features. Uses every feature by default."""
    features = features or feature_names(examples_df)
    assembled_df, counts = assemble(examples_df, features)
    weights, outcome = fit(assembled_df, counts, settings)
    log_convergence(outcome, counts, settings)
    return LogisticModel(
        tuple(features), weights, counts.rows, outcome is FitOutcome.CONVERGED
    )


def model_table(
    spark: SparkSession, root: str, definition: LabelDefinition, name: str
) -> ParquetTable:
    """Return a mart's ``coefficients``, ``scores`` or ``check_predictions`` table for a label definition."""
    return ParquetTable(
        spark, files.join(root, "models", definition.tag, f"{name}.parquet")
    )


def save_model(model: LogisticModel, table: ParquetTable) -> None:
    table.replace(model.to_table(table.spark))


def load_model(table: ParquetTable) -> LogisticModel:
    return LogisticModel.from_table(table.read())


def score_loans(
    opening_features_df: DataFrame, coefficients: ParquetTable, scores: ParquetTable
) -> int:
    """Write a score for each loan's opening feature row. Return the number of loans skipped for null features."""
    model = load_model(coefficients)
    scored_df = model.score(opening_features_df).select(
        *LOAN_KEY,
        F.col("snapshot_date").alias("feature_date"),
        "probability",
        "prediction",
        feature_vector(model.features).isNull().alias("skipped"),
    )
    result_df = materialize(scored_df)
    written_count = scores.replace(result_df.filter("NOT skipped").drop("skipped"))
    skipped_count = result_df.filter("skipped").count()
    log.info(
        "%d loans scored, %d skipped for null features", written_count, skipped_count
    )
    return skipped_count


def load_training_set(
    features: FeatureMart, labels: LabelMart, definition: LabelDefinition
) -> DataFrame:
    return training_set(
        features.table(FEATURE_STORE).read(), labels.labels(definition).read()
    )


def check_model(
    features: FeatureMart, labels: LabelMart, definition: LabelDefinition
) -> DataFrame:
    """Sanity-check the stored features and labels by training and evaluating the baseline model.

    Each loan's probability and prediction are written to ``check_predictions``, and the report is computed
    from that table.
    """
    holdout = Holdout(load_training_set(features, labels, definition))
    predictions_table = model_table(
        features.spark, features.root, definition, "check_predictions"
    )
    predictions_table.replace(holdout.predictions())
    return holdout.report(predictions_table.read())
