"""Logistic regression: fitted by MLlib, stored as a table of coefficients, and scored as a SQL expression."""

import logging
import math
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.model.examples import feature_vector
from lendmart.runtime import create_small_df

log = logging.getLogger(__name__)

# The intercept followed by one coefficient per feature, in log odds on the original feature scale. None if
# the model could not be fitted.
Weights = tuple[float, ...] | None

DECISION_THRESHOLD = 0.5

# Every iteration launches a task per partition. Below this row count, task overhead exceeds compute time.
MIN_ROWS_PER_TASK = 50_000

_TABLE_SCHEMA = (
    "position int, term string, coefficient double, examples bigint, converged boolean"
)


@dataclass(frozen=True)
class FitSettings:
    """Optimiser settings. The L2 ``penalty`` multiplies half the sum of squared standardized coefficients."""

    max_iterations: int
    tolerance: float = 1e-6
    penalty: float = 0.0


# Presets, in order: a quick fit for checking features, a fit stable enough to compare AUCs, and a tightly
# converged fit with reproducible coefficients.
BASELINE_SETTINGS = FitSettings(max_iterations=10)
FOR_RANKING = FitSettings(max_iterations=300)
CONVERGENCE_SETTINGS = FitSettings(max_iterations=500, tolerance=1e-12)


class FitOutcome(StrEnum):
    """Termination status of a fit. Values are phrased to complete a log message."""

    CONVERGED = "converged"
    STOPPED = "stopped short of the best weights"
    SEPARABLE = "has no finite optimum, since the features separate the labels"
    ONE_LABEL = "did not start, since the examples do not hold both labels"


class LabelCounts(NamedTuple):
    rows: int = 0
    defaults: int = 0

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.defaults < self.rows


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its feature order. If ``weights`` is None, every score is null."""

    features: tuple[str, ...]
    weights: Weights
    examples: int
    converged: bool

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, which are null for rows with a missing feature."""
        weights = F.lit(self.weights and list(self.weights)).cast("array<double>")
        return with_scores(df, feature_vector(self.features), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = ("intercept", *self.features)
        weights = self.weights or [None] * len(terms)
        rows = [
            (position, term, weight, self.examples, self.converged)
            for position, (term, weight) in enumerate(zip(terms, weights))
        ]
        return create_small_df(spark, rows, _TABLE_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        intercept, *terms = sorted(table.collect(), key=lambda row: row.position)
        weights = tuple(row.coefficient for row in (intercept, *terms))
        features = tuple(row.term for row in terms)
        return cls(
            features,
            None if None in weights else weights,
            intercept.examples,
            intercept.converged,
        )


def with_scores(df: DataFrame, vector: Column, weights: Column) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction``. The weights may differ from row to row."""
    terms = F.transform(
        vector, lambda value, position: value * F.get(weights, position + 1)
    )
    log_odds = F.aggregate(terms, F.get(weights, 0), lambda acc, term: acc + term)
    scored = df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn(
        "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
    )


def fit(
    assembled: DataFrame, counts: LabelCounts, settings: FitSettings
) -> tuple[Weights, FitOutcome]:
    """Fit a logistic regression of ``label`` on the ``features`` array, returning the weights and fit outcome.

    ``counts`` must be the label counts of ``assembled``.
    """
    if not counts.has_both_labels:
        return None, FitOutcome.ONE_LABEL
    estimator = LogisticRegression(
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        regParam=settings.penalty,
    )
    train_df = assembled.coalesce(math.ceil(counts.rows / MIN_ROWS_PER_TASK))
    model = estimator.fit(
        train_df.select("label", array_to_vector("features").alias("features"))
    )
    weights = (model.intercept, *model.coefficients.toArray().tolist())
    if model.summary.totalIterations >= settings.max_iterations:
        return weights, FitOutcome.STOPPED
    return weights, _check_convergence(train_df, weights, settings)


def log_convergence(
    outcome: FitOutcome, counts: LabelCounts, settings: FitSettings
) -> None:
    """Log the fit outcome. Warn on non-convergence, except for the baseline's expected early stop."""
    is_expected = outcome is FitOutcome.CONVERGED or (
        outcome is FitOutcome.STOPPED and settings == BASELINE_SETTINGS
    )
    log.log(
        logging.INFO if is_expected else logging.WARNING,
        "the fit on %d examples %s",
        counts.rows,
        outcome,
    )


def _residual_stats(df: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Compute residual statistics for each weight ``position``.

    Returns the mean residual, the maximum absolute residual, the residual-feature covariance (``slope``) and the
    feature's standard deviation (``spread``). Each Arrow batch is reduced as one matrix, and only the per-batch
    moments are combined.
    """

    def compute_batch_moments(batches):
        for batch in filter(len, batches):
            matrix = np.insert(
                batch["features"].flatten().to_numpy().reshape(len(batch), -1),
                0,
                1,
                axis=1,
            )
            residuals = (
                1 + np.tanh(np.einsum("ij,j", matrix, weights) / 2)
            ) / 2 - batch["label"].to_numpy()
            matrix -= (means := matrix.mean(axis=0))
            batch_stats = {
                "n": len(batch),
                "error": residuals.mean(),
                "worst": np.abs(residuals).max(),
            }
            sums = {
                "products": np.einsum("i,ij", residuals, matrix),
                "squares": np.einsum("ij,ij->j", matrix, matrix),
            }
            columns = {
                name: np.full(len(weights), value, float)
                for name, value in batch_stats.items()
            }
            yield pa.record_batch(
                {"position": np.arange(len(weights)), **columns, "mean": means, **sums}
            )

    schema = "position long, n double, error double, worst double, mean double, products double, squares double"
    batch_moments = df.select("label", "features").mapInArrow(
        compute_batch_moments, schema
    )
    window_sql = "OVER (PARTITION BY position)"
    shifted = batch_moments.selectExpr(
        "*", f"mean - sum(n * mean) {window_sql} / sum(n) {window_sql} AS shift"
    )
    return shifted.groupBy("position").agg(
        F.expr("sum(n * error) / sum(n) AS mean_error"),
        F.expr("max(worst) AS worst_error"),
        F.expr("sum(products + n * shift * error) / sum(n) AS slope"),
        F.expr("sqrt(sum(squares + n * shift * shift) / (sum(n) - 1)) AS spread"),
    )


def _check_convergence(
    df: DataFrame, weights: tuple[float, ...], settings: FitSettings
) -> FitOutcome:
    """Check for perfect separation, then verify the gradient, since the optimiser also stops when progress stalls."""
    intercept, *features = sorted(_residual_stats(df, weights).collect())
    if intercept.worst_error < DECISION_THRESHOLD and not settings.penalty:
        return FitOutcome.SEPARABLE
    gradient = [intercept.mean_error] + [
        term.slope / term.spread
        + settings.penalty * weights[term.position] * term.spread
        for term in features
        if weights[term.position]
    ]
    # Near the optimum the loss changes with the square of the gradient.
    return (
        FitOutcome.CONVERGED
        if max(map(abs, gradient)) <= 10 * math.sqrt(settings.tolerance)
        else FitOutcome.STOPPED
    )
