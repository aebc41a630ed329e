"""Out-of-sample validation of the baseline model."""

import logging
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import OUT_OF_TIME, TRAIN, temporal_split
from lendmart.model.examples import (
    SEED,
    feature_names,
    feature_vector,
    assign_train_test_split,
)
from lendmart.model.logistic import (
    BASELINE_SETTINGS,
    FOR_RANKING,
    FitSettings,
    LabelCounts,
    Weights,
    fit,
    log_convergence,
    with_scores,
)
from lendmart.operators.roc import auc_verdict, exact_auc
from lendmart.operators.splits import random_fold
from lendmart.policy import OUT_OF_TIME_START
from lendmart.runtime import run_concurrently, materialize, create_small_df
from lendmart.sources.feeds import LOAN_KEY

log = logging.getLogger(__name__)

PENALTIES = (0.0, 0.01, 0.1, 1.0)


@dataclass(frozen=True)
class TrainTestSpec:
    """The training splits, test splits and fit settings for one model."""

    train_on: Collection[Hashable]
    test_on: Collection[Hashable]
    settings: FitSettings = BASELINE_SETTINGS


class PartitionedExamples:
    """Examples divided into a few splits, such as folds or quarters. Rows with missing features are skipped."""

    def __init__(
        self,
        examples: DataFrame,
        split: Column,
        vector: Column | None = None,
        keep: Sequence[str] = (),
    ):
        """``vector`` is the feature array, by default all features. ``keep`` columns are included in scored output."""
        self._spark = examples.sparkSession
        if vector is None:
            vector = feature_vector(feature_names(examples))
        assembled = materialize(
            examples.select(
                *keep, "label", split.alias("part"), vector.alias("features")
            )
        )
        self._complete = assembled.filter("features IS NOT NULL")

        groups = assembled.groupBy("part", F.isnotnull("features").alias("complete"))
        group_counts = groups.agg(
            F.count("*").alias("rows"), F.sum("label").alias("defaults")
        ).collect()
        self._counts = {
            group.part: LabelCounts(group.rows, group.defaults)
            for group in group_counts
            if group.complete
        }
        self.skipped = sum(group.rows for group in group_counts if not group.complete)
        self.parts = sorted(self._counts)

    def counts(self, *splits: Hashable) -> LabelCounts:
        per_split = [self._counts.get(split, LabelCounts()) for split in splits]
        return LabelCounts(
            sum(counts.rows for counts in per_split),
            sum(counts.defaults for counts in per_split),
        )

    def evaluate(
        self, specs: Mapping[Hashable, TrainTestSpec]
    ) -> dict[Hashable, dict[Hashable, float | None]]:
        """Return the exact AUC per spec and test split. An AUC is None if the train or test data lacks a class.

        The models are fitted concurrently and then scored in a single pass.
        """
        fitted_weights = run_concurrently(
            self._spark, [partial(self._fit, spec) for spec in specs.values()]
        )
        weight_rows = [
            (index, split, fitted_weights[index])
            for index, spec in enumerate(specs.values())
            for split in spec.test_on
        ]
        split_type = self._complete.schema["part"].dataType.simpleString()
        weights_df = create_small_df(
            self._spark,
            weight_rows,
            f"trial int, part {split_type}, weights array<double>",
        )
        test_df = self._complete.join(F.broadcast(weights_df), "part")
        scored = with_scores(test_df, F.col("features"), F.col("weights"))
        auc_rows = exact_auc(scored, ["trial", "part"], "probability").collect()
        aucs = {(row.trial, row.part): row.auc for row in auc_rows}
        return {
            name: {split: aucs.get((index, split)) for split in spec.test_on}
            for index, (name, spec) in enumerate(specs.items())
        }

    def score(self, spec: TrainTestSpec) -> DataFrame:
        """Fit the spec's model and return its test examples with ``probability`` and ``prediction``."""
        weights = self._fit(spec)
        test_df = self._complete.filter(F.col("part").isin(list(spec.test_on)))
        scored = with_scores(
            test_df,
            F.col("features"),
            F.lit(weights and list(weights)).cast("array<double>"),
        )
        return scored.drop("features")

    def _fit(self, spec: TrainTestSpec) -> Weights:
        train_df = self._complete.filter(F.col("part").isin(list(spec.train_on)))
        counts = self.counts(*spec.train_on)
        weights, outcome = fit(train_df, counts, spec.settings)
        if spec.settings != BASELINE_SETTINGS:
            log_convergence(outcome, counts, spec.settings)
        return weights


def _with_verdict(report: DataFrame) -> DataFrame:
    return report.withColumn("verdict", auc_verdict(F.col("auc")))


def _test_auc(split: PartitionedExamples) -> float | None:
    return split.evaluate({"baseline": TrainTestSpec(["train"], ["test"])})["baseline"][
        "test"
    ]


class Holdout:
    """Holdout validation of the baseline model with an 80/20 train/test split by loan."""

    def __init__(self, examples: DataFrame, seed: int = SEED):
        self._split = PartitionedExamples(
            examples, assign_train_test_split(seed), keep=LOAN_KEY
        )

    def predictions(self) -> DataFrame:
        """Fit the model and score complete rows in both splits. Scores are null if the training data lacks a class."""
        return self._split.score(
            TrainTestSpec(["train"], ["train", "test"])
        ).withColumnRenamed("part", "split_name")

    def report(self, predictions: DataFrame) -> DataFrame:
        """Return the row counts and test AUC, logging a warning if the AUC is suspicious."""
        auc_row = exact_auc(
            predictions.filter("split_name = 'test'"), ["split_name"], "probability"
        ).first()
        skipped = self._split.skipped
        train_rows = self._split.counts("train").rows
        test_rows = self._split.counts("test").rows
        row = (
            skipped + train_rows + test_rows,
            skipped,
            train_rows,
            test_rows,
            auc_row and auc_row.auc,
        )
        schema = "examples bigint, skipped bigint, train_rows bigint, test_rows bigint, auc double"
        report = _with_verdict(create_small_df(predictions.sparkSession, [row], schema))
        outcome = report.first()
        level = logging.INFO if outcome.verdict == "normal" else logging.WARNING
        log.log(
            level,
            "baseline model: AUC %s on %d test rows, verdict %s",
            outcome.auc,
            test_rows,
            outcome.verdict,
        )
        return report


def evaluate_random_holdout(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Run a :class:`Holdout` validation and return its report."""
    holdout = Holdout(examples, seed)
    return holdout.report(holdout.predictions())


def out_of_time(examples: DataFrame, cutoff: date = OUT_OF_TIME_START) -> DataFrame:
    """Train on labels dated before the cutoff and report the training and out-of-time AUC."""
    periods = PartitionedExamples(examples, temporal_split(F.col("label_date"), cutoff))
    aucs = periods.evaluate({"baseline": TrainTestSpec([TRAIN], [TRAIN, OUT_OF_TIME])})[
        "baseline"
    ]
    rows = [(period, *periods.counts(period), auc) for period, auc in aucs.items()]
    schema = "dataset_split string, examples bigint, defaults bigint, auc double"
    return _with_verdict(create_small_df(examples.sparkSession, rows, schema))


def log_out_of_time_auc(scored: DataFrame) -> float | None:
    """Log and return the AUC of ``probability`` on the out-of-time ``dataset_split``."""
    auc_row = exact_auc(
        scored.filter(F.col("dataset_split") == OUT_OF_TIME),
        ["dataset_split"],
        "probability",
    ).first()
    log.info(
        "out-of-time AUC %s on %d examples",
        auc_row and auc_row.auc,
        auc_row.examples if auc_row else 0,
    )
    return auc_row and auc_row.auc


def run_walk_forward_validation(examples: DataFrame) -> DataFrame:
    """For each calendar quarter, train on all earlier labels and test on that quarter."""
    quarters = PartitionedExamples(examples, F.trunc("label_date", "quarter"))
    specs = {
        quarter: TrainTestSpec(quarters.parts[:index], [quarter])
        for index, quarter in enumerate(quarters.parts)
    }
    aucs = quarters.evaluate(specs)
    rows = [
        (
            quarter,
            quarters.counts(*spec.train_on).rows,
            *quarters.counts(quarter),
            aucs[quarter][quarter],
        )
        for quarter, spec in specs.items()
    ]
    schema = "test_quarter date, train_rows bigint, test_rows bigint, test_defaults bigint, auc double"
    return create_small_df(examples.sparkSession, rows, schema)


def cross_validate(
    examples: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Report each penalty's mean AUC over the same folds and select the best, preferring the larger penalty on ties.

    Folds are grouped by customer to prevent leakage, since a customer's loans share most of their features.
    """
    cv_splits = PartitionedExamples(examples, random_fold(["customer_id"], folds, seed))
    specs = {
        (penalty, fold): TrainTestSpec(
            set(range(folds)) - {fold}, [fold], replace(FOR_RANKING, penalty=penalty)
        )
        for penalty in penalties
        for fold in range(folds)
    }
    aucs = cv_splits.evaluate(specs)
    mean_aucs = {}
    for penalty in penalties:
        fold_aucs = [
            auc
            for fold in range(folds)
            if (auc := aucs[penalty, fold][fold]) is not None
        ]
        if fold_aucs:
            mean_aucs[penalty] = fmean(fold_aucs)
    best_penalty = max(
        mean_aucs, key=lambda penalty: (mean_aucs[penalty], penalty), default=None
    )
    rows = [
        (
            penalty,
            cv_splits.counts(*cv_splits.parts).rows,
            mean_aucs.get(penalty),
            penalty == best_penalty,
        )
        for penalty in penalties
    ]
    return create_small_df(
        examples.sparkSession,
        rows,
        "penalty double, examples bigint, mean_auc double, chosen boolean",
    )


def check_leakage(first_and_label_rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Compare the test AUC of opening features with that of label-date features, including repayment columns.

    Both models use the same train/test split and only loans that are complete in both feature sets.
    """
    spark = first_and_label_rows.sparkSession
    is_opening = F.col("snapshot_date") < F.col("label_date")
    vectors = {
        "at_opening": F.when(
            is_opening, feature_vector(feature_names(first_and_label_rows))
        ),
        "at_label_date": F.when(
            ~is_opening,
            feature_vector(feature_names(first_and_label_rows, with_repayment=True)),
        ),
    }
    per_loan = first_and_label_rows.withColumns(vectors).groupBy(*LOAN_KEY, "label")
    complete_df = materialize(
        per_loan.agg(*(F.max(name).alias(name) for name in vectors)).dropna()
    )

    def evaluate_feature_set(feature_set: str) -> tuple:
        split = PartitionedExamples(
            complete_df, assign_train_test_split(seed), F.col(feature_set)
        )
        return feature_set, split.counts(*split.parts).rows, _test_auc(split)

    rows = run_concurrently(
        spark, [partial(evaluate_feature_set, feature_set) for feature_set in vectors]
    )
    return _with_verdict(
        create_small_df(spark, rows, "feature_set string, examples bigint, auc double")
    )


def compute_calibration(scored: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare predicted and observed default rates in equal-width ``probability`` bands."""
    band = (
        F.least(F.floor(F.col("probability") * num_bands), F.lit(num_bands - 1))
        .cast("int")
        .alias("band")
    )
    band_stats = (
        scored.filter("probability IS NOT NULL")
        .groupBy(band)
        .agg(
            F.count("*").alias("loans"),
            F.sum("label").alias("defaults"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("default_rate"),
        )
    )
    all_bands = scored.sparkSession.range(num_bands, numPartitions=1).selectExpr(
        "int(id) AS band"
    )
    return all_bands.join(F.broadcast(band_stats), "band", "left").fillna(
        0, ["loans", "defaults"]
    )
