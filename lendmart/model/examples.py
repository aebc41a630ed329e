"""Training examples that pair a loan's features at opening with its label observed some months later."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.credit import default_label
from lendmart.functions.names import quoted
from lendmart.operators.columns import (
    melt,
    numeric_columns,
    columns_except,
    select_columns,
)
from lendmart.operators.dedup import keep_lowest, lowest
from lendmart.operators.roc import LEAKAGE_AUC, approx_auc, exact_auc
from lendmart.operators.rows import drop_null_keys, fill_missing_report_rows
from lendmart.operators.sieve import KeyBloomFilter, hash_key
from lendmart.operators.splits import random_split
from lendmart.operators.temporal import first_values
from lendmart.plans import silver
from lendmart.plans.labels import ledger_snapshots, deduplicate_loan_labels
from lendmart.policy import LabelDefinition
from lendmart.sources.feeds import LEDGER, LOAN_KEY, LOAN_SNAPSHOT_KEY

# These columns record the outcome being predicted, so using them as features would leak the target.
REPAYMENT_COLUMNS = ("paid_amt", "overdue_amt", "balance")

LABEL_COLUMNS = ("label_date", "label")

SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}
SEED = 42


def feature_names(df: DataFrame, with_repayment: bool = False) -> list[str]:
    """Return the numeric column names, excluding the label and, by default, the repayment columns."""
    excluded = ("label",) if with_repayment else ("label", *REPAYMENT_COLUMNS)
    return [name for name in numeric_columns(df) if name not in excluded]


def opening_rows(loan_rows: DataFrame) -> DataFrame:
    """Return the earliest ledger row per non-null loan key, breaking ties as silver deduplication does."""
    return keep_lowest(
        drop_null_keys(loan_rows, LOAN_KEY), LOAN_KEY, first_by=F.col("snapshot_date")
    )


def opening_features(features: DataFrame) -> DataFrame:
    """Return the earliest feature store snapshot per non-null loan key.

    The earliest dates are computed eagerly from the key columns, to avoid aggregating the wide rows of later dates.
    """
    numeric_df = select_columns(
        drop_null_keys(features, LOAN_KEY),
        (*LOAN_SNAPSHOT_KEY, *feature_names(features)),
    )
    earliest_dates = numeric_df.groupBy(*LOAN_KEY).agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    return first_values(
        KeyBloomFilter(earliest_dates, hash_key(LOAN_SNAPSHOT_KEY)).caught(numeric_df),
        LOAN_KEY,
        "snapshot_date",
    )


def with_labels(openings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``label_date`` and ``label`` to one row per loan, keeping only rows dated before their label."""
    return openings.join(deduplicate_loan_labels(labels), list(LOAN_KEY)).filter(
        "snapshot_date < label_date"
    )


def labelled_openings(ledger: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Compute the equivalent of :func:`with_labels` on :func:`opening_rows` in one pass over the raw ledger.

    Each row is parsed twice in that pass: as is for the label, and with invalid characters stripped for the features.
    """
    # Silver passes unknown columns through, so the raw strings stay available alongside the parsed values.
    typed = drop_null_keys(
        silver.typed_loans(ledger.withColumn("_text", F.struct(*LEDGER.columns))),
        LOAN_SNAPSHOT_KEY,
    )
    columns = columns_except(typed, ["_text"])
    snapshots = ledger_snapshots(
        typed.select(F.struct(*map(quoted, columns)).alias("_silver"), "_text.*")
    )
    # Negate the label so that the minimum struct holds the highest label on the earliest date.
    label_sort_key = F.struct(
        "snapshot_date", (-default_label(F.col("dpd"), definition.dpd)).alias("negated")
    )
    candidates = snapshots.select(
        "_silver.*",
        F.when(F.col("mob") == definition.mob, label_sort_key).alias("_label"),
    )
    opening = lowest(
        ["snapshot_date", *(name for name in columns if name not in LOAN_SNAPSHOT_KEY)]
    )
    loans = candidates.groupBy(*LOAN_KEY).agg(
        opening.alias("_opening"), F.min("_label").alias("_label")
    )
    return loans.filter("_opening.snapshot_date < _label.snapshot_date").selectExpr(
        *(name if name in LOAN_KEY else f"_opening.{quoted(name)}" for name in columns),
        "_label.snapshot_date AS label_date",
        "-_label.negated AS label",
    )


def first_and_label_rows(loans: DataFrame, openings: DataFrame) -> DataFrame:
    """Return each labelled loan's silver rows at its opening date and its ``label_date``, both with the ``label``."""
    snapshot_labels = openings.select(
        *LOAN_KEY,
        F.explode(F.array("snapshot_date", "label_date")).alias("snapshot_date"),
        *LABEL_COLUMNS,
    )
    return loans.join(snapshot_labels, list(LOAN_SNAPSHOT_KEY))


def select_training_columns(labelled: DataFrame) -> DataFrame:
    """Select the loan key, feature and label dates, label and features from labelled opening rows."""
    leading_cols = (*LOAN_KEY, "snapshot_date AS feature_date", *LABEL_COLUMNS)
    return labelled.selectExpr(*leading_cols, *map(quoted, feature_names(labelled)))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one training example per loan from a feature store and a label store."""
    return select_training_columns(with_labels(opening_features(features), labels))


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles, or null if any value is null or NaN."""
    values = [f"double({quoted(name)})" for name in names]
    vector = f"array({', '.join(values)})"
    return F.expr(
        f"IF(forall({vector}, value -> value IS NOT NULL AND NOT isnan(value)), {vector}, NULL)"
    )


def assign_train_test_split(seed: int = SEED) -> Column:
    """Assign each loan to ``train`` or ``test`` deterministically by loan key."""
    return random_split(LOAN_KEY, SPLIT_WEIGHTS, seed)


def default_rates(examples: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute the default rate per ``category`` of each segment column, treating null as a category."""
    return (
        melt(examples, segment_cols, keep=["label"], as_type="string")
        .groupBy("column_name", F.col("value").alias("category"))
        .agg(F.count("*").alias("loans"), F.sum("label").alias("defaults"))
        .selectExpr("*", "defaults / loans AS default_rate")
    )


def estimate_feature_signal(examples: DataFrame) -> DataFrame:
    """Compute the approximate univariate AUC of each feature."""
    names = feature_names(examples)
    auc_df = approx_auc(melt(examples, names, keep=["label"]), ["column_name"], "value")
    return fill_missing_report_rows(
        auc_df, "column_name", names, counts=["examples", "defaults"]
    )


def screen_for_leakage(labelled: DataFrame) -> DataFrame:
    """Compute each numeric column's exact AUC, flagging values close to 0 or 1 as ``suspect``."""
    names = feature_names(labelled, with_repayment=True)
    auc_df = exact_auc(
        melt(labelled, names, keep=["label"]), ["column_name"], "value"
    ).drop("defaults")
    return fill_missing_report_rows(
        auc_df, "column_name", names, counts=["examples"]
    ).selectExpr(
        "*", f"(auc > {LEAKAGE_AUC} OR auc < 1 - {LEAKAGE_AUC}) IS TRUE AS suspect"
    )
