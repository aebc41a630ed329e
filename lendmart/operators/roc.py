"""ROC curves and AUC for binary classification scores.

The area under the ROC curve (AUC) is the fraction of positive (label 1) and negative (label 0) pairs in which the
positive scores higher, with ties counting as half. It is computed from cumulative label counts per score, without
enumerating pairs. Unscored rows are excluded, and the AUC is null for a group that lacks either class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.cumulative import add_running_totals

# AUC thresholds for flagging suspected target leakage and worse-than-random performance.
LEAKAGE_AUC = 0.99
RANDOM_AUC = 0.5


def auc_verdict(auc: Column) -> Column:
    """Classify an AUC as ``leakage``, ``worse_than_random`` or ``normal``, preserving nulls."""
    return (
        F.when(auc > LEAKAGE_AUC, "leakage")
        .when(auc < RANDOM_AUC, "worse_than_random")
        .when(auc.isNotNull(), "normal")
    )


def _has_score(score_col: str) -> Column:
    return F.isnotnull(score_col) & ~F.isnan(score_col)


def _cumulative_label_counts(
    df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    # Exclude unscored rows inside the aggregate. A filter would be pushed down and recompute the score.
    counts = df.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.count_if(_has_score(score_col) & (F.col("label") == 1)).alias("ones"),
        F.count_if(_has_score(score_col) & (F.col("label") == 0)).alias("zeros"),
    )
    return add_running_totals(
        counts.filter("ones + zeros > 0"), by, "threshold", ["ones", "zeros"]
    )


def _auc_expr() -> Column:
    """Build the AUC aggregate using doubles, since the pair count overflows a long at a few billion rows."""
    return F.expr(
        "try_divide(sum(ones * (zeros_below + zeros / 2)), double(sum(ones)) * sum(zeros))"
    )


def exact_auc(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Compute each group's scored row count (``examples``), positive count (``defaults``) and exact ``auc``."""
    return (
        _cumulative_label_counts(df, by, score_col)
        .groupBy(*by)
        .agg(
            F.expr("sum(ones + zeros) AS examples"),
            F.sum("ones").alias("defaults"),
            _auc_expr().alias("auc"),
        )
    )


def roc_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Return one ROC point per distinct score, predicting positive for scores at or above that ``threshold``."""
    counts = _cumulative_label_counts(
        df.select(F.lit(score_col).alias("_curve"), score_col, "label"),
        ["_curve"],
        score_col,
    )
    auc_df = counts.groupBy("_curve").agg(_auc_expr().alias("auc"))
    return counts.join(F.broadcast(auc_df), "_curve").select(
        "threshold",
        F.expr("ones_total - ones_below AS true_positives"),
        F.expr("zeros_total - zeros_below AS false_positives"),
        F.expr("try_divide(ones_total - ones_below, ones_total) AS tpr"),
        F.expr("try_divide(zeros_total - zeros_below, zeros_total) AS fpr"),
        "auc",
        auc_verdict(F.col("auc")).alias("verdict"),
    )


def approx_auc(
    df: DataFrame, by: Sequence[str], score_col: str, num_points: int = 1000
) -> DataFrame:
    """Approximate :func:`exact_auc` without shuffling scores. ``auc_estimate`` is accurate to ``2 / num_points``.

    Each label's scores are summarized by ``num_points`` evenly spaced quantiles from a sketch. The error in
    each CDF is less than ``1 / num_points``, and the AUC error is at most the sum of the two.
    """
    probabilities = " ".join(str((i + 0.5) / num_points) for i in range(num_points))
    quantiles = F.percentile_approx(
        score_col,
        F.split(F.lit(probabilities), " ").cast("array<double>"),
        4 * num_points,
    )
    label_groups = df.filter(_has_score(score_col)).groupBy(*by, "label")
    sketches = label_groups.agg(F.count("*").alias("rows"), quantiles.alias("points"))
    threshold_counts = (
        sketches.select(*by, "label", "rows", F.explode("points").alias("threshold"))
        .groupBy(*by, "threshold")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
            F.expr("max(IF(label = 1, rows, 0)) AS ones_total"),
            F.expr("max(IF(label = 0, rows, 0)) AS zeros_total"),
        )
    )
    lower_thresholds = (
        Window.partitionBy(*by)
        .orderBy("threshold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        threshold_counts.withColumn(
            "zeros_below", F.coalesce(F.sum("zeros").over(lower_thresholds), F.lit(0))
        )
        .groupBy(*by)
        .agg(
            F.expr("max(ones_total) + max(zeros_total) AS examples"),
            F.max("ones_total").alias("defaults"),
            _auc_expr().alias("auc_estimate"),
        )
    )
