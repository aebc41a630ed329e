"""An interpretable scorecard for credit committee review: binned features with a log-odds contribution per bin."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.model.examples import feature_names
from lendmart.model.logistic import (
    CONVERGENCE_SETTINGS,
    LabelCounts,
    FitOutcome,
    fit,
    log_convergence,
)
from lendmart.operators.columns import melt, select_columns
from lendmart.operators.cumulative import add_running_totals
from lendmart.operators.drift import quantile_bin_index
from lendmart.runtime import materialize, create_small_df

NULL_BIN = -1

# Added to both class counts in each bin, so that a single-class bin has a finite weight of evidence (WoE).
SMOOTHING = 0.5

_TABLE_SCHEMA = (
    "column_name string, bin int, upper_edge double, loans bigint, defaults bigint, woe double, "
    "information_value double, selected boolean, log_odds double, intercept double, converged boolean"
)


class Bin(NamedTuple):
    """A feature bin with an inclusive ``upper_edge``. A positive ``woe`` indicates lower default risk."""

    column_name: str
    bin: int
    upper_edge: float | None
    loans: int
    defaults: int
    woe: float
    information_value: float
    selected: bool
    log_odds: float | None = None


@dataclass(frozen=True)
class Scorecard:
    """An additive model: the log odds of default are the intercept plus one bin contribution per selected feature."""

    bins: tuple[Bin, ...]
    intercept: float | None
    converged: bool

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of default. Values outside all fitted bins contribute zero log odds."""
        terms = _bin_lookup_columns(
            [bin_ for bin_ in self.bins if bin_.log_odds is not None], "log_odds"
        ).values()
        return df.withColumn(
            "probability",
            1 / (1 + F.exp(-sum(terms, F.lit(self.intercept).cast("double")))),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [(*bin_, self.intercept, self.converged) for bin_ in self.bins],
            _TABLE_SCHEMA,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scorecard":
        rows = sorted(table.collect(), key=lambda row: (row.column_name, row.bin))
        bins = tuple(Bin(*(row[name] for name in Bin._fields)) for row in rows)
        return (
            cls(bins, rows[0].intercept, rows[0].converged)
            if rows
            else cls((), None, False)
        )


def _bin_lookup_columns(bins: Sequence[Bin], field: str) -> dict[str, Column]:
    """Build a lookup of the matching bin's ``field`` per feature. ``bins`` must be sorted by feature and bin index."""

    def build_when_clause(name: str, bin_: Bin) -> str:
        bound_sql = (
            f"<= double('{math.inf if bin_.upper_edge is None else bin_.upper_edge!r}')"
        )
        condition = f"nanvl(double({quoted(name)}), NULL) {'IS NULL' if bin_.bin == NULL_BIN else bound_sql}"
        return f"WHEN {condition} THEN double('{getattr(bin_, field)!r}')"

    by_feature = groupby(bins, lambda bin_: bin_.column_name)
    return {
        name: F.expr(
            f"CASE {' '.join(build_when_clause(name, bin_) for bin_ in group)} ELSE 0D END"
        )
        for name, group in by_feature
    }


def _collect_bin_counts(
    examples: DataFrame, features: Sequence[str], num_bins: int
) -> list[Row]:
    """Collect sorted loan and default counts per exact quantile bin, with at most ``num_bins + 1`` bins per feature."""
    melted = melt(examples, features, keep=["label"]).withColumn(
        "value", F.expr("nanvl(value, NULL)")
    )
    per_value = melted.groupBy("column_name", "value").agg(
        F.count("*").alias("loans"),
        F.sum("label").alias("defaults"),
        F.count("value").alias("ranked"),
    )
    bin_index = F.coalesce(
        quantile_bin_index("ranked", num_bins), F.lit(NULL_BIN)
    ).alias("position")
    per_bin = add_running_totals(
        per_value, ["column_name"], "value", ["ranked"]
    ).groupBy("column_name", bin_index)
    # Each bin's maximum value is its upper edge, except for the unbounded bin above the last quantile.
    upper_edge = F.when(F.col("position") < num_bins - 1, F.col("highest"))
    counts = per_bin.agg(
        *(F.sum(name).alias(name) for name in ("loans", "defaults")),
        F.max("value").alias("highest"),
    )
    return sorted(counts.withColumn("upper_edge", upper_edge).collect())


def _compute_woe_bins(rows: Sequence[Row], min_information_value: float) -> list[Bin]:
    """Build one feature's bins with their WoE and the feature's information value."""
    good = [row.loans - row.defaults + SMOOTHING for row in rows]
    bad = [row.defaults + SMOOTHING for row in rows]
    shares = [(g / sum(good), b / sum(bad)) for g, b in zip(good, bad)]
    information_value = sum((g - b) * math.log(g / b) for g, b in shares)
    selected = information_value >= min_information_value
    return [
        Bin(
            row.column_name,
            index,
            row.upper_edge,
            row.loans,
            row.defaults,
            math.log(g / b),
            information_value,
            selected,
        )
        for index, (row, (g, b)) in enumerate(zip(rows, shares), start=rows[0].position)
    ]


def fit_scorecard(
    examples: DataFrame, num_bins: int = 10, min_information_value: float = 0.1
) -> Scorecard:
    """Bin all features, select them by information value, and fit a logistic regression on their WoE.

    Nulls get a separate bin, so no example is dropped. Log odds are None unless both classes are present.
    """
    features = feature_names(examples)
    examples = materialize(select_columns(examples, ["label", *features]))
    by_feature = groupby(
        _collect_bin_counts(examples, features, num_bins), lambda row: row.column_name
    )
    woe_bins = [
        bin_
        for _, rows in by_feature
        for bin_ in _compute_woe_bins(list(rows), min_information_value)
    ]
    counts = LabelCounts(
        *examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    )

    woe_columns = _bin_lookup_columns(
        [bin_ for bin_ in woe_bins if bin_.selected], "woe"
    )
    if woe_columns or not counts.has_both_labels:
        assembled = examples.select(
            "label", F.array(*woe_columns.values()).alias("features")
        )
        weights, outcome = fit(assembled, counts, CONVERGENCE_SETTINGS)
    else:
        weights = (math.log(counts.defaults / (counts.rows - counts.defaults)),)
        outcome = FitOutcome.CONVERGED
    log_convergence(outcome, counts, CONVERGENCE_SETTINGS)
    if weights is None:
        return Scorecard(tuple(woe_bins), None, False)
    coefficients = dict(zip(woe_columns, weights[1:]))
    scored_bins = (
        (
            bin_._replace(log_odds=coefficients[bin_.column_name] * bin_.woe)
            if bin_.selected
            else bin_
        )
        for bin_ in woe_bins
    )
    return Scorecard(tuple(scored_bins), weights[0], outcome is FitOutcome.CONVERGED)
