"""Exact and approximate quantiles. Nulls and NaNs are ignored."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import melt
from lendmart.operators.cumulative import add_running_totals
from lendmart.operators.rows import fill_missing_report_rows

# Maximum number of distinct values that an exact quantile may collect in a single task.
MAX_CANDIDATES = 250_000

# Each narrowing pass splits the candidates into this many buckets. The sketch error is at most a quarter of a bucket.
_NUM_BUCKETS = 400
_BUCKET_EDGES = f"CAST(split('{' '.join(str(i / _NUM_BUCKETS) for i in range(_NUM_BUCKETS))}', ' ') AS ARRAY<DOUBLE>)"
_ACCURACY = 4 * _NUM_BUCKETS


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"


@dataclass
class _QuantileBounds:
    """Bounds known to contain a quantile, with an upper limit on the number of values strictly between them."""

    column: str
    probability: float
    low: float = -math.inf
    high: float = math.inf
    candidates: float = math.inf

    @property
    def _value(self) -> str:
        return f"nanvl(double({quoted(self.column)}), NULL)"

    def measures(self) -> str:
        value = self._value
        low = _double_literal(self.low)
        high = _double_literal(self.high)
        candidate = f"IF({value} > {low} AND {value} < {high}, {value}, NULL)"
        edges = f"percentile_approx({candidate}, {_BUCKET_EDGES}, {_ACCURACY})"
        return f"struct(count({value}), count_if({value} <= {low}), count({candidate}), {edges})"

    def narrow(
        self, n_total: int, n_below: int, n_inside: int, edges: list[float]
    ) -> None:
        """Narrow the bounds to the quantile's bucket, plus one bucket on each side to allow for sketch error."""
        self.candidates = n_inside
        if n_inside <= _ACCURACY:
            return
        bucket = min(
            max(
                math.floor(
                    (self.probability * n_total - n_below) / n_inside * _NUM_BUCKETS
                ),
                0,
            ),
            _NUM_BUCKETS - 1,
        )
        if bucket > 1:
            self.low = edges[bucket - 1]
        if bucket + 2 < _NUM_BUCKETS:
            self.high = edges[bucket + 2]
        self.candidates = n_inside * 4 / _NUM_BUCKETS

    def quantile(self, percentile_func: str) -> str:
        value = self._value
        low = _double_literal(self.low)
        high = _double_literal(self.high)
        clamped = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
        return (
            f"{percentile_func}({self.probability!r}) WITHIN GROUP (ORDER BY {clamped})"
        )


def exact_quantiles(
    df: DataFrame,
    quantile_specs: Sequence[tuple[str, float]],
    interpolate: bool = False,
    max_candidates: int = MAX_CANDIDATES,
) -> list[float | None]:
    """Return the exact quantile for each (column, probability) pair, or None for a column with no values.

    The quantile is the sorted value at rank ``ceil(p * n)`` or, with ``interpolate``, the value linearly
    interpolated at zero-based position ``p * (n - 1)``.

    Spark's exact percentile collects every distinct value in a single task. Clamping values to bounds around a
    quantile leaves it unchanged, so sketches first narrow the bounds, by 100x per scan, until few candidates
    remain. No rows are shuffled. 25 million values take two scans, and 250 billion take four.
    """
    all_bounds = [
        _QuantileBounds(column, probability) for column, probability in quantile_specs
    ]
    while pending := [
        bounds
        for bounds in all_bounds
        if bounds.candidates > max(max_candidates, _ACCURACY)
    ]:
        for bounds, stats in zip(
            pending, df.selectExpr(*(bounds.measures() for bounds in pending)).first()
        ):
            bounds.narrow(*stats)
    percentile_func = "percentile_cont" if interpolate else "percentile_disc"
    return list(
        df.selectExpr(
            *(bounds.quantile(percentile_func) for bounds in all_bounds)
        ).first()
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per ``column_name``. Counts are additive across batches."""
    return (
        melt(df, columns)
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("column_name", "value")
        .count()
    )


def quantiles_from_counts(
    value_counts: DataFrame, quantile_specs: Sequence[tuple[str, float]]
) -> list[float | None]:
    """Compute the same result as :func:`exact_quantiles` from pre-aggregated value counts."""
    merged_counts = value_counts.groupBy("column_name", "value").agg(
        F.sum("count").alias("count")
    )
    cumulative_counts = add_running_totals(
        merged_counts, ["column_name"], "value", ["count"]
    )

    def quantile_expr(column: str, probability: float) -> Column:
        reaches_rank = (
            F.col("count_below") + F.col("count") >= F.col("count_total") * probability
        )
        return F.min(
            F.when((F.col("column_name") == column) & reaches_rank, F.col("value"))
        )

    return list(
        cumulative_counts.agg(
            *(quantile_expr(*spec) for spec in quantile_specs)
        ).first()
    )


def _sketch_accuracy(rank_error: float) -> int:
    """Return twice the accuracy that ``rank_error`` requires, because merging per-task sketches adds error."""
    return math.ceil(2 / rank_error)


def approx_quantile(
    df: DataFrame, column: str, probability: float, rank_error: float
) -> float | None:
    """Return one of the column's ``n`` values within ``rank_error * n`` ranks of the quantile, in a single scan."""
    value = F.expr(f"nanvl(double({quoted(column)}), NULL)")
    return df.agg(
        F.percentile_approx(value, probability, _sketch_accuracy(rank_error))
    ).first()[0]


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return the ``value_count`` and an ``estimate`` per ``column_name`` and ``pct``, using one sketch per column."""
    long_df = melt(df, columns).filter("value IS NOT NULL AND NOT isnan(value)")
    estimates = long_df.groupBy("column_name").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", [pct / 100 for pct in percentiles], _sketch_accuracy(rank_error)
        ).alias("estimates"),
    )
    return (
        fill_missing_report_rows(
            estimates, "column_name", columns, counts=["value_count"]
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .select(
            "column_name",
            "pct",
            "value_count",
            F.get("estimates", "position").alias("estimate"),
        )
    )
