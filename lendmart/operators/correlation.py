"""Pairwise correlations between numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.runtime import create_small_df


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` and the count of complete rows (``examples``) for each column pair.

    ``feature_a`` precedes ``feature_b`` in ``columns``. The correlation is null if either column is constant over
    the pair's complete rows. The input is scanned once, and each task shuffles only one row of moments per pair.
    """
    num_columns = len(columns)
    values = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in columns)
    pairs = (
        df.selectExpr(f"CAST(array({values}) AS ARRAY<DOUBLE>) AS values")
        .selectExpr("values", "posexplode(values) AS (first, a)")
        .filter("a IS NOT NULL")
        .selectExpr("first", "a", "posexplode(values) AS (second, b)")
        .filter("second > first AND b IS NOT NULL")
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    # Floating-point error can give a constant column nonzero variance or push a perfect correlation just beyond 1.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    pair_stats = pairs.groupBy(
        (F.col("first") * num_columns + F.col("second")).alias("pair")
    ).agg(
        F.count("*").alias("examples"), F.when(both_vary, clamped).alias("correlation")
    )
    pair_rows = [
        (i * num_columns + j, a, b)
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    ]
    all_pairs = create_small_df(
        df.sparkSession, pair_rows, "pair int, feature_a string, feature_b string"
    )
    return (
        all_pairs.join(pair_stats, "pair", "left").drop("pair").fillna(0, ["examples"])
    )
