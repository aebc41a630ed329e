"""Change detection between two versions of a table with one row per key. Key comparison is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.dedup import null_safe_join_condition

# Tolerance for comparing doubles, relative to the larger magnitude, since floating-point sums depend on order.
RELATIVE_TOLERANCE = 1e-9


def _values_match_sql(name: str, data_type: str) -> str:
    old = f"old.{quoted(name)}"
    new = f"new.{quoted(name)}"
    if data_type != "double":
        return f"{old} <=> {new}"
    within_tolerance = (
        f"abs({old} - {new}) <= {RELATIVE_TOLERANCE} * greatest(abs({old}), abs({new}))"
    )
    return f"({old} <=> {new} OR ({within_tolerance}) IS TRUE)"


def get_changed_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the new or changed rows of ``after``, with a ``change_type`` of ``inserted`` or ``updated``."""
    comparisons = ", ".join(
        _values_match_sql(name, data_type) for name, data_type in after.dtypes
    )
    added_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in after.dtypes
        if name not in before.columns
    }
    old = before.withColumns({"_known": F.lit(True), **added_cols}).alias("old")
    return (
        after.alias("new")
        .join(old, null_safe_join_condition(key, "old", "new"), "left")
        .filter(f"_known IS NULL OR array_contains(array({comparisons}), false)")
        .selectExpr("new.*", "IF(_known, 'updated', 'inserted') AS change_type")
    )
