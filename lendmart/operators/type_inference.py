"""Infer the narrowest data type that fits all values of a string column.

The rules are stricter than Spark's CSV schema inference, which parses ``1d`` as a number and ``2024-7-1``
as a timestamp. They match :mod:`lendmart.functions.parsing`, so casting to the inferred type loses no values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.functions.parsing import iso_date
from lendmart.operators.columns import empty_to_null, melt, string_columns

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^(?: *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *|NaN)\z"

# One bit flag per type, narrowest first.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_BITS = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "date": _DATE}


def _compatible_type_mask(column_name: str) -> Column:
    """Return a bitmask of the types that can represent the value, or null if the value is null."""
    value = F.col(column_name)
    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(value.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(value.rlike(_INTEGER_PATTERN), integer_mask)
        .when(value.rlike(_DECIMAL_PATTERN), _DOUBLE)
        .when(iso_date(column_name).isNotNull(), _DATE)
        .when(value.isNotNull(), 0)
    )


def infer_types(cells: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the inferred ``data_type`` and non-null count (``filled``) of the string ``value`` column per group."""
    type_masks = cells.groupBy(*group_columns).agg(
        F.bit_and(_compatible_type_mask("value")).alias("types"),
        F.count("value").alias("filled"),
    )
    candidates = (
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return type_masks.select(
        *group_columns,
        F.coalesce(*candidates, F.lit("string")).alias("data_type"),
        "filled",
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Scan ``df`` once and cast each string column to its inferred type. Empty strings become null."""
    normalized = empty_to_null(df)
    cells = melt(normalized, string_columns(normalized), as_type="string")
    types = {
        row.column_name: row.data_type
        for row in infer_types(cells, ["column_name"]).collect()
    }
    return normalized.withColumns(
        {name: F.expr(f"try_cast({quoted(name)} AS {types[name]})") for name in types}
    )
