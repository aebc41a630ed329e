"""Helpers for selecting, validating, casting and reshaping columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lendmart.functions.names import quoted
from lendmart.functions.parsing import parse_as


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> None:
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns: {', '.join(missing)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order. Names are treated literally, including dots."""
    return df.selectExpr(*map(quoted, names))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def prefix_conflicting_columns(
    df: DataFrame, reserved_names: Iterable[str], prefix: str
) -> DataFrame:
    """Prefix the columns listed in ``reserved_names`` to avoid name collisions in a join.

    The prefix is repeated until the name is unique.
    """
    reserved_names = set(reserved_names)
    names = df.columns
    for index, name in enumerate(df.columns):
        if name in reserved_names:
            while name in reserved_names or name in names:
                name = f"{prefix}_{name}"
            names[index] = name
    return df if names == df.columns else df.toDF(*names)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, since both represent an empty CSV field."""
    string_cols = {quoted(name) for name in string_columns(df)}
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(f"IF({n} = '', NULL, {n}) AS {n}" if n in string_cols else n for n in names)
    )


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each named string column with its parsed value. Missing columns are skipped."""
    present = set(df.columns)
    return df.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in present}
    )


def enforce_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types. Invalid values become null, and missing columns raise an error."""
    require_columns(df, types)
    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_as(name, target_type)
            for name, target_type in types.items()
            if current_types[name] != target_type
        }
    )


def fill_nulls(
    df: DataFrame, names: Iterable[str] | None = None, value: float = 0
) -> DataFrame:
    """Replace null and NaN with ``value`` in the named columns, by default all numeric columns."""
    return df.fillna(
        value,
        [quoted(name) for name in (numeric_columns(df) if names is None else names)],
    )


def melt(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot the named columns into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    values = ", ".join(f"CAST({quoted(name)} AS {as_type})" for name in names)
    exploded = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(CAST(array({values}) AS ARRAY<{as_type}>)) AS (_position, value)",
    )
    name = F.get(string_array_literal(names), "_position").alias("column_name")
    return exploded.select(*map(quoted, keep), name, "value")


def string_array_literal(values: Sequence[str]) -> Column:
    """Return a literal ``array<string>`` column."""
    return F.array(*map(F.lit, values)).cast("array<string>")
