"""Parse string columns into typed values. Malformed input yields null regardless of ANSI mode.

Spark generates a single method to parse all of a feed's columns, and the JVM does not JIT-compile methods
larger than 8,000 bytes, which makes a scan three times slower. These expressions keep the generated code
small: using ``regexp_replace`` or repeating a numeric expression would push a feed over that limit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.names import quoted


def stripped_number(name: str) -> Column:
    """Parse a double after removing all characters except ASCII digits, ``.`` and ``-``.

    This handles ``$1,200.50`` and ``23_`` but ignores notation: ``1e5`` becomes 15 and ``(3.5)`` becomes 3.5.
    """
    column, non_numeric = quoted(name), "'[^0-9.-]'"
    # Most values are already clean, and checking them is cheaper than rebuilding the string.
    return F.expr(
        f"try_cast(IF({column} RLIKE {non_numeric}, concat_ws('', split({column}, {non_numeric})), {column}) AS DOUBLE)"
    )


def stripped_integer(name: str) -> Column:
    """Truncate :func:`stripped_number` to an integer, returning null on 32-bit overflow."""
    return stripped_number(name).try_cast("int")


def stripped_identifier(name: str) -> Column:
    """Keep only the ASCII digits and hyphens of an ID number. The result may be an empty string."""
    return F.regexp_replace(quoted(name), "[^0-9-]", "")


def plain_number(name: str, data_type: str = "double") -> Column:
    """Parse a finite number made of digits with an optional sign, fraction, exponent and surrounding spaces."""
    column = quoted(name)
    cast_expr = (
        f"try_cast(IF({column} RLIKE '[^ 0-9.eE+-]', NULL, {column}) AS {data_type})"
    )
    if data_type not in ("float", "double"):
        return F.expr(cast_expr)
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return F.expr(f"nanvl(mod({cast_expr}, {data_type}('inf')), {data_type}(NULL))")


def iso_date(name: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. A plain cast would also accept ``2024-7-1``."""
    column = quoted(name)
    return F.expr(
        rf"try_cast(IF({column} RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d\z', {column}, NULL) AS DATE)"
    )


def parse_as(name: str, data_type: str) -> Column:
    """Parse a column as ``data_type``. Numbers and dates are parsed strictly; integer types truncate fractions."""
    if data_type == "date":
        return iso_date(name)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        # A double cannot represent every 64-bit integer, so use it only as a fallback for fractions and exponents.
        exact_int = F.expr(
            f"try_cast(IF({quoted(name)} RLIKE '[^0-9+-]', NULL, {quoted(name)}) AS {data_type})"
        )
        return F.coalesce(exact_int, plain_number(name).try_cast(data_type))
    if data_type in ("float", "double") or data_type.startswith("decimal"):
        return plain_number(name, data_type)
    return F.expr(f"try_cast({quoted(name)} AS {data_type})")
