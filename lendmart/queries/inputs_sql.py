"""DuckDB SQL for the raw and typed feeds, shared by the other SQL modules."""

from collections.abc import Iterable

from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    Feed,
)

# In these templates, `@` is a placeholder for a column name.
IS_DECIMAL_STRING = (
    r"regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
PARSE_DOUBLE = f"CASE WHEN {IS_DECIMAL_STRING} AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END"
PARSE_STRIPPED_DOUBLE = "TRY_CAST(regexp_replace(@, '[^0-9.-]', '', 'g') AS DOUBLE)"
PARSE_ISO_DATE = "CASE WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND @ > '0001' THEN TRY_CAST(@ AS DATE) END"

HAS_KEY = "customer_id IS NOT NULL AND snapshot_date IS NOT NULL"


def expand_template(
    template: str, names: Iterable[str] | str, separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(
        template.replace("@", name)
        for name in ([names] if isinstance(names, str) else names)
    )


def union(queries: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def empty_to_null_sql(feed: Feed) -> str:
    """Return SQL that selects the feed with empty strings converted to null."""
    return f"""SELECT {expand_template("nullif(@, '') AS @", feed.columns)}, delivered_at FROM {feed.name}"""


def unpivot_sql(query: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Return SQL that unpivots ``columns`` into rows of ``column_name`` and ``value``."""
    columns = list(columns)
    return f"""
        SELECT unnest([{expand_template("'@'", columns)}]) AS column_name, unnest([{expand_template("@", columns)}]) AS value, {id_columns}
        FROM ({query})
    """


def deduplicate_sql(query: str, feed: Feed, order_by_prefix: str = "") -> str:
    return f"""
        SELECT * FROM ({query}) WHERE {HAS_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY {expand_template("@", feed.key)} ORDER BY {order_by_prefix} {expand_template("@ NULLS LAST", feed.columns)}) = 1
    """


TYPED_LOANS = f"""
    SELECT * REPLACE (
        {expand_template(PARSE_STRIPPED_DOUBLE + " AS @", LEDGER_NUMERIC_COLUMNS)},
        {expand_template(PARSE_ISO_DATE + " AS @", ["loan_start_date", "snapshot_date"])})
    FROM ({empty_to_null_sql(LEDGER)})
"""

AGE = f"TRY_CAST(trunc({expand_template(PARSE_STRIPPED_DOUBLE, 'age')}) AS INTEGER)::DOUBLE"

TYPED_ATTRIBUTES = f"""
    SELECT * REPLACE (
        {AGE} AS age,
        regexp_replace(ssn, '[^0-9-]', '', 'g') AS ssn,
        {expand_template(PARSE_ISO_DATE + " AS @", "snapshot_date")})
    FROM ({empty_to_null_sql(ATTRIBUTES)})
"""

TYPED_FINANCIALS = f"""
    SELECT * REPLACE ({expand_template(PARSE_STRIPPED_DOUBLE + " AS @", FINANCIAL_MEASURES)}, {expand_template(PARSE_ISO_DATE + " AS @", "snapshot_date")})
    FROM ({empty_to_null_sql(FINANCIALS)})
"""

TYPED_CLICKS = f"""
    SELECT * REPLACE ({expand_template(PARSE_DOUBLE + " AS @", CLICK_MEASURES)}, {expand_template(PARSE_ISO_DATE + " AS @", "snapshot_date")})
    FROM ({empty_to_null_sql(CLICKSTREAM)})
"""
