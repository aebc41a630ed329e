"""Pre-load validation checks on a table of landed CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.columns import string_array_literal
from lendmart.operators.rows import union_all
from lendmart.operators.type_inference import infer_types
from lendmart.sources.feeds import FEEDS, LEDGER
from lendmart.sources.landing import (
    FILE_KEY,
    extract_file_headers,
    lines_with_headers,
    split_fields,
)

# Required columns per feed, across all jobs. Ledger amounts are optional for features but required for labels.
REQUIRED_COLUMNS = {feed.name: feed.required for feed in FEEDS} | {
    LEDGER.name: LEDGER.columns
}


def _parse_records(lines: DataFrame) -> DataFrame:
    """Return the ``header`` and ``fields`` of each data line, plus a placeholder row with null fields per file."""
    records = lines_with_headers(lines).select(
        *FILE_KEY, "header", split_fields(F.col("line_text")).alias("fields")
    )
    return union_all([records, extract_file_headers(lines)])


def validate_files(lines: DataFrame) -> DataFrame:
    """Report field count mismatches and missing required columns per file. Only missing columns reject a file."""
    field_count_diff = F.array_size("fields") - F.array_size("header")
    required_columns = F.coalesce(
        *(
            F.when(F.col("feed") == feed, string_array_literal(sorted(names)))
            for feed, names in REQUIRED_COLUMNS.items()
        ),
        string_array_literal([]),
    )
    missing_columns = F.array_join(
        F.array_except(
            required_columns, F.coalesce("header", string_array_literal([]))
        ),
        ",",
    )
    return (
        _parse_records(lines)
        .select(
            *FILE_KEY,
            field_count_diff.alias("surplus"),
            F.when(F.isnull("fields"), missing_columns).alias("missing"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.count("surplus").alias("data_lines"),
            F.expr("count_if(surplus < 0) AS short_lines"),
            F.expr("count_if(surplus > 0) AS long_lines"),
            F.max("missing").alias("missing_columns"),
        )
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the data type of each column, by file and header position."""
    cells = _parse_records(lines).select(
        *FILE_KEY, "fields", F.posexplode("header").alias("position", "column_name")
    )
    values = cells.selectExpr(
        *FILE_KEY,
        "position + 1 AS column_no",
        "column_name",
        "get(fields, position) AS value",
    )
    return infer_types(values, [*FILE_KEY, "column_no", "column_name"])
