"""Helpers for building small test inputs and comparing results."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendmart.runtime import create_small_df
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LEDGER,
    Feed,
)

day = date.fromisoformat


def make_feed_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Build a raw feed DataFrame. Omitted columns are null, and ``delivered_at`` defaults to 2024-01-01."""
    values = [
        (
            *(row.get(name) for name in feed.columns),
            datetime.fromisoformat(row.get("delivered_at", "2024-01-01")),
        )
        for row in rows
    ]
    return create_small_df(
        spark, values, f"{feed.text_schema}, delivered_at timestamp_ntz"
    )


def write_sources(output_dir: Path) -> dict[str, str]:
    """Write one CSV directory per feed for a synthetic customer whose loan defaults in its sixth month."""
    lines_by_feed = {
        LEDGER: [
            ",".join(LEDGER.columns),
            "L1,c1,2024-01-01,12,0,1200,0,0,0,1200,2024-01-01",
            "L1,c1,2024-01-01,12,6,1200,100,0,100,700,2024-07-01",
        ],
        ATTRIBUTES: [
            "Customer_ID,Age,SSN,snapshot_date",
            "c1,40,000-00-0001,2024-01-01",
        ],
        FINANCIALS: [
            "Customer_ID,Annual_Income,Num_of_Loan,snapshot_date",
            'c1,"$52,000.00",2,2024-01-01',
        ],
        CLICKSTREAM: [",".join(CLICKSTREAM.columns), "c1,2024-01-01,5"],
    }
    for feed, lines in lines_by_feed.items():
        (output_dir / feed.name).mkdir()
        (output_dir / feed.name / "main.csv").write_text("\n".join(lines))
    return {feed.name: str(output_dir / feed.name) for feed in lines_by_feed}


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 0, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (1,) if value is None else (2,)
    return 0, float(f"{value:.9g}") if isinstance(value, float) else value


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(directory) -> int:
    """Count rows in all Parquet part files under a directory, including files no table references."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def corrupt_parquet_files(directory, path_substring: str) -> None:
    """Corrupt the Parquet files whose path contains ``path_substring``, so a test fails if it reads them."""
    paths = [
        path
        for path in Path(directory).rglob("part-*.parquet")
        if path_substring in str(path)
    ]
    assert paths
    for path in paths:
        path.write_bytes(bytes(path.stat().st_size))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in (*(feed.name for feed in FEEDS), "landing_lines"):
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, counting duplicates and ignoring order."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in actual.column_names)),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            mismatches = {
                name: (left, right)
                for name, left, right in cells
                if not _values_equal(left, right)
            }
            assert not mismatches, f"(got, wanted) {mismatches} in the row {actual_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))
