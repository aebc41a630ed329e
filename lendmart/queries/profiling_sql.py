"""DuckDB SQL equivalents of the profiling queries."""

from lendmart.queries.features_sql import DOUBLE_COLUMNS, FEATURE_STORE
from lendmart.queries.inputs_sql import (
    IS_DECIMAL_STRING,
    PARSE_ISO_DATE,
    TYPED_ATTRIBUTES,
    TYPED_CLICKS,
    TYPED_FINANCIALS,
    TYPED_LOANS,
    unpivot_sql,
    expand_template,
    empty_to_null_sql,
    union,
)
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    FEEDS,
    FINANCIAL_MEASURES,
    LEDGER_NUMERIC_COLUMNS,
)

_STATISTICS = "avg(@) AS mean_value, stddev_samp(@) AS std_dev, min(@) AS min_value, max(@) AS max_value"
_IS_INTEGER = (
    "regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS @) IS NOT NULL"
)

# Infer a data type compatible with every non-null `value` in the group.
DATA_TYPE = f"""CASE
    WHEN count(value) = 0 THEN 'string'
    WHEN count(*) FILTER ({expand_template(_IS_INTEGER, "INTEGER")}) = count(value) THEN 'int'
    WHEN count(*) FILTER ({expand_template(_IS_INTEGER, "BIGINT")}) = count(value) THEN 'bigint'
    WHEN count(*) FILTER ({expand_template(IS_DECIMAL_STRING, "value")} OR value = 'NaN') = count(value) THEN 'double'
    WHEN count({expand_template(PARSE_ISO_DATE, "value")}) = count(value) THEN 'date'
    ELSE 'string' END AS data_type
"""

RAW_CELLS = union(
    unpivot_sql(empty_to_null_sql(feed), feed.columns, f"'{feed.name}' AS source_table")
    for feed in FEEDS
)

ROW_COUNTS = union(
    f"SELECT '{feed.name}' AS source_table, count(*) AS row_count FROM {feed.name}"
    for feed in FEEDS
)

MISSING_VALUES = f"SELECT source_table, column_name, count(*) - count(value) AS missing FROM ({RAW_CELLS}) GROUP BY ALL"

DISTINCT_VALUES = f"""
    SELECT source_table, column_name, count(DISTINCT value) AS distinct_values FROM ({RAW_CELLS}) GROUP BY ALL
"""

NUMERIC_CELLS = union(
    unpivot_sql(typed_sql, columns, f"'{feed.name}' AS source_table")
    for feed, typed_sql, columns in zip(
        FEEDS,
        (TYPED_LOANS, TYPED_ATTRIBUTES, TYPED_FINANCIALS, TYPED_CLICKS),
        (LEDGER_NUMERIC_COLUMNS, ["age"], FINANCIAL_MEASURES, CLICK_MEASURES),
    )
)

_SUMMARY = f"column_name, count(*) AS row_count, count(*) - count(value) AS missing, {expand_template(_STATISTICS, 'value')}"

NUMERIC_SUMMARIES = (
    f"SELECT source_table, {_SUMMARY} FROM ({NUMERIC_CELLS}) GROUP BY ALL"
)

COLUMN_PROFILES = f"""
    WITH cells AS ({RAW_CELLS}),
    typed AS (
        SELECT *, IF(data_type IN ('int', 'bigint', 'double'), TRY_CAST(nullif(value, 'NaN') AS DOUBLE), NULL) AS number
        FROM cells JOIN (SELECT source_table, column_name, {DATA_TYPE} FROM cells GROUP BY source_table, column_name)
            USING (source_table, column_name)
    )
    SELECT source_table, column_name, data_type, count(*) AS row_count,
        count(*) FILTER (value IS NULL OR (data_type = 'double' AND value = 'NaN')) AS missing,
        {expand_template(_STATISTICS, "number")}, IF(data_type = 'string', count(DISTINCT value), NULL) AS distinct_values
    FROM typed GROUP BY source_table, column_name, data_type
"""

BOX_PLOTS = union(
    f"""
    SELECT '{name}' AS column_name, count(value) AS value_count,
        max(q[1]) AS q1, max(q[2]) AS median_value, max(q[3]) AS q3,
        min(value) FILTER (inside) AS low_whisker, max(value) FILTER (inside) AS high_whisker,
        count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT {name} AS value, quantile_cont({name}, [0.25, 0.5, 0.75]) OVER () AS q,
            value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM ({typed_sql})
    )
    """
    for name, typed_sql in (
        ("age", TYPED_ATTRIBUTES),
        ("annual_income", TYPED_FINANCIALS),
    )
)

CATEGORY_COUNTS = f"""
    SELECT column_name, value AS category, count(*) AS row_count FROM ({RAW_CELLS})
    WHERE column_name IN ('marital_status', 'occupation', 'credit_grade') AND value IS NOT NULL GROUP BY ALL
"""

PREVIEW = f"""
    SELECT * EXCLUDE (delivered_at) FROM customer_attributes
    ORDER BY {expand_template("@ NULLS LAST", ATTRIBUTES.columns)} LIMIT 10000
"""

_FEATURE_CELLS = unpivot_sql(FEATURE_STORE, DOUBLE_COLUMNS, "dataset_split")

FEATURE_SUMMARIES = (
    f"SELECT dataset_split, {_SUMMARY} FROM ({_FEATURE_CELLS}) GROUP BY ALL"
)

POPULATION_STABILITY = f"""
    WITH cells AS ({_FEATURE_CELLS}),
    edges AS (
        SELECT column_name, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
        FROM (
            SELECT column_name, list_sort(list(value) FILTER (dataset_split = 'Train' AND value IS NOT NULL)) AS sorted
            FROM cells GROUP BY column_name
        )
    ),
    bins AS (
        SELECT column_name, IF(value IS NULL, -1, len([edge FOR edge IN edges IF edge < value])) AS bin,
            count(*) FILTER (dataset_split = 'Train') AS train, count(*) FILTER (dataset_split = 'OOT') AS later
        FROM cells JOIN edges USING (column_name) GROUP BY column_name, bin
    ),
    shares AS (
        SELECT column_name, sum(train) OVER whole > 0 AND sum(later) OVER whole > 0 AS has_both,
            greatest(train / sum(train) OVER whole, 0.0001) AS t, greatest(later / sum(later) OVER whole, 0.0001) AS o
        FROM bins WINDOW whole AS (PARTITION BY column_name)
    )
    SELECT column_name, count(*)::INTEGER AS bin_count, sum((o - t) * ln(o / t)) FILTER (has_both) AS psi
    FROM shares GROUP BY column_name
"""
