"""DuckDB reference SQL for the landing queries."""

from lendmart.queries.inputs_sql import expand_template
from lendmart.queries.labels_sql import LEDGER_SNAPSHOTS
from lendmart.queries.profiling_sql import DATA_TYPE
from lendmart.sources.feeds import CLICKSTREAM, FEEDS, LEDGER

_FIELDS = r"""[
    nullif(IF(field LIKE '"%"', field[2:-2], field), '')
    FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
]"""

_LINES = f"""
    SELECT feed, file_name, {_FIELDS} AS fields, row_number() OVER file > 1 AS is_data,
        [lower(name) FOR name IN first_value({_FIELDS}) OVER file] AS header
    FROM landing_lines WHERE trim(line_text, ' ') != '' WINDOW file AS (PARTITION BY feed, file_name ORDER BY line_no)
"""

_FEED_COLUMNS = dict.fromkeys(name for feed in FEEDS for name in feed.columns)

NAMED_FIELDS = f"""
    SELECT feed, file_name, {expand_template("fields[list_position(header, '@')] AS @", _FEED_COLUMNS)}
    FROM ({_LINES}) WHERE is_data
"""

COLUMN_TYPES = f"""
    SELECT feed, file_name, column_no::INTEGER AS column_no, column_name, {DATA_TYPE}, count(value) AS filled
    FROM (
        SELECT *, header[column_no] AS column_name, IF(is_data, fields[column_no], NULL) AS value
        FROM (SELECT *, unnest(range(1, len(header) + 1)) AS column_no FROM ({_LINES}))
    ) GROUP BY feed, file_name, column_no, column_name
"""

FILE_CHECKS = f"""
    SELECT * EXCLUDE (header, required), array_to_string(
            list_sort([name FOR name IN required IF list_position(header, name) IS NULL]), ','
        ) AS missing_columns, len([name FOR name IN required IF list_position(header, name) IS NULL]) = 0 AS accepted
    FROM (
        SELECT feed, file_name, any_value(header) AS header, count(*) FILTER (is_data) AS data_lines,
            count(*) FILTER (len(fields) < len(header)) AS short_lines,
            count(*) FILTER (len(fields) > len(header)) AS long_lines,
            CASE feed
                WHEN 'loan_ledger' THEN [{expand_template("'@'", LEDGER.columns)}]
                WHEN 'customer_attributes' THEN ['customer_id', 'snapshot_date', 'age', 'ssn']
                WHEN 'customer_financials' THEN ['customer_id', 'snapshot_date', 'annual_income', 'num_of_loan']
                WHEN 'clickstream' THEN [{expand_template("'@'", CLICKSTREAM.columns)}]
                ELSE [] END AS required
        FROM (SELECT DISTINCT feed, file_name FROM landing_lines) LEFT JOIN ({_LINES}) USING (feed, file_name)
        GROUP BY feed, file_name
    )
"""

BRANCH_SNAPSHOTS = f"""
    WITH loan_ledger AS (
        SELECT {expand_template("fields[list_position(header, '@')] AS @", LEDGER.columns)}, NULL AS delivered_at, [
            name || '=' || fields[list_position(header, name)] FOR name IN list_sort(list_distinct(header))
            IF name NOT IN ({expand_template("'@'", LEDGER.columns)}) AND fields[list_position(header, name)] IS NOT NULL
        ] AS extra_columns
        FROM ({_LINES}) JOIN ({FILE_CHECKS}) USING (feed, file_name)
        WHERE feed = 'loan_ledger' AND accepted AND is_data
    )
    SELECT * FROM ({LEDGER_SNAPSHOTS})
"""
