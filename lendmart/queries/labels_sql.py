"""DuckDB reference SQL for the label queries."""

from lendmart.queries.inputs_sql import (
    PARSE_ISO_DATE,
    PARSE_DOUBLE,
    expand_template,
    empty_to_null_sql,
    union,
)
from lendmart.sources.feeds import LEDGER, LEDGER_AMOUNT_COLUMNS, LEDGER_NUMERIC_COLUMNS

RAW_LEDGER = f"SELECT * EXCLUDE (delivered_at) FROM ({empty_to_null_sql(LEDGER)})"
LEDGER_EXTRACT = f"SELECT * FROM ({RAW_LEDGER}) WHERE snapshot_date = '2024-07-01'"

PARSED_LEDGER = f"""
    SELECT * REPLACE (
        {expand_template(PARSE_ISO_DATE + " AS @", ["loan_start_date", "snapshot_date"])},
        {expand_template(f"TRY_CAST(trunc({PARSE_DOUBLE}) AS INTEGER) AS @", ["tenure", "installment_num"])},
        {expand_template(f"TRY_CAST({PARSE_DOUBLE} AS FLOAT) AS @", LEDGER_AMOUNT_COLUMNS)})
    FROM loan_ledger
"""

ZERO_FILLED_LEDGER = f"""
    SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", LEDGER_NUMERIC_COLUMNS)}) FROM ({PARSED_LEDGER})
"""

# Columns derived from `installments_missed`.
ARREARS = """
    IF(installments_missed > 0, (snapshot_date - to_months(installments_missed))::DATE, NULL) AS first_missed_date,
    IF(overdue_amt > 0, snapshot_date - first_missed_date, 0)::INTEGER AS dpd
"""

_DELIVERED_SNAPSHOTS = f"""
    SELECT * REPLACE (nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id),
        installment_num AS mob,
        IF(due_amt = 0, 0, ceil(overdue_amt::DOUBLE / due_amt::DOUBLE))::INTEGER AS installments_missed,
        {ARREARS}
    FROM ({ZERO_FILLED_LEDGER}) WHERE snapshot_date IS NOT NULL
"""

LEDGER_SNAPSHOTS = f"SELECT * EXCLUDE (delivered_at) FROM ({_DELIVERED_SNAPSHOTS})"


def build_labels_sql(dpd: int, mob: int) -> str:
    return f"""
        SELECT loan_id, customer_id, IF(dpd >= {dpd}, 1, 0) AS label, '{dpd}dpd_{mob}mob' AS label_def, snapshot_date
        FROM ({LEDGER_SNAPSHOTS}) WHERE mob = {mob}
    """


LABELS = build_labels_sql(30, 6)
SINGLE_DATE_LABELS = f"SELECT * FROM ({LABELS}) WHERE snapshot_date = DATE '2024-07-01'"

DEFAULT_RATES_BY_DEFINITION = f"""
    SELECT label_def, snapshot_date, count(*) AS label_rows, sum(label)::BIGINT AS default_rows,
        avg(label) AS default_rate
    FROM ({union(build_labels_sql(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9, 12))}) GROUP BY ALL
"""

LABEL_CHANGES_BY_DATE = f"""
    SELECT snapshot_date,
        count(*) FILTER (is_new) AS new_rows,
        count(*) FILTER (mob = 6 AND NOT is_new) AS labels_before,
        count(*) FILTER (mob = 6) AS labels_after,
        count(*) FILTER (mob = 6 AND dpd >= 30 AND NOT is_new) AS defaults_before,
        count(*) FILTER (mob = 6 AND dpd >= 30) AS defaults_after
    FROM (SELECT *, delivered_at >= DATE '2025-07-01' AS is_new FROM ({_DELIVERED_SNAPSHOTS}))
    GROUP BY snapshot_date HAVING new_rows > 0
"""
