"""Individual steps of the feature and label jobs in DuckDB SQL."""

from lendmart.queries.features_sql import (
    CLICK_COLUMNS,
    DEBT_TO_INCOME,
    ROLLING_CLICKS,
    SILVER_LOANS,
    SILVER_PROFILE,
)
from lendmart.queries.inputs_sql import (
    AGE,
    HAS_KEY,
    PARSE_ISO_DATE,
    PARSE_DOUBLE,
    PARSE_STRIPPED_DOUBLE,
    TYPED_FINANCIALS,
    TYPED_LOANS,
    expand_template,
)
from lendmart.queries.labels_sql import (
    LEDGER_SNAPSHOTS,
    RAW_LEDGER,
    PARSED_LEDGER,
    ZERO_FILLED_LEDGER,
    build_labels_sql,
)
from lendmart.sources.feeds import CLICK_MEASURES, FINANCIAL_MEASURES

_SELECT_DATA_COLUMNS = "SELECT * EXCLUDE (delivered_at)"
_SELECT_CUSTOMER_DAY = "SELECT customer_id, snapshot_date"
_SELECT_LOAN_DAY = "SELECT loan_id, customer_id, snapshot_date"
_DATE = expand_template(PARSE_ISO_DATE, "snapshot_date")

STORED_LEDGER = "SELECT * FROM loan_ledger"
RAW_LEDGER_WITH_VALID_DATES = f"SELECT * FROM ({RAW_LEDGER}) WHERE {_DATE} IS NOT NULL"
SINGLE_DATE_LEDGER = (
    f"{_SELECT_DATA_COLUMNS} FROM loan_ledger WHERE snapshot_date = '2024-07-01'"
)
SINGLE_DATE_SNAPSHOT = (
    f"SELECT * FROM ({LEDGER_SNAPSHOTS}) WHERE snapshot_date = DATE '2024-07-01'"
)

REQUIRED_FINANCIALS = (
    f"{_SELECT_CUSTOMER_DAY}, annual_income, num_of_loan FROM customer_financials"
)
ATTRIBUTE_DATA = f"{_SELECT_DATA_COLUMNS} FROM customer_attributes"
FINANCIAL_DATA = f"{_SELECT_DATA_COLUMNS} FROM ({TYPED_FINANCIALS})"
NUMERIC_FINANCIALS = (
    f"SELECT * EXCLUDE (loan_types, credit_grade) FROM ({FINANCIAL_DATA})"
)
INVALID_LOAN_COUNTS = f"SELECT * FROM ({FINANCIAL_DATA}) WHERE NOT coalesce(num_of_loan BETWEEN 0 AND 50, false)"

PARSED_LEDGER_DATA = f"{_SELECT_DATA_COLUMNS} FROM ({PARSED_LEDGER})"
ZERO_FILLED_LEDGER_DATA = f"{_SELECT_DATA_COLUMNS} FROM ({ZERO_FILLED_LEDGER})"
LOANS_WITH_VALID_KEYS = f"{_SELECT_DATA_COLUMNS} FROM ({TYPED_LOANS}) WHERE {HAS_KEY}"
CLICKS_AS_DOUBLES = f"{_SELECT_DATA_COLUMNS} REPLACE ({expand_template(PARSE_DOUBLE + ' AS @', CLICK_MEASURES)}) FROM clickstream"
CLEAN_FINANCIAL_MEASURES = f"{_SELECT_DATA_COLUMNS} REPLACE ({expand_template(PARSE_STRIPPED_DOUBLE + ' AS @', FINANCIAL_MEASURES)}) FROM customer_financials"
CLEAN_AGES = (
    f"{_SELECT_CUSTOMER_DAY}, age, {AGE}::INTEGER AS clean_age FROM customer_attributes"
)
CLEAN_IDENTIFIERS = f"""
    {_SELECT_CUSTOMER_DAY}, ssn, regexp_replace(ssn, '[^0-9-]', '', 'g') AS clean_ssn FROM customer_attributes
"""
PARSED_DATES = f"{_SELECT_CUSTOMER_DAY}, {_DATE} AS parsed_date FROM clickstream"
EPOCH_SECONDS = (
    f"SELECT *, epoch(parsed_date)::BIGINT AS epoch_seconds FROM ({PARSED_DATES})"
)

DEBT_RATIOS = f"{_SELECT_CUSTOMER_DAY}, outstanding_debt, annual_income, {DEBT_TO_INCOME} FROM ({SILVER_PROFILE})"
ROLLING_SUMS = f"{_SELECT_CUSTOMER_DAY}, {expand_template('@_sum_90d', CLICK_MEASURES)} FROM ({ROLLING_CLICKS})"
ROLLING_MEANS = f"{_SELECT_CUSTOMER_DAY}, {expand_template('@_avg_90d', CLICK_MEASURES)} FROM ({ROLLING_CLICKS})"
ZERO_FILLED_CLICKS = f"{_SELECT_CUSTOMER_DAY}, {expand_template('coalesce(@, 0) AS @', CLICK_COLUMNS)} FROM ({ROLLING_CLICKS})"
DATASET_SPLITS = f"{_SELECT_LOAN_DAY}, IF(snapshot_date >= DATE '2025-05-01', 'OOT', 'Train') AS dataset_split FROM ({SILVER_LOANS})"

MONTHS_ON_BOOK = f"{_SELECT_LOAN_DAY}, loan_start_date, mob FROM ({LEDGER_SNAPSHOTS})"
MISSED_INSTALLMENTS = f"{_SELECT_LOAN_DAY}, due_amt, overdue_amt, installments_missed FROM ({LEDGER_SNAPSHOTS})"
FIRST_MISSED_DATES = f"{_SELECT_LOAN_DAY}, installments_missed, first_missed_date FROM ({LEDGER_SNAPSHOTS})"
DAYS_PAST_DUE = (
    f"{_SELECT_LOAN_DAY}, overdue_amt, first_missed_date, dpd FROM ({LEDGER_SNAPSHOTS})"
)
DEFAULT_FLAGS = f"{_SELECT_LOAN_DAY}, mob, dpd, IF(dpd >= 30, 1, 0) AS label FROM ({LEDGER_SNAPSHOTS})"
MOB_6_SNAPSHOTS = f"SELECT * FROM ({LEDGER_SNAPSHOTS}) WHERE mob = 6"
MOB_12_LABELS = build_labels_sql(90, 12)
