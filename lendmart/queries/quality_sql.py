"""Data quality queries in DuckDB SQL."""

from lendmart.queries.features_sql import (
    SILVER_CLICKS,
    SILVER_LOANS,
    SILVER_PROFILE,
    TIMELINE,
)
from lendmart.queries.inputs_sql import (
    AGE,
    HAS_KEY,
    PARSE_ISO_DATE,
    PARSE_DOUBLE,
    PARSE_STRIPPED_DOUBLE,
    TYPED_ATTRIBUTES,
    TYPED_FINANCIALS,
    TYPED_LOANS,
    expand_template,
    empty_to_null_sql,
    union,
)
from lendmart.queries.labels_sql import LABELS
from lendmart.queries.model_sql import TRAINING_SET
from lendmart.sources.feeds import (
    ATTRIBUTES,
    FEEDS,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    Feed,
)

_RULES = (
    ("age", ATTRIBUTES, AGE, 18, 100),
    (
        "num_of_loan",
        FINANCIALS,
        expand_template(PARSE_STRIPPED_DOUBLE, "num_of_loan"),
        0,
        50,
    ),
    (
        "annual_income",
        FINANCIALS,
        expand_template(PARSE_STRIPPED_DOUBLE, "annual_income"),
        0,
        "NULL",
    ),
)

CHECKED_VALUES = union(f"""
    SELECT '{name}' AS rule_name, customer_id, snapshot_date, {name} AS raw_value, {parse_expr} AS parsed_value,
        CASE WHEN parsed_value IS NULL THEN 'missing' WHEN parsed_value < {min_value} THEN 'low'
            WHEN parsed_value > {max_value} THEN 'high' END AS reason, delivered_at
    FROM {feed.name}
    """ for name, feed, parse_expr, min_value, max_value in _RULES)

RATE_AND_SEVERITY = """
    count(reason) AS bad_rows, count(delivered_at) AS total_rows, bad_rows / greatest(total_rows, 1) AS bad_rate,
    CASE WHEN bad_rate > 0.20 THEN 'CRITICAL' WHEN bad_rate > 0.05 THEN 'WARNING' WHEN bad_rate > 0 THEN 'INFO'
        ELSE 'OK' END AS severity
"""

ANOMALY_RATES = f"""
    SELECT rule_name, {RATE_AND_SEVERITY}
    FROM (SELECT unnest(['age', 'num_of_loan', 'annual_income']) AS rule_name)
    LEFT JOIN ({CHECKED_VALUES}) USING (rule_name) GROUP BY rule_name
"""

MONTHLY_ANOMALY_RATES = f"""
    SELECT rule_name, date_trunc('month', {expand_template(PARSE_ISO_DATE, "snapshot_date")})::DATE AS snapshot_month, {RATE_AND_SEVERITY}
    FROM ({CHECKED_VALUES}) GROUP BY rule_name, snapshot_month
"""

RULE_VIOLATIONS = (
    f"SELECT * EXCLUDE (delivered_at) FROM ({CHECKED_VALUES}) WHERE reason IS NOT NULL"
)


def _parse_snapshot_date_sql(feed: Feed) -> str:
    return f"""SELECT * REPLACE ({expand_template(PARSE_ISO_DATE + " AS @", "snapshot_date")}) FROM ({empty_to_null_sql(feed)})"""


ROW_RECONCILIATION = union(
    f"""
    SELECT '{feed.name}' AS source_table, raw_rows, raw_rows - keyed_rows AS bad_key_rows,
        keyed_rows - key_count AS repeat_rows, (SELECT count(*) FROM ({silver_sql})) AS silver_rows,
        key_count - (SELECT count(*) FROM ({silver_sql})) AS unmatched_rows
    FROM (
        SELECT count(*) AS raw_rows, count(*) FILTER ({HAS_KEY}) AS keyed_rows,
            count(DISTINCT ({expand_template("@", feed.key)})) FILTER ({HAS_KEY}) AS key_count
        FROM ({_parse_snapshot_date_sql(feed)})
    )
    """
    for feed, silver_sql in zip(
        FEEDS, (SILVER_LOANS, SILVER_PROFILE, SILVER_PROFILE, SILVER_CLICKS)
    )
)

KEY_CONFLICTS = union(f"""
    SELECT '{feed.name}' AS source_table, {expand_template("@", feed.key)}, count(*) AS row_count,
        count(DISTINCT ({expand_template("@", feed.columns)})) AS version_count,
        concat_ws(',', {expand_template("IF(count(DISTINCT [@]) > 1, '@', NULL)", feed.columns)}) AS differing_columns
    FROM ({_parse_snapshot_date_sql(feed)}) WHERE {HAS_KEY} GROUP BY {expand_template("@", feed.key)} HAVING version_count > 1
    """ for feed in FEEDS)

STRIPPING_OUTCOMES = union(
    f"""
    SELECT '{feed.name}' AS source_table, '{column}' AS column_name,
        count(*) FILTER (raw IS NULL) AS missing,
        count(*) FILTER (raw IS NOT NULL AND stripped IS NULL) AS unreadable,
        count(*) FILTER (stripped IS NOT NULL AND plain IS NULL) AS rescued,
        count(*) FILTER (stripped != plain) AS distorted,
        count(*) FILTER (stripped = plain) AS intact
    FROM (SELECT {expand_template(f"nullif(@, '') AS raw, {PARSE_STRIPPED_DOUBLE} AS stripped, {PARSE_DOUBLE} AS plain", column)} FROM {feed.name})
    """
    for feed, columns in (
        (LEDGER, LEDGER_NUMERIC_COLUMNS),
        (ATTRIBUTES, ["age"]),
        (FINANCIALS, FINANCIAL_MEASURES),
    )
    for column in columns
)

LABEL_JOINABILITY = f"""
    SELECT loan_id, customer_id, count(*) AS label_rows, sum(label)::BIGINT AS default_rows, CASE
        WHEN loan_id IS NULL OR customer_id IS NULL THEN 'no_id'
        WHEN min(opened_on) IS NULL OR min(opened_on) >= min(snapshot_date) THEN 'no_earlier_features'
        WHEN count(DISTINCT label) > 1 THEN 'conflicting'
        WHEN count(*) > 1 THEN 'repeated' ELSE 'ok' END AS status
    FROM ({LABELS})
    LEFT JOIN (SELECT loan_id, customer_id, min(snapshot_date) AS opened_on FROM ({SILVER_LOANS}) GROUP BY ALL)
        USING (loan_id, customer_id)
    GROUP BY loan_id, customer_id
"""

LEDGER_GAPS = f"""
    SELECT loan_id, customer_id, snapshot_date AS last_seen, lead(snapshot_date) OVER loan AS next_seen,
        (date_diff('month', last_seen, next_seen) - 1)::INTEGER AS months_missing,
        coalesce(installment_num < 6 AND lead(installment_num) OVER loan > 6, false) AS covers_label_month
    FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL
    WINDOW loan AS (PARTITION BY loan_id, customer_id ORDER BY snapshot_date) QUALIFY months_missing > 0
"""

FEATURE_FRESHNESS = f"""
    SELECT snapshot_date, count(*) AS loan_rows, count(profile_age) AS with_profile, count(click_age) AS with_clicks,
        count(*) FILTER (click_age > 90) AS stale_clicks,
        avg(profile_age) AS mean_profile_age, avg(click_age) AS mean_click_age
    FROM (
        SELECT loans.snapshot_date, loans.snapshot_date - profile.snapshot_date AS profile_age,
            loans.snapshot_date - clicks.snapshot_date AS click_age
        FROM ({SILVER_LOANS}) loans
        ASOF LEFT JOIN ({SILVER_PROFILE}) profile
            ON loans.customer_id = profile.customer_id AND loans.snapshot_date >= profile.snapshot_date
        ASOF LEFT JOIN ({SILVER_CLICKS}) clicks
            ON loans.customer_id = clicks.customer_id AND loans.snapshot_date >= clicks.snapshot_date
    ) GROUP BY snapshot_date
"""

SKIPPED_CLICKS = f"""
    SELECT snapshot_date, count(latest) AS with_clicks, count(latest) FILTER (used IS NULL) AS unseen,
        count(*) FILTER (used < latest) AS behind, avg(latest - used) FILTER (used < latest) AS mean_days_behind
    FROM (
        SELECT loans.snapshot_date, clicks.snapshot_date AS latest, taken.snapshot_date AS used
        FROM ({SILVER_LOANS}) loans
        ASOF LEFT JOIN ({SILVER_CLICKS}) clicks
            ON loans.customer_id = clicks.customer_id AND loans.snapshot_date >= clicks.snapshot_date
        ASOF LEFT JOIN (SELECT * FROM ({SILVER_CLICKS}) JOIN ({TIMELINE}) USING (customer_id, snapshot_date)) taken
            ON loans.customer_id = taken.customer_id AND loans.snapshot_date >= taken.snapshot_date
    ) GROUP BY snapshot_date
"""

_INSTALLMENTS_MISSED = "coalesce(ceil(@overdue / nullif(@due, 0)), 0)::INTEGER"
_DPD = "IF(overdue_amt > 0, snapshot_date - IF(@ > 0, (snapshot_date - to_months(@))::DATE, NULL), 0)::INTEGER"

ARREARS_MISMATCHES = f"""
    SELECT loan_id, customer_id, snapshot_date, mob, due_amt, overdue_amt,
        {expand_template(_INSTALLMENTS_MISSED, "cents_")} AS installments_missed, {expand_template(_DPD, "installments_missed")} AS dpd,
        {expand_template(_INSTALLMENTS_MISSED, "float_")} AS float_installments_missed, {expand_template(_DPD, "float_installments_missed")} AS float_dpd
    FROM (
        SELECT *, {expand_template("(@_amt * 100)::BIGINT AS cents_@", ["due", "overdue"])} FROM (
            SELECT loan_id, customer_id, snapshot_date,
                coalesce(trunc({expand_template(PARSE_DOUBLE, "installment_num")}), 0)::INTEGER AS mob,
                ({expand_template(PARSE_DOUBLE, "due_amt")})::FLOAT::DOUBLE AS float_due,
                ({expand_template(PARSE_DOUBLE, "overdue_amt")})::FLOAT::DOUBLE AS float_overdue,
                {expand_template(f"({PARSE_DOUBLE})::VARCHAR::DECIMAL(18, 2) AS @", ["due_amt", "overdue_amt"])}
            FROM ({_parse_snapshot_date_sql(LEDGER)}) WHERE snapshot_date IS NOT NULL
        )
    ) WHERE installments_missed != float_installments_missed
"""

_LATEST_DEBT = "first(outstanding_debt ORDER BY records.snapshot_date DESC, delivered_at DESC, outstanding_debt)"

POINT_IN_TIME_DEBT_COMPARISON = f"""
    SELECT loan_id, loans.customer_id, loans.snapshot_date, {_LATEST_DEBT} AS debt_hindsight,
        {_LATEST_DEBT} FILTER (delivered_at::DATE <= loans.snapshot_date) AS debt_known,
        debt_hindsight IS DISTINCT FROM debt_known AS leaked
    FROM ({SILVER_LOANS}) loans
    LEFT JOIN (SELECT * FROM ({TYPED_FINANCIALS}) WHERE outstanding_debt IS NOT NULL) records
        ON records.customer_id = loans.customer_id AND records.snapshot_date <= loans.snapshot_date
    GROUP BY loan_id, loans.customer_id, loans.snapshot_date
"""

_NAMED_CONDITIONS = (
    (ATTRIBUTES, TYPED_ATTRIBUTES, "age", "age IS NULL OR age NOT BETWEEN 18 AND 100"),
    (
        ATTRIBUTES,
        TYPED_ATTRIBUTES,
        "ssn_malformed",
        "ssn IS NULL OR ssn NOT SIMILAR TO '[0-9]{3}-[0-9]{2}-[0-9]{4}'",
    ),
    (
        FINANCIALS,
        TYPED_FINANCIALS,
        "annual_income",
        "annual_income IS NULL OR annual_income < 0",
    ),
    (
        FINANCIALS,
        TYPED_FINANCIALS,
        "salary_above_income",
        "monthly_inhand_salary > annual_income",
    ),
    (LEDGER, TYPED_LOANS, "overdue_above_balance", "overdue_amt > balance"),
)

NAMED_RULE_RATES = union(f"""
    SELECT '{feed.name}' AS source_table, '{name}' AS rule_name, {RATE_AND_SEVERITY}
    FROM (SELECT IF({condition}, 'broken', NULL) AS reason, delivered_at FROM ({source_sql}))
    """ for feed, source_sql, name, condition in _NAMED_CONDITIONS)

_LOANS_IN_CENTS = f"""
    SELECT * REPLACE ({expand_template("TRY_CAST(@::VARCHAR AS DECIMAL(18, 2)) AS @", LEDGER_NUMERIC_COLUMNS)}) FROM ({SILVER_LOANS})
"""

BALANCE_MISMATCHES = f"""
    SELECT * FROM (
        SELECT now.loan_id, now.customer_id, now.snapshot_date, earlier.snapshot_date AS previous_date,
            now.balance, earlier.balance - now.paid_amt AS expected_balance,
            now.balance - expected_balance AS balance_gap,
            now.overdue_amt, earlier.overdue_amt + now.due_amt - now.paid_amt AS expected_overdue,
            now.overdue_amt - expected_overdue AS overdue_gap
        FROM ({_LOANS_IN_CENTS}) now ASOF JOIN ({_LOANS_IN_CENTS}) earlier
            ON now.loan_id = earlier.loan_id AND now.customer_id = earlier.customer_id
                AND now.snapshot_date > earlier.snapshot_date
    ) WHERE date_diff('month', previous_date, snapshot_date) = 1 AND (balance_gap != 0 OR overdue_gap != 0)
"""

SHARED_IDENTITIES = f"""
    SELECT regexp_replace(ssn, '[^0-9]', '', 'g') AS identity_number,
        length(identity_number) = 9 AND identity_number != '000000000' AS plausible,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM ({TRAINING_SET})))
            AS labelled_customers,
        min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
    FROM customer_attributes WHERE customer_id != '' AND identity_number != ''
    GROUP BY identity_number HAVING customers > 1
"""
