"""DuckDB SQL equivalents of the portfolio queries."""

from lendmart.queries.features_sql import SILVER_LOANS
from lendmart.queries.inputs_sql import expand_template
from lendmart.queries.labels_sql import ARREARS

_CENTS = expand_template(
    "coalesce(TRY_CAST(@::VARCHAR AS DECIMAL(18, 2)), 0) AS @",
    ["due_amt", "overdue_amt", "balance"],
)

DELINQUENCY = f"""
    SELECT *,
        IF(due_amt = 0, 0, ceil((overdue_amt * 100)::BIGINT / (due_amt * 100)::BIGINT))::INTEGER
            AS installments_missed,
        {ARREARS}
    FROM (
        SELECT loan_id, customer_id, snapshot_date, loan_start_date,
            TRY_CAST(trunc(installment_num) AS INTEGER) AS mob, {_CENTS}
        FROM ({SILVER_LOANS}) WHERE loan_id IS NOT NULL
    )
"""

EVER_DEFAULT_LABELS = f"""
    WITH history AS ({DELINQUENCY}),
    labelled AS (
        SELECT loan_id, customer_id, snapshot_date AS label_date, IF(dpd >= 30, 1, 0) AS label_at_mob
        FROM history WHERE mob = 6
        QUALIFY row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY snapshot_date) = 1
    )
    SELECT loan_id, customer_id, label_date, label_at_mob, IF(max(dpd) >= 30, 1, 0) AS label_ever, max(dpd) AS max_dpd
    FROM labelled JOIN history USING (loan_id, customer_id) WHERE snapshot_date <= label_date GROUP BY ALL
"""

VINTAGE_CURVES = f"""
    WITH history AS (
        SELECT *, date_trunc('month', loan_start_date)::DATE AS vintage FROM ({DELINQUENCY})
        WHERE loan_start_date IS NOT NULL AND mob IS NOT NULL
    )
    SELECT vintage, now.mob,
        count(DISTINCT (loan_id, customer_id)) AS loans,
        count(DISTINCT (loan_id, customer_id)) FILTER (now.dpd >= 30) AS in_default,
        count(DISTINCT (loan_id, customer_id)) FILTER (earlier.dpd >= 30) AS ever_default,
        in_default / loans AS default_rate, ever_default / loans AS ever_default_rate
    FROM history now JOIN history earlier USING (loan_id, customer_id, vintage)
    WHERE earlier.mob <= now.mob GROUP BY vintage, now.mob
"""

_STATES = f"""
    SELECT loan_id, customer_id, snapshot_date, least(greatest(installments_missed, 0), 3) AS state
    FROM ({DELINQUENCY}) WHERE dpd IS NOT NULL
"""

ROLL_RATES = f"""
    SELECT from_state, to_state, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS roll_rate
    FROM (
        SELECT state AS from_state, lead(state) OVER loan AS to_state FROM ({_STATES})
        WINDOW loan AS (PARTITION BY loan_id, customer_id ORDER BY snapshot_date)
        QUALIFY date_diff('month', snapshot_date, lead(snapshot_date) OVER loan) = 1
    ) GROUP BY from_state, to_state
"""

PROJECTED_STATES = f"""
    WITH RECURSIVE states AS (SELECT range::INTEGER AS state FROM range(4)),
    observed AS ({ROLL_RATES}),
    rates AS (
        SELECT source.state AS from_state, target.state AS to_state, coalesce(
            roll_rate, IF(source.state = target.state AND source.state NOT IN (SELECT from_state FROM observed), 1, 0)
        ) AS rate
        FROM states source JOIN states target ON true
        LEFT JOIN observed ON observed.from_state = source.state AND observed.to_state = target.state
    ),
    book AS (
        SELECT loan_id, arg_max(state, snapshot_date) AS state FROM ({_STATES})
        WHERE snapshot_date >= (SELECT date_trunc('month', max(snapshot_date)) FROM ({_STATES}))
        GROUP BY loan_id, customer_id
    ),
    projection AS (
        SELECT 0 AS months_ahead, state AS arrears_state, count(loan_id)::DOUBLE AS expected_loans
        FROM states LEFT JOIN book USING (state) GROUP BY state
        UNION ALL
        SELECT months_ahead + 1, to_state, sum(expected_loans * rate)
        FROM projection JOIN rates ON from_state = arrears_state WHERE months_ahead < 12 GROUP BY ALL
    )
    SELECT * FROM projection
"""

PORTFOLIO_AT_RISK = f"""
    SELECT snapshot_month, count(*) AS loans, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (dpd >= 30) AS loans_at_risk, count(*) FILTER (dpd IS NULL) AS unknown_dpd,
        sum(balance)::DECIMAL(28, 2) AS total_balance,
        sum(IF(dpd >= 30, balance, 0))::DECIMAL(28, 2) AS balance_at_risk,
        balance_at_risk::DOUBLE / nullif(total_balance, 0)::DOUBLE AS risk_share
    FROM (
        SELECT *, date_trunc('month', snapshot_date)::DATE AS snapshot_month FROM ({DELINQUENCY})
        QUALIFY row_number() OVER (PARTITION BY loan_id, customer_id, snapshot_month ORDER BY snapshot_date DESC) = 1
    ) GROUP BY snapshot_month
"""

PRIOR_DEFAULTS = f"""
    WITH history AS ({DELINQUENCY}),
    openings AS (SELECT loan_id, customer_id, min(snapshot_date) AS opened_on FROM history GROUP BY ALL),
    records AS (
        SELECT days.customer_id, opened_on, count(DISTINCT loan_id) AS prior_loans,
            count(DISTINCT loan_id) FILTER (dpd >= 30) AS prior_defaults, max(dpd) AS worst_prior_dpd
        FROM (SELECT DISTINCT customer_id, opened_on FROM openings) days
        LEFT JOIN history ON history.customer_id = days.customer_id AND snapshot_date < opened_on GROUP BY ALL
    )
    SELECT * FROM openings JOIN records USING (customer_id, opened_on)
"""

DELINQUENCY_EPISODES = f"""
    WITH used AS (
        SELECT * FROM ({DELINQUENCY})
        SEMI JOIN (SELECT * FROM ({SILVER_LOANS}) WHERE overdue_amt IS NOT NULL)
            USING (loan_id, customer_id, snapshot_date)
    ), cures AS (
        SELECT *, min(IF(overdue_amt > 0, NULL, snapshot_date))
            OVER (PARTITION BY loan_id, customer_id ORDER BY snapshot_date DESC) AS cure_date
        FROM used
    )
    SELECT loan_id, customer_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
        (row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY min(snapshot_date)))::INTEGER AS episode_no,
        (date_diff('month', start_date, end_date) + 1)::INTEGER AS length_months,
        max(overdue_amt) AS peak_overdue, max(dpd) AS max_dpd, cure_date IS NOT NULL AS cured, cure_date
    FROM cures WHERE overdue_amt > 0 GROUP BY loan_id, customer_id, cure_date
"""
