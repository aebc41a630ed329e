"""DuckDB reference SQL for the feature queries."""

from lendmart.queries.inputs_sql import (
    TYPED_ATTRIBUTES,
    TYPED_CLICKS,
    TYPED_FINANCIALS,
    TYPED_LOANS,
    expand_template,
    deduplicate_sql,
    empty_to_null_sql,
    union,
)
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
    LEDGER_NUMERIC_COLUMNS,
)

PROFILE_COLUMNS = (*ATTRIBUTES.columns[1:-1], *FINANCIALS.columns[1:-1])
CLICK_COLUMNS = tuple(
    f"{measure}_{statistic}_90d"
    for measure in CLICK_MEASURES
    for statistic in ("sum", "avg")
)
DOUBLE_COLUMNS = (
    *LEDGER_NUMERIC_COLUMNS,
    "age",
    *FINANCIAL_MEASURES,
    "debt_to_income",
    *CLICK_COLUMNS,
)

DEBT_TO_INCOME = "outstanding_debt / nullif(annual_income + 1, 0) AS debt_to_income"
CLICK_AGGREGATES = expand_template(
    "sum(@) AS @_sum_90d, avg(@) AS @_avg_90d", CLICK_MEASURES
)
_CUMULATIVE_WINDOW = "WINDOW so_far AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)"


def pack_clicks_sql(query: str) -> str:
    return f"""
        SELECT * EXCLUDE ({expand_template("@", CLICK_COLUMNS)}),
            [{expand_template("@_sum_90d", CLICK_MEASURES)}] AS fe_sum_90d, [{expand_template("@_avg_90d", CLICK_MEASURES)}] AS fe_avg_90d
        FROM ({query})
    """


def filter_delivered_before(query: str, cutoff_date: str, feeds=FEEDS) -> str:
    """Wrap ``query`` so that it only reads feed rows delivered before ``cutoff_date``."""
    ctes = expand_template(
        f"@ AS (SELECT * FROM main.@ WHERE delivered_at < DATE '{cutoff_date}')",
        [feed.name for feed in feeds],
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


BRONZE_TOTALS = union(f"""
    SELECT '{feed.name}' AS source_table, '{name}' AS column_name, count(*) AS row_count, count({name}) AS filled,
        coalesce(sum(length({name})), 0)::BIGINT AS total_chars, least(count(*), 1) AS stamp_count
    FROM ({empty_to_null_sql(feed)})
    """ for feed in FEEDS for name in feed.columns)

SILVER_LOANS = (
    f"SELECT * EXCLUDE (delivered_at) FROM ({deduplicate_sql(TYPED_LOANS, LEDGER)})"
)
SILVER_CLICKS = f"SELECT * EXCLUDE (delivered_at) FROM ({deduplicate_sql(TYPED_CLICKS, CLICKSTREAM)})"
LAST_DELIVERED_LOANS = deduplicate_sql(TYPED_LOANS, LEDGER, "delivered_at DESC,")


def _profile_sql(fit_predicate: str) -> str:
    def quantile_sql(query: str, column: str, percentile: int) -> str:
        return f"""(
            SELECT list_sort(list({column}))[(count(*) * {percentile} + 99) // 100]
            FROM ({query}) WHERE {column} IS NOT NULL AND {fit_predicate})"""

    attributes = f"""
        SELECT * REPLACE (IF(age BETWEEN 18 AND 100, age, {quantile_sql(TYPED_ATTRIBUTES, "age", 50)}) AS age)
        FROM ({TYPED_ATTRIBUTES})
    """
    loan_count_median = quantile_sql(TYPED_FINANCIALS, "num_of_loan", 50)
    income_cap = quantile_sql(TYPED_FINANCIALS, "annual_income", 99)
    financials = f"""
        SELECT * REPLACE (
            IF(num_of_loan BETWEEN 0 AND 50, num_of_loan, {loan_count_median}) AS num_of_loan,
            IF(annual_income >= 0, least(annual_income, {income_cap}), 0) AS annual_income)
        FROM ({TYPED_FINANCIALS})
    """
    return f"""
        SELECT customer_id, snapshot_date, {expand_template("@", PROFILE_COLUMNS)}
        FROM ({deduplicate_sql(attributes, ATTRIBUTES)})
        JOIN ({deduplicate_sql(financials, FINANCIALS)}) USING (customer_id, snapshot_date)
    """


SILVER_PROFILE = _profile_sql("true")
PROFILE_IMPUTED_FROM_TRAINING_PERIOD = _profile_sql("snapshot_date < DATE '2025-05-01'")

LOAN_DAYS = f"SELECT DISTINCT customer_id, snapshot_date FROM ({SILVER_LOANS})"
TIMELINE = (
    f"({LOAN_DAYS}) UNION (SELECT customer_id, snapshot_date FROM ({SILVER_PROFILE}))"
)

PROFILE_ON_TIMELINE = f"""
    SELECT days.*, profile.customer_id IS NOT NULL AS observed, {expand_template("@", PROFILE_COLUMNS)}
    FROM ({TIMELINE}) days LEFT JOIN ({SILVER_PROFILE}) profile USING (customer_id, snapshot_date)
"""

FILLED_PROFILE = f"""
    SELECT customer_id, snapshot_date, observed, {expand_template("last_value(@ IGNORE NULLS) OVER so_far AS @", PROFILE_COLUMNS)}
    FROM ({PROFILE_ON_TIMELINE}) {_CUMULATIVE_WINDOW}
"""

LOANS_WITH_PROFILE = f"""
    SELECT *, {DEBT_TO_INCOME}
    FROM ({SILVER_LOANS}) JOIN (
        SELECT * EXCLUDE (observed), max(IF(observed, snapshot_date, NULL)) OVER so_far AS profile_date
        FROM ({FILLED_PROFILE}) {_CUMULATIVE_WINDOW}
    ) USING (customer_id, snapshot_date)
"""

PROFILE_AS_OF_LOAN_DATE = f"""
    SELECT * EXCLUDE (loan_start_date, {expand_template("@", LEDGER_NUMERIC_COLUMNS)}) FROM ({LOANS_WITH_PROFILE})
"""


def _click_window_sql(dates_query: str) -> str:
    return f"""
        SELECT days.customer_id, days.snapshot_date, count(clicks.snapshot_date) AS click_days, {CLICK_AGGREGATES}
        FROM (SELECT customer_id, snapshot_date FROM ({dates_query})) days
        LEFT JOIN ({SILVER_CLICKS}) clicks ON clicks.customer_id = days.customer_id
            AND clicks.snapshot_date BETWEEN days.snapshot_date - 90 AND days.snapshot_date
        GROUP BY ALL
    """


ROLLING_CLICKS = (
    f"SELECT * EXCLUDE (click_days) FROM ({_click_window_sql(SILVER_CLICKS)})"
)

CLICK_WINDOW_AT_LOAN_DATE = f"""
    SELECT loan_id, windows.*
    FROM ({SILVER_LOANS}) JOIN ({_click_window_sql(LOAN_DAYS)}) windows USING (customer_id, snapshot_date)
"""


def _forward_fill_clicks_sql(dates_query: str, join_type: str) -> str:
    return f"""
        SELECT customer_id, snapshot_date, max(click_date) OVER so_far AS click_date,
            {expand_template("coalesce(last_value(@ IGNORE NULLS) OVER so_far, 0) AS @", CLICK_COLUMNS)}
        FROM (
            SELECT * FROM ({dates_query})
            {join_type} JOIN (SELECT *, snapshot_date AS click_date FROM ({ROLLING_CLICKS}))
            USING (customer_id, snapshot_date)
        ) {_CUMULATIVE_WINDOW}
    """


CLICKS_AS_OF_LOAN_DATE = f"""
    SELECT loan_id, clicks.*
    FROM ({SILVER_LOANS}) JOIN ({_forward_fill_clicks_sql(LOAN_DAYS, "FULL")}) clicks USING (customer_id, snapshot_date)
"""

FEATURE_STORE = f"""
    SELECT * EXCLUDE (profile_date, click_date),
        IF(snapshot_date >= DATE '2025-05-01', 'OOT', 'Train') AS dataset_split
    FROM ({LOANS_WITH_PROFILE}) JOIN ({_forward_fill_clicks_sql(TIMELINE, "LEFT")}) USING (customer_id, snapshot_date)
"""

PACKED_FEATURE_STORE = pack_clicks_sql(FEATURE_STORE)

_OTHER_COLUMNS = (
    "loan_start_date",
    *(name for name in PROFILE_COLUMNS if name not in DOUBLE_COLUMNS),
)
_SAME = "was.@ IS NOT DISTINCT FROM now.@"
_CLOSE = f"({_SAME} OR abs(was.@ - now.@) <= 1e-9 * greatest(abs(was.@), abs(now.@)))"

FEATURE_STORE_CHANGES = pack_clicks_sql(f"""
    SELECT now.*, CASE
        WHEN was.customer_id IS NULL THEN 'inserted'
        WHEN {expand_template(_SAME, _OTHER_COLUMNS, " AND ")} AND {expand_template(_CLOSE, DOUBLE_COLUMNS, " AND ")} THEN 'unchanged'
        ELSE 'updated' END AS change_type
    FROM ({FEATURE_STORE}) now LEFT JOIN ({filter_delivered_before(FEATURE_STORE, "2025-10-01")}) was
        ON {expand_template(_SAME, LEDGER.key, " AND ")}
""")

_LATEST = "arg_max(@, snapshot_date) FILTER (@ IS NOT NULL) AS @"

LATEST_CUSTOMER_FEATURES = pack_clicks_sql(f"""
    SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", CLICK_COLUMNS)}), {DEBT_TO_INCOME}
    FROM (
        SELECT customer_id, max(snapshot_date) AS profile_date, {expand_template(_LATEST, PROFILE_COLUMNS)}
        FROM ({SILVER_PROFILE}) GROUP BY customer_id
    ) FULL JOIN (
        SELECT customer_id, max(snapshot_date) AS click_date, {expand_template(_LATEST, CLICK_COLUMNS)}
        FROM ({ROLLING_CLICKS}) GROUP BY customer_id
    ) USING (customer_id)
""")
