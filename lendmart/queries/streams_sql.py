"""Expected final output of the streaming jobs, computed in DuckDB SQL over the full feeds."""

from lendmart.queries.features_sql import (
    CLICK_AGGREGATES,
    CLICKS_AS_OF_LOAN_DATE,
    PROFILE_AS_OF_LOAN_DATE,
    PROFILE_COLUMNS,
    SILVER_CLICKS,
    pack_clicks_sql,
)
from lendmart.queries.inputs_sql import (
    TYPED_ATTRIBUTES,
    TYPED_FINANCIALS,
    TYPED_LOANS,
    expand_template,
    deduplicate_sql,
)
from lendmart.queries.labels_sql import LEDGER_SNAPSHOTS
from lendmart.queries.quality_sql import CHECKED_VALUES, RATE_AND_SEVERITY
from lendmart.sources.feeds import ATTRIBUTES, FINANCIALS

DEFAULT_ALERTS = f"""
    SELECT loan_id, customer_id, min(snapshot_date) AS first_default_date, max(snapshot_date) AS last_default_date,
        max(dpd) AS worst_dpd
    FROM ({LEDGER_SNAPSHOTS}) WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND dpd >= 30 GROUP BY ALL
"""

ENRICHED_LEDGER_ROWS = pack_clicks_sql(f"""
    SELECT * FROM (SELECT loan_id, customer_id, snapshot_date FROM ({TYPED_LOANS}))
    JOIN (SELECT DISTINCT * EXCLUDE (loan_id, profile_date) FROM ({PROFILE_AS_OF_LOAN_DATE}))
        USING (customer_id, snapshot_date)
    JOIN (SELECT DISTINCT * EXCLUDE (loan_id, click_date) FROM ({CLICKS_AS_OF_LOAN_DATE}))
        USING (customer_id, snapshot_date)
""")

CURRENT_CLICK_WINDOWS = f"""
    SELECT customer_id, max(snapshot_date) AS click_date, count(*) AS click_days, {CLICK_AGGREGATES}
    FROM (
        SELECT * FROM ({SILVER_CLICKS}) QUALIFY snapshot_date >= max(snapshot_date) OVER (PARTITION BY customer_id) - 90
    ) GROUP BY customer_id
"""

LATEST_PROFILES = f"""
    SELECT customer_id, snapshot_date, {expand_template("@", PROFILE_COLUMNS)}
    FROM ({deduplicate_sql(TYPED_ATTRIBUTES, ATTRIBUTES, "delivered_at DESC,")})
    JOIN ({deduplicate_sql(TYPED_FINANCIALS, FINANCIALS, "delivered_at DESC,")}) USING (customer_id, snapshot_date)
"""

DAILY_ANOMALY_RATES = f"""
    SELECT rule_name, delivered_at::DATE AS delivery_day, {RATE_AND_SEVERITY}
    FROM ({CHECKED_VALUES}) GROUP BY rule_name, delivery_day
"""
