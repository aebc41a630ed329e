"""DuckDB SQL equivalents of the training data queries. Fitted models are tested against NumPy instead."""

from lendmart.queries.features_sql import DOUBLE_COLUMNS, FEATURE_STORE, pack_clicks_sql
from lendmart.queries.inputs_sql import unpivot_sql, expand_template
from lendmart.queries.labels_sql import LABELS

FEATURES = tuple(
    name
    for name in DOUBLE_COLUMNS
    if name not in ("paid_amt", "overdue_amt", "balance")
)

_VERDICT = "CASE WHEN auc > 0.99 THEN 'leakage' WHEN auc < 0.5 THEN 'worse_than_random' WHEN auc >= 0 THEN 'normal' END"

OPENING_ROWS = f"""
    SELECT * FROM ({FEATURE_STORE}) WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY snapshot_date) = 1
"""

_LABELLED_OPENING_ROWS = f"""
    SELECT * FROM ({OPENING_ROWS}) JOIN (
        SELECT loan_id, customer_id, snapshot_date AS label_date, label FROM ({LABELS})
        QUALIFY row_number() OVER (PARTITION BY loan_id, customer_id ORDER BY snapshot_date, label DESC) = 1
    ) USING (loan_id, customer_id) WHERE snapshot_date < label_date
"""

TRAINING_SET = f"""
    SELECT loan_id, customer_id, snapshot_date AS feature_date, label_date, label, {expand_template("@", FEATURES)}
    FROM ({_LABELLED_OPENING_ROWS})
"""

PACKED_TRAINING_SET = pack_clicks_sql(TRAINING_SET)

FEATURE_VECTORS = f"""
    SELECT loan_id, customer_id, label, [{expand_template("@", FEATURES)}] AS features
    FROM ({TRAINING_SET}) WHERE {expand_template("@ IS NOT NULL", FEATURES, " AND ")}
"""

DEFAULT_RATES_BY_SEGMENT = f"""
    SELECT column_name, value AS category, count(*) AS loans, sum(label)::BIGINT AS defaults, avg(label) AS default_rate
    FROM ({unpivot_sql(_LABELLED_OPENING_ROWS, ["occupation", "marital_status", "credit_grade"], "label")}) GROUP BY ALL
"""


def _rank_sum_auc_sql(source_sql: str, columns: tuple[str, ...]) -> str:
    return f"""
        SELECT column_name, count(value) AS examples, count(value) FILTER (label = 1) AS defaults,
            (sum(mid_rank) FILTER (label = 1 AND value IS NOT NULL) - defaults * (defaults + 1) / 2)
                / nullif(defaults * (examples - defaults), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST)
                + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
            FROM ({unpivot_sql(source_sql, columns, "label")})
        ) GROUP BY column_name
    """


FEATURE_AUCS = _rank_sum_auc_sql(TRAINING_SET, FEATURES)

SCORECARD_FEATURE_VERDICTS = f"""
    SELECT *, {_VERDICT} AS verdict FROM ({FEATURE_AUCS})
    WHERE column_name IN ('age', 'num_of_loan', 'interest_rate', 'delay_from_due_date', 'outstanding_debt')
        AND examples > 0
"""

ROC_CURVE = f"""
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
        false_positives / nullif(max(false_positives) OVER (), 0) AS fpr, {_VERDICT} AS verdict
    FROM (
        SELECT DISTINCT outstanding_debt AS threshold,
            (sum(label) OVER riskier)::BIGINT AS true_positives,
            (sum(1 - label) OVER riskier)::BIGINT AS false_positives,
            (SELECT auc FROM ({_rank_sum_auc_sql(TRAINING_SET, ("outstanding_debt",))})) AS auc
        FROM ({TRAINING_SET}) WHERE outstanding_debt IS NOT NULL WINDOW riskier AS (ORDER BY outstanding_debt DESC)
    )
"""

LABEL_DATE_ROWS = f"""
    SELECT * FROM ({FEATURE_STORE})
    JOIN (SELECT loan_id, customer_id, label_date AS snapshot_date, label FROM ({TRAINING_SET}))
        USING (loan_id, customer_id, snapshot_date)
"""

LEAKAGE_SUSPECTS = f"""
    SELECT column_name, examples, auc, coalesce(auc > 0.99 OR auc < 0.01, false) AS suspect
    FROM ({_rank_sum_auc_sql(LABEL_DATE_ROWS, DOUBLE_COLUMNS)})
"""

FEATURE_CORRELATIONS = f"""
    SELECT names[i] AS feature_a, names[j] AS feature_b, count(a + b) AS examples,
        IF(min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a), corr(a, b), NULL) AS correlation
    FROM (
        SELECT i, j, vector[i] AS a, vector[j] AS b
        FROM range(1, {len(FEATURES) + 1}) one(i) JOIN range(1, {len(FEATURES) + 1}) other(j) ON i < j
        LEFT JOIN (SELECT [{expand_template("@", FEATURES)}] AS vector FROM ({TRAINING_SET})) ON true
    ), (SELECT [{expand_template("'@'", FEATURES)}] AS names)
    GROUP BY ALL
"""
