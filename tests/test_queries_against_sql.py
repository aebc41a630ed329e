"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendmart.queries import (
    features,
    features_sql,
    labels,
    labels_sql,
    landing,
    landing_sql,
    model,
    model_sql,
    portfolio,
    portfolio_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    features.feature_bronze: features_sql.BRONZE_TOTALS,
    features.silver_clickstream: features_sql.SILVER_CLICKS,
    features.silver_profile: features_sql.SILVER_PROFILE,
    features.silver_loans: features_sql.SILVER_LOANS,
    features.train_only_repair: features_sql.PROFILE_IMPUTED_FROM_TRAINING_PERIOD,
    features.gold_feature_store: features_sql.PACKED_FEATURE_STORE,
    features.feature_full_refresh: features_sql.PACKED_FEATURE_STORE,
    features.gold_incremental_refresh: features_sql.FEATURE_STORE_CHANGES,
    features.silver_loans_upsert: features_sql.LAST_DELIVERED_LOANS,
    features.forward_fill: features_sql.FILLED_PROFILE,
    features.asof_join: features_sql.PROFILE_AS_OF_LOAN_DATE,
    features.rolling_click_features: features_sql.ROLLING_CLICKS,
    features.asof_join_rolling: features_sql.CLICKS_AS_OF_LOAN_DATE,
    features.click_window_at_loan_date: features_sql.CLICK_WINDOW_AT_LOAN_DATE,
    features.latest_customer_features: features_sql.LATEST_CUSTOMER_FEATURES,
    labels.label_bronze: labels_sql.LEDGER_EXTRACT,
    labels.label_silver: labels_sql.LEDGER_SNAPSHOTS,
    labels.label_store: labels_sql.LABELS,
    labels.label_snapshot_run: labels_sql.SINGLE_DATE_LABELS,
    labels.label_late_catchup: labels_sql.LABEL_CHANGES_BY_DATE,
    labels.label_definition_grid: labels_sql.DEFAULT_RATES_BY_DEFINITION,
    landing.csv_scan_raw: landing_sql.NAMED_FIELDS,
    landing.csv_scan_infer: landing_sql.COLUMN_TYPES,
    landing.csv_file_validation: landing_sql.FILE_CHECKS,
    landing.label_open_schema: landing_sql.BRANCH_SNAPSHOTS,
    portfolio.loan_delinquency: portfolio_sql.DELINQUENCY,
    portfolio.ever_default_labels: portfolio_sql.EVER_DEFAULT_LABELS,
    portfolio.vintage_default_curves: portfolio_sql.VINTAGE_CURVES,
    portfolio.delinquency_roll_rates: portfolio_sql.ROLL_RATES,
    portfolio.roll_rate_projection: portfolio_sql.PROJECTED_STATES,
    portfolio.portfolio_at_risk: portfolio_sql.PORTFOLIO_AT_RISK,
    portfolio.prior_default_history: portfolio_sql.PRIOR_DEFAULTS,
    portfolio.delinquency_episodes: portfolio_sql.DELINQUENCY_EPISODES,
    quality.anomaly_check: quality_sql.ANOMALY_RATES,
    quality.custom_anomaly_rules: quality_sql.NAMED_RULE_RATES,
    quality.anomaly_trend: quality_sql.MONTHLY_ANOMALY_RATES,
    quality.range_anomaly_rows: quality_sql.RULE_VIOLATIONS,
    quality.row_reconciliation: quality_sql.ROW_RECONCILIATION,
    quality.duplicate_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.numeric_cleaning_audit: quality_sql.STRIPPING_OUTCOMES,
    quality.label_join_audit: quality_sql.LABEL_JOINABILITY,
    quality.ledger_gap_audit: quality_sql.LEDGER_GAPS,
    quality.ledger_balance_audit: quality_sql.BALANCE_MISMATCHES,
    quality.shared_identity_audit: quality_sql.SHARED_IDENTITIES,
    quality.feature_freshness: quality_sql.FEATURE_FRESHNESS,
    quality.click_uptake_audit: quality_sql.SKIPPED_CLICKS,
    quality.float_money_audit: quality_sql.ARREARS_MISMATCHES,
    quality.late_data_leakage: quality_sql.POINT_IN_TIME_DEBT_COMPARISON,
    profiling.row_count: profiling_sql.ROW_COUNTS,
    profiling.null_counts: profiling_sql.MISSING_VALUES,
    profiling.string_cardinality: profiling_sql.DISTINCT_VALUES,
    profiling.summary_stats: profiling_sql.NUMERIC_SUMMARIES,
    profiling.profile_report: profiling_sql.COLUMN_PROFILES,
    profiling.boxplot_stats: profiling_sql.BOX_PLOTS,
    profiling.value_counts: profiling_sql.CATEGORY_COUNTS,
    profiling.limit_rows: profiling_sql.PREVIEW,
    profiling.feature_store_profile: profiling_sql.FEATURE_SUMMARIES,
    profiling.feature_drift: profiling_sql.POPULATION_STABILITY,
    model.training_set: model_sql.PACKED_TRAINING_SET,
    model.assemble_features: model_sql.FEATURE_VECTORS,
    model.default_rate_by_segment: model_sql.DEFAULT_RATES_BY_SEGMENT,
    model.roc_auc: model_sql.ROC_CURVE,
    model.auc_verdict: model_sql.SCORECARD_FEATURE_VERDICTS,
    model.feature_leakage_screen: model_sql.LEAKAGE_SUSPECTS,
    model.feature_correlation: model_sql.FEATURE_CORRELATIONS,
    streams.stream_bronze_ingest: labels_sql.RAW_LEDGER,
    streams.stream_label_store: labels_sql.LABELS,
    streams.stream_default_alerts: streams_sql.DEFAULT_ALERTS,
    streams.stream_loan_features: streams_sql.ENRICHED_LEDGER_ROWS,
    streams.stream_silver_clickstream: features_sql.SILVER_CLICKS,
    streams.stream_click_features: streams_sql.CURRENT_CLICK_WINDOWS,
    streams.stream_profile_join: streams_sql.LATEST_PROFILES,
    streams.stream_anomaly_monitor: streams_sql.DAILY_ANOMALY_RATES,
    steps.parquet_scan: steps_sql.STORED_LEDGER,
    steps.parquet_overwrite_sink: steps_sql.FINANCIAL_DATA,
    steps.snapshot_csv_sink: steps_sql.RAW_LEDGER_WITH_VALID_DATES,
    steps.snapshot_parquet_sink: labels_sql.LEDGER_SNAPSHOTS,
    steps.snapshot_scan: steps_sql.SINGLE_DATE_SNAPSHOT,
    steps.snapshot_filter: steps_sql.SINGLE_DATE_LEDGER,
    steps.select_columns: steps_sql.REQUIRED_FINANCIALS,
    steps.drop_columns: steps_sql.ATTRIBUTE_DATA,
    steps.select_by_type: steps_sql.NUMERIC_FINANCIALS,
    steps.enforce_schema: steps_sql.PARSED_LEDGER_DATA,
    steps.fill_numeric_nulls: steps_sql.ZERO_FILLED_LEDGER_DATA,
    steps.cast_column_family: steps_sql.CLICKS_AS_DOUBLES,
    steps.clean_numeric: steps_sql.CLEAN_FINANCIAL_MEASURES,
    steps.clean_integer: steps_sql.CLEAN_AGES,
    steps.clean_identifier: steps_sql.CLEAN_IDENTIFIERS,
    steps.parse_date: steps_sql.PARSED_DATES,
    steps.epoch_seconds: steps_sql.EPOCH_SECONDS,
    steps.range_anomaly_filter: steps_sql.INVALID_LOAN_COUNTS,
    steps.drop_null_keys: steps_sql.LOANS_WITH_VALID_KEYS,
    steps.dedup_by_key: features_sql.SILVER_LOANS,
    steps.profile_inner_join: features_sql.SILVER_PROFILE,
    steps.distinct_spine: features_sql.LOAN_DAYS,
    steps.timeline_union: features_sql.TIMELINE,
    steps.timeline_left_join: features_sql.PROFILE_ON_TIMELINE,
    steps.spine_inner_join: features_sql.LOANS_WITH_PROFILE,
    steps.debt_to_income: steps_sql.DEBT_RATIOS,
    steps.rolling_sum: steps_sql.ROLLING_SUMS,
    steps.rolling_avg: steps_sql.ROLLING_MEANS,
    steps.fill_named_nulls: steps_sql.ZERO_FILLED_CLICKS,
    steps.temporal_split: steps_sql.DATASET_SPLITS,
    steps.month_on_book: steps_sql.MONTHS_ON_BOOK,
    steps.installments_missed: steps_sql.MISSED_INSTALLMENTS,
    steps.first_missed_date: steps_sql.FIRST_MISSED_DATES,
    steps.days_past_due: steps_sql.DAYS_PAST_DUE,
    steps.default_label: steps_sql.DEFAULT_FLAGS,
    steps.mob_filter: steps_sql.MOB_6_SNAPSHOTS,
    steps.label_definition: steps_sql.MOB_12_LABELS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_data_dir):
    """Run the selected comparisons four at a time, since queries on small feeds mostly wait on Spark stages."""
    data_dirs = {"typical": data_dir, "odd": odd_data_dir}

    def compare(query, feeds):
        assert_matches_sql(
            query(spark, data_dirs[feeds]), EXPECTED_SQL[query], data_dirs[feeds]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["feeds"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["typical", "odd"])
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, feeds):
    comparisons[query, feeds].result()
