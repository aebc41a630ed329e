"""Bronze-to-silver transformations: parse types, impute invalid values, and deduplicate by key.

The ``typed_*`` functions preserve every row and also support streaming DataFrames. Optional columns may be
absent and unknown columns pass through. Arrival metadata columns are dropped unless listed in ``keep``.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.parsing import (
    iso_date,
    plain_number,
    stripped_identifier,
    stripped_integer,
    stripped_number,
)
from lendmart.operators.columns import (
    empty_to_null,
    columns_except,
    parse_columns,
    prefix_conflicting_columns,
    require_columns,
    select_columns,
)
from lendmart.operators.dedup import keep_lowest
from lendmart.operators.quality import imputed, winsorize
from lendmart.operators.quantiles import exact_quantiles
from lendmart.operators.rows import drop_null_keys, union_all
from lendmart.operators.sieve import split_duplicate_candidates
from lendmart.policy import AGE_RULE, INCOME_CAP_QUANTILE, INCOME_RULE, LOAN_COUNT_RULE
from lendmart.sources.feeds import (
    ARRIVAL_COLUMNS,
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    CUSTOMER_SNAPSHOT_KEY,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    Feed,
)


def reorder_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Put the feed's columns first, in schema order, so deduplication does not depend on a file's column order."""
    known_columns = [name for name in feed.columns if name in df.columns]
    return select_columns(df, (*known_columns, *columns_except(df, known_columns)))


def _parse_feed(
    bronze: DataFrame,
    feed: Feed,
    parsers: Mapping[str, Callable[[str], Column]],
    keep: Sequence[str],
) -> DataFrame:
    require_columns(bronze, feed.required, feed.name)
    raw_df = reorder_feed_columns(bronze, feed).drop(
        *set(ARRIVAL_COLUMNS).difference(keep)
    )
    return empty_to_null(parse_columns(raw_df, {**parsers, "snapshot_date": iso_date}))


def typed_loans(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    parsers = dict.fromkeys(LEDGER_NUMERIC_COLUMNS, stripped_number) | {
        "loan_start_date": iso_date
    }
    return _parse_feed(bronze, LEDGER, parsers, keep)


def typed_attributes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    typed_df = _parse_feed(bronze, ATTRIBUTES, {"age": stripped_integer}, keep)
    return typed_df.withColumn("ssn", stripped_identifier("ssn"))


def typed_financials(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _parse_feed(
        bronze, FINANCIALS, dict.fromkeys(FINANCIAL_MEASURES, stripped_number), keep
    )


def typed_clicks(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _parse_feed(
        bronze, CLICKSTREAM, dict.fromkeys(CLICK_MEASURES, plain_number), keep
    )


def drop_invalid_keys(typed_df: DataFrame) -> DataFrame:
    """Drop rows that lack a customer ID or a valid snapshot date. A null loan ID is allowed."""
    return drop_null_keys(typed_df, CUSTOMER_SNAPSHOT_KEY)


def _deduplicate_by_key(
    bronze: DataFrame, feed: Feed, parse: Callable[[DataFrame], DataFrame], sieved: bool
) -> DataFrame:
    if not sieved:
        return keep_lowest(drop_invalid_keys(parse(bronze)), feed.key)
    require_columns(bronze, feed.required, feed.name)
    # Keys can be hashed before parsing: a valid date has one string representation, and an empty string means null.
    key_hash = F.xxhash64(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in feed.key)
    )
    candidates_df, unique_df = split_duplicate_candidates(bronze, key_hash)
    return union_all(
        [
            keep_lowest(drop_invalid_keys(parse(candidates_df)), feed.key),
            drop_invalid_keys(parse(unique_df)),
        ]
    )


def silver_loans(bronze: DataFrame, sieved: bool = False) -> DataFrame:
    """Parse the ledger and deduplicate it to one row per loan and date.

    With ``sieved``, keys are scanned eagerly so that rows with unique keys can skip the sort and shuffle.
    """
    return _deduplicate_by_key(bronze, LEDGER, typed_loans, sieved)


def silver_clicks(bronze: DataFrame, sieved: bool = False) -> DataFrame:
    """Parse the clickstream and deduplicate it by customer and date. For ``sieved``, see :func:`silver_loans`."""
    return _deduplicate_by_key(bronze, CLICKSTREAM, typed_clicks, sieved)


class ImputationStats(NamedTuple):
    """Statistics for imputing and capping profile values. A None median imputes null; a None cap disables capping."""

    age_median: float | None
    loan_count_median: float | None
    income_cap: float | None

    def attribute_columns(self) -> dict[str, Column]:
        return {AGE_RULE.column: imputed(AGE_RULE, self.age_median)}

    def financial_columns(self) -> dict[str, Column]:
        return {
            LOAN_COUNT_RULE.column: imputed(LOAN_COUNT_RULE, self.loan_count_median),
            INCOME_RULE.column: winsorize(INCOME_RULE, self.income_cap),
        }


IMPUTATION_STATS_SCHEMA = ", ".join(
    f"{name} double" for name in ImputationStats._fields
)

# The (column, quantile) pair used to compute each field of ImputationStats.
IMPUTATION_QUANTILES = (
    (AGE_RULE.column, 0.5),
    (LOAN_COUNT_RULE.column, 0.5),
    (INCOME_RULE.column, INCOME_CAP_QUANTILE),
)


def fit_imputation_stats(
    attributes: DataFrame, financials: DataFrame, before: date | None = None
) -> ImputationStats:
    """Compute exact imputation statistics over all typed rows, including duplicates and outliers.

    If ``before`` is set, only earlier rows are used, which prevents later data from leaking into training.
    """
    values_df = union_all(
        [
            attributes.select("snapshot_date", AGE_RULE.column),
            financials.select(
                "snapshot_date", LOAN_COUNT_RULE.column, INCOME_RULE.column
            ),
        ]
    )
    if before is not None:
        values_df = values_df.filter(F.col("snapshot_date") < F.lit(before))
    return ImputationStats(*exact_quantiles(values_df, IMPUTATION_QUANTILES))


def clean_attributes(attributes: DataFrame, repairs: ImputationStats) -> DataFrame:
    return keep_lowest(
        drop_invalid_keys(attributes).withColumns(repairs.attribute_columns()),
        CUSTOMER_SNAPSHOT_KEY,
    )


def clean_financials(financials: DataFrame, repairs: ImputationStats) -> DataFrame:
    return keep_lowest(
        drop_invalid_keys(financials).withColumns(repairs.financial_columns()),
        CUSTOMER_SNAPSHOT_KEY,
    )


def join_profile(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Inner join attributes and financials on customer and date, prefixing non-key columns present in both."""
    shared_columns = set(
        columns_except(attributes, CUSTOMER_SNAPSHOT_KEY)
    ).intersection(financials.columns)
    return prefix_conflicting_columns(attributes, shared_columns, "attributes").join(
        prefix_conflicting_columns(financials, shared_columns, "financials"),
        list(CUSTOMER_SNAPSHOT_KEY),
    )


def silver_profile(
    attributes: DataFrame, financials: DataFrame, repairs: ImputationStats | None = None
) -> DataFrame:
    """Build one cleaned profile per customer and date from the typed feeds.

    If ``repairs`` is omitted, imputation statistics are fitted on the inputs, which triggers an eager scan.
    """
    repairs = repairs or fit_imputation_stats(attributes, financials)
    return join_profile(
        clean_attributes(attributes, repairs), clean_financials(financials, repairs)
    )
