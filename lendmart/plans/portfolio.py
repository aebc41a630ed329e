"""Loan delinquency histories and the portfolio reports derived from them.

All reports start from :func:`compute_loan_delinquency`, which returns one row per loan and date, so per-loan
window partitions are bounded by the number of dates. To avoid skew, data is aggregated to one row per customer
and date before any per-customer window, since a single customer may hold a large share of all loans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.credit import default_label
from lendmart.functions.dates import month_number
from lendmart.operators.asof import asof_join
from lendmart.operators.dedup import keep_latest
from lendmart.operators.rows import drop_null_keys
from lendmart.plans.labels import with_arrears
from lendmart.policy import STANDARD_LABEL, LabelDefinition
from lendmart.runtime import materialize
from lendmart.sources.feeds import LOAN_KEY, LOAN_SNAPSHOT_KEY

# A loan's arrears state is its number of missed installments, capped at the highest state.
ARREARS_STATES = range(4)

_AMOUNTS = ("due_amt", "overdue_amt", "balance")


def compute_loan_delinquency(loans: DataFrame) -> DataFrame:
    """Compute arrears per loan and silver ledger date using exact decimals. Rows with null loan keys are dropped."""
    decimal_amounts = {
        name: F.expr(f"coalesce(try_cast({name} AS DECIMAL(18, 2)), 0)")
        for name in _AMOUNTS
    }
    return with_arrears(
        drop_null_keys(loans, LOAN_KEY).withColumns(decimal_amounts)
    ).select(
        *LOAN_SNAPSHOT_KEY,
        "loan_start_date",
        "mob",
        *_AMOUNTS,
        "installments_missed",
        "first_missed_date",
        "dpd",
    )


def build_ever_default_labels(
    delinquency: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return each loan's label at the definition's month on book, and whether it had ever defaulted by then."""
    label_date = F.min(F.when(F.col("mob") == definition.mob, F.col("snapshot_date")))
    return (
        delinquency.withColumn(
            "label_date", label_date.over(Window.partitionBy(*LOAN_KEY))
        )
        .filter("snapshot_date <= label_date")
        .groupBy(*LOAN_KEY, "label_date")
        .agg(
            default_label(F.max_by("dpd", "snapshot_date"), definition.dpd).alias(
                "label_at_mob"
            ),
            default_label(F.max("dpd"), definition.dpd).alias("label_ever"),
            F.max("dpd").alias("max_dpd"),
        )
    )


def compute_vintage_curves(
    delinquency: DataFrame, dpd_threshold: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Compute current and ever-default counts and rates per origination month (``vintage``) and month on book."""
    loan_months = (
        drop_null_keys(delinquency, ["loan_start_date", "mob"])
        .repartition(*LOAN_KEY)
        .groupBy(*LOAN_KEY, F.trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(default_label(F.max("dpd"), dpd_threshold).alias("now"))
    )
    ever_defaulted = F.max("now").over(
        Window.partitionBy(*LOAN_KEY, "vintage").orderBy("mob")
    )
    return (
        loan_months.withColumn("ever", ever_defaulted)
        .groupBy("vintage", "mob")
        .agg(
            F.count("*").alias("loans"),
            F.sum("now").alias("in_default"),
            F.sum("ever").alias("ever_default"),
        )
        .selectExpr(
            "*",
            "in_default / loans AS default_rate",
            "ever_default / loans AS ever_default_rate",
        )
    )


def portfolio_at_risk(
    delinquency: DataFrame, dpd_threshold: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Compute monthly portfolio totals and the share at risk, using each loan's latest snapshot in the month."""
    month = F.trunc("snapshot_date", "month").alias("snapshot_month")
    snapshots = delinquency.select(*LOAN_SNAPSHOT_KEY, month, "balance", "dpd")
    is_at_risk = F.col("dpd") >= dpd_threshold
    return (
        keep_latest(snapshots, (*LOAN_KEY, "snapshot_month"), "snapshot_date")
        .groupBy("snapshot_month")
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(is_at_risk).alias("loans_at_risk"),
            F.count_if(F.isnull("dpd")).alias("unknown_dpd"),
            F.sum("balance").alias("total_balance"),
            F.sum(F.when(is_at_risk, F.col("balance")).otherwise(0)).alias(
                "balance_at_risk"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(double(balance_at_risk), double(total_balance)) AS risk_share",
        )
    )


def build_prior_default_history(
    delinquency: DataFrame, dpd_threshold: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Return the customer's prior loan count, default count and worst DPD as of the day before each loan opened."""
    loan_window = Window.partitionBy(*LOAN_KEY)
    snapshot_date = F.col("snapshot_date")
    events = delinquency.select(
        F.when(
            snapshot_date == F.min(snapshot_date).over(loan_window), F.col("loan_id")
        ).alias("loan_id"),
        "customer_id",
        snapshot_date.alias("opened_on"),
        "dpd",
        (
            snapshot_date
            == F.min(F.when(F.col("dpd") >= dpd_threshold, snapshot_date)).over(
                loan_window
            )
        ).alias("defaults"),
    )
    # One row per loan opening, plus one per customer and date for other events. Materialize to avoid a ledger rescan.
    events = materialize(
        events.groupBy(*LOAN_KEY, "opened_on").agg(
            F.count_if("defaults").alias("defaults"), F.max("dpd").alias("dpd")
        )
    )
    daily_stats = events.groupBy("customer_id", "opened_on").agg(
        F.count("loan_id").alias("opens"),
        F.sum("defaults").alias("defaults"),
        F.max("dpd").alias("dpd"),
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("opened_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_history = daily_stats.select(
        "customer_id",
        "opened_on",
        "opens",
        F.coalesce(F.sum("opens").over(prior_window), F.lit(0)).alias("prior_loans"),
        F.coalesce(F.sum("defaults").over(prior_window), F.lit(0)).alias(
            "prior_defaults"
        ),
        F.max("dpd").over(prior_window).alias("worst_prior_dpd"),
    )
    openings = events.filter("loan_id IS NOT NULL").select(*LOAN_KEY, "opened_on")
    return asof_join(
        openings,
        [customer_history.filter("opens > 0").drop("opens")],
        "customer_id",
        "opened_on",
    )


def find_delinquency_episodes(loans: DataFrame) -> DataFrame:
    """Return each continuous delinquency episode in the silver ledger, with its duration, severity and cure date.

    Rows with a null overdue amount and missing months neither split nor cure an episode.
    """
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("snapshot_date")
    is_overdue = F.col("overdue_amt") > 0
    snapshots = compute_loan_delinquency(
        loans.filter("overdue_amt IS NOT NULL")
    ).withColumns(
        {
            "begins": is_overdue & ~F.lag(is_overdue, default=False).over(loan_window),
            "next_date": F.lead("snapshot_date").over(loan_window),
        }
    )
    start_date = F.min("snapshot_date")
    end_date = F.max("snapshot_date")
    cure_date = F.max_by("next_date", "snapshot_date")
    return (
        snapshots.withColumn(
            "episode_no", F.count_if("begins").over(loan_window).cast("int")
        )
        .filter(is_overdue)
        .groupBy(*LOAN_KEY, "episode_no")
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            (month_number(end_date) - month_number(start_date) + 1).alias(
                "length_months"
            ),
            F.max("overdue_amt").alias("peak_overdue"),
            F.max("dpd").alias("max_dpd"),
            cure_date.isNotNull().alias("cured"),
            cure_date.alias("cure_date"),
        )
    )


def _count_state_transitions(delinquency: DataFrame) -> DataFrame:
    """Count arrears state transitions per month, using only rows with a non-null ``dpd``.

    ``to_state`` is set only if the loan's next row is in the following month. ``is_last`` marks its final row.
    """
    state = F.least(
        F.greatest("installments_missed", F.lit(0)), F.lit(ARREARS_STATES[-1])
    )
    month = month_number(F.col("snapshot_date"))
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("snapshot_date")
    loan_states = delinquency.filter("dpd IS NOT NULL").select(
        *LOAN_SNAPSHOT_KEY, month.alias("month"), state.alias("from_state")
    )
    next_month = F.lead("month").over(loan_window)
    return (
        loan_states.select(
            "month",
            "from_state",
            F.when(
                next_month == F.col("month") + 1, F.lead("from_state").over(loan_window)
            ).alias("to_state"),
            next_month.isNull().alias("is_last"),
        )
        .groupBy("month", "from_state", "to_state", "is_last")
        .agg(F.count("*").alias("loans"))
    )


def compute_roll_rates(delinquency: DataFrame) -> DataFrame:
    """Compute month-over-month transition counts and roll rates between arrears states."""
    transitions = _count_state_transitions(delinquency).filter("to_state IS NOT NULL")
    transition_counts = transitions.groupBy("from_state", "to_state").agg(
        F.sum("loans").alias("moves")
    )
    return transition_counts.withColumn(
        "roll_rate",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_state")),
    )


def project_states(delinquency: DataFrame, months: int = 12) -> DataFrame:
    """Project monthly loan counts per state from the latest portfolio, using observed roll rates as a Markov chain.

    A state with no observed outgoing transitions is treated as absorbing.
    """

    def count_loans_where(condition: str) -> Column:
        return F.expr(f"double(coalesce(sum(loans) FILTER (WHERE {condition}), 0))")

    def compute_transition_rates(state: int) -> Column:
        total_transitions = count_loans_where(
            f"from_state = {state} AND to_state IS NOT NULL"
        )
        rates = [
            count_loans_where(f"from_state = {state} AND to_state = {to_state}")
            / total_transitions
            for to_state in ARREARS_STATES
        ]
        absorbing_rates = F.lit(
            [float(to_state == state) for to_state in ARREARS_STATES]
        )
        return F.when(total_transitions > 0, F.array(*rates)).otherwise(absorbing_rates)

    def project_next_month(state_counts: Column) -> Column:
        inflows = (
            [
                state_counts[state] * F.col("rates")[state][to_state]
                for state in ARREARS_STATES
            ]
            for to_state in ARREARS_STATES
        )
        return F.array(*map(sum, inflows))

    # For each state, find the latest month in which a loan's history ended in that state, and that month's loan count.
    latest_by_state = (
        F.expr(
            f"max(struct(month, loans)) FILTER (WHERE is_last AND from_state = {state})"
        )
        for state in ARREARS_STATES
    )
    initial_counts = (
        F.when(latest["month"] == F.max("month"), latest["loans"]).otherwise(0.0)
        for latest in latest_by_state
    )
    markov_chain = _count_state_transitions(delinquency).agg(
        F.array(*initial_counts).alias("book"),
        F.array(*map(compute_transition_rates, ARREARS_STATES)).alias("rates"),
    )
    projections = F.aggregate(
        F.array_repeat(F.lit(1), months),
        F.array("book"),
        lambda acc, _: F.concat(
            acc, F.array(project_next_month(F.element_at(acc, -1)))
        ),
    )
    return markov_chain.select(
        F.posexplode(projections).alias("months_ahead", "book")
    ).select(
        "months_ahead", F.posexplode("book").alias("arrears_state", "expected_loans")
    )
