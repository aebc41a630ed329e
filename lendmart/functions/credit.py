"""Arrears and affordability formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.dates import month_number

# The Gregorian calendar repeats every 400 years.
_CYCLE_MONTHS, _CYCLE_DAYS = 4800, 146_097


def month_on_book(installment_num: Column) -> Column:
    """Return the loan's age in months, which equals its current installment number."""
    return installment_num.try_cast("int")


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of installments in arrears, rounded up.

    The count is negative for prepayments, and 0 if nothing is due or either amount is null. Decimal
    amounts give an exact count; floating-point error can overcount by one.
    """
    installments = F.when(
        overdue_amount != 0, F.ceil(F.try_divide(overdue_amount, due_amount))
    )
    return F.coalesce(installments.try_cast("int"), F.lit(0))


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Return the due date of the oldest unpaid monthly installment, or null if there is none or it precedes year 1."""
    return F.when(
        missed_count.between(1, month_number(snapshot_date)),
        F.add_months(snapshot_date, -missed_count),
    )


def days_past_due(
    snapshot_date: Column, missed_count: Column, overdue_amount: Column
) -> Column:
    """Return the number of days since the oldest unpaid installment was due, or 0 if nothing is overdue.

    For an overdue loan, the result is null if no installment was missed or the day count overflows 32 bits.
    Full 400-year cycles are counted separately to handle arrears that start outside the supported date range.
    """
    days_within_cycle = F.datediff(
        snapshot_date, F.add_months(snapshot_date, -(missed_count % _CYCLE_MONTHS))
    )
    days = F.floor(missed_count / _CYCLE_MONTHS) * _CYCLE_DAYS + days_within_cycle
    return F.when(
        overdue_amount > 0, F.when(missed_count > 0, days.try_cast("int"))
    ).otherwise(0)


def default_label(dpd: Column, threshold: int) -> Column:
    """Return 1 if the loan is at least ``threshold`` days past due, else 0. A null ``dpd`` gives 0."""
    return F.when(dpd >= threshold, 1).otherwise(0)


def debt_to_income(debt: Column, income: Column) -> Column:
    """Return the ratio of debt to annual income, adding 1 to income because missing values are stored as 0."""
    return F.try_divide(debt, income + 1)
