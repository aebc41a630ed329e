"""Derive days past due and default labels from ledger rows. Labelling requires no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.credit import (
    days_past_due,
    default_label,
    first_missed_date,
    installments_missed,
    month_on_book,
)
from lendmart.operators.columns import (
    empty_to_null,
    enforce_schema,
    fill_nulls,
    prefix_conflicting_columns,
)
from lendmart.operators.dedup import keep_lowest
from lendmart.operators.rows import drop_null_keys
from lendmart.policy import LabelDefinition
from lendmart.sources.feeds import LEDGER, LEDGER_AMOUNT_COLUMNS, LOAN_KEY


def ledger_types(money: str = "float") -> dict[str, str]:
    """Return the data type of each ledger column, in schema order."""
    return {
        **dict.fromkeys(LOAN_KEY, "string"),
        "loan_start_date": "date",
        **dict.fromkeys(("tenure", "installment_num"), "int"),
        **dict.fromkeys(LEDGER_AMOUNT_COLUMNS, money),
        "snapshot_date": "date",
    }


ARREARS_TYPES = {
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}
SNAPSHOT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (ledger_types() | ARREARS_TYPES).items()
)
LABEL_SCHEMA = "loan_id string, customer_id string, label int, label_def string, snapshot_date date"


def with_arrears(ledger: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd`` to typed ledger rows."""
    snapshot_date = F.col("snapshot_date")
    overdue = F.col("overdue_amt")
    return (
        ledger.withColumn("mob", month_on_book(F.col("installment_num")))
        .withColumn(
            "installments_missed", installments_missed(overdue, F.col("due_amt"))
        )
        .withColumn(
            "first_missed_date",
            first_missed_date(snapshot_date, F.col("installments_missed")),
        )
        .withColumn(
            "dpd", days_past_due(snapshot_date, F.col("installments_missed"), overdue)
        )
    )


def ledger_snapshots(ledger: DataFrame, money: str = "float") -> DataFrame:
    """Cast raw ledger rows, drop those without a valid snapshot date and add arrears. Supports streaming inputs.

    Non-numeric characters are not stripped and duplicates are kept. Missing or unparseable numbers become 0.
    With a decimal type for ``money``, missed installments are counted exactly. Unknown columns pass through,
    prefixed with ``loan_ledger_`` if they conflict with a column added here.
    """
    typed = empty_to_null(
        enforce_schema(
            prefix_conflicting_columns(ledger, ARREARS_TYPES, LEDGER.name),
            ledger_types(money),
        )
    )
    return with_arrears(fill_nulls(drop_null_keys(typed, ["snapshot_date"])))


def filter_by_month_on_book(snapshots: DataFrame, mob: int) -> DataFrame:
    return snapshots.filter(F.col("mob") == mob)


def build_default_labels(
    snapshots: DataFrame, definition: LabelDefinition
) -> DataFrame:
    """Build one default label per snapshot row at the definition's month on book.

    The label reflects the loan's status in that month, so previously cured arrears are ignored.
    """
    return filter_by_month_on_book(snapshots, definition.mob).select(
        *LOAN_KEY,
        default_label(F.col("dpd"), definition.dpd).alias("label"),
        F.lit(definition.tag).alias("label_def"),
        "snapshot_date",
    )


def deduplicate_loan_labels(labels: DataFrame) -> DataFrame:
    """Keep the highest label on each loan's earliest ``label_date``. Rows with null loan keys are dropped."""
    negated_labels = drop_null_keys(labels, LOAN_KEY).selectExpr(
        *LOAN_KEY, "snapshot_date AS label_date", "-label AS label"
    )
    return keep_lowest(negated_labels, LOAN_KEY).withColumn("label", -F.col("label"))


def count_labels(labels: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``label_rows`` and ``default_rows`` per group."""
    return labels.groupBy(*group_columns).agg(
        F.count("*").alias("label_rows"), F.sum("label").alias("default_rows")
    )
