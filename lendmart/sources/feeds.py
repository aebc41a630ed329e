"""Schemas and keys for the four consumer lending feeds. All source columns arrive as strings."""

from dataclasses import dataclass

from lendmart.sources import files

# Composite keys. A loan is identified by both its loan ID and its customer ID.
CUSTOMER_SNAPSHOT_KEY = ("customer_id", "snapshot_date")
LOAN_KEY = ("loan_id", "customer_id")
LOAN_SNAPSHOT_KEY = (*LOAN_KEY, "snapshot_date")

# Metadata columns that record when a row arrived. They are not part of its business data.
DELIVERED_AT = "delivered_at"
INGESTED_AT = "ingestion_timestamp"
ARRIVAL_COLUMNS = (DELIVERED_AT, INGESTED_AT)

# Numeric columns of each feed, in schema order.
LEDGER_AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
LEDGER_NUMERIC_COLUMNS = ("tenure", "installment_num", *LEDGER_AMOUNT_COLUMNS)
FINANCIAL_MEASURES = (
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
CLICK_MEASURES = tuple(f"fe_{i}" for i in range(1, 21))


@dataclass(frozen=True)
class Feed:
    """A feed's expected columns, its key, and the columns required to build features."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    def path(self, data_dir: str) -> str:
        """Return the path of the feed's Parquet table under ``data_dir``."""
        return files.join(data_dir, f"{self.name}.parquet")


LEDGER = Feed(
    "loan_ledger",
    columns=(*LOAN_KEY, "loan_start_date", *LEDGER_NUMERIC_COLUMNS, "snapshot_date"),
    key=LOAN_SNAPSHOT_KEY,
    required=(*LOAN_SNAPSHOT_KEY, "loan_start_date"),
)
ATTRIBUTES = Feed(
    "customer_attributes",
    columns=(
        "customer_id",
        "full_name",
        "age",
        "ssn",
        "occupation",
        "marital_status",
        "snapshot_date",
    ),
    key=CUSTOMER_SNAPSHOT_KEY,
    required=(*CUSTOMER_SNAPSHOT_KEY, "age", "ssn"),
)
FINANCIALS = Feed(
    "customer_financials",
    columns=(
        "customer_id",
        *FINANCIAL_MEASURES,
        "loan_types",
        "credit_grade",
        "snapshot_date",
    ),
    key=CUSTOMER_SNAPSHOT_KEY,
    required=(*CUSTOMER_SNAPSHOT_KEY, "annual_income", "num_of_loan"),
)
CLICKSTREAM = Feed(
    "clickstream",
    columns=(*CUSTOMER_SNAPSHOT_KEY, *CLICK_MEASURES),
    key=CUSTOMER_SNAPSHOT_KEY,
    required=(*CUSTOMER_SNAPSHOT_KEY, *CLICK_MEASURES),
)
FEEDS = (LEDGER, ATTRIBUTES, FINANCIALS, CLICKSTREAM)
