"""Generate small feeds of edge-case rows. All names, identity numbers and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
)

EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "-",
    ".",
    "n/a",
    "NaN",
    "Infinity",
    "1e2",
    "2e999",
    "+7",
    " 6 ",
    "\t6",
    "6\n",
    "6.9",
)
EDGE_CASE_NUMBERS += (
    "6_",
    "6d",
    "0x10",
    "$1,200.50",
    "(3.5)",
    "1.2.3",
    "12-34",
    "-0",
    "-1",
    ".5",
    "5.",
    "３４",
)
EDGE_CASE_DATES = (
    None,
    "",
    "n/a",
    "2024-02-30",
    "2024-7-1",
    "2024-07-01 00:00:00",
    " 2024-07-01",
    "2024-07-01\n",
)
EDGE_CASE_DATES += ("0000-01-01", "1999-12-31", "2031-01-31")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
)
EDGE_CASE_TEXTS += (" padded ", "#hash", "null", "é", "é", "😀", "￮", "x" * 5000)
CUSTOMERS = ("umbrella",) * 6 + (
    "c1",
    "C1",
    "c1 ",
    "c,2",
    "ç3",
    "c4",
    "c5",
    "c6",
    "c7",
    "c8",
    "c9",
    "c10",
)

LANDED_FILES = {
    ("loan_ledger", "plain.csv"): [
        ",".join(LEDGER.columns),
        'L1,c1,2024-01-01,6,0,"$1,200.00",0,0,0,9,2024-01-01',
    ],
    ("loan_ledger", "header only.csv"): ["", "LOAN_ID,Customer_ID"],
    ("customer_attributes", "ragged.csv"): [
        "   ",
        'SSN,age,,"a,b",AGE,customer_id,snapshot_date',
        "000-00-0001,31,x,1,32,c1,2024-01-01",
        "000-00-0001,31,x,1,32,c1,2024-01-01",
        "",
        ',+7,"",3000000000',
        "\t",
        ",,,,,,,,,",
        ' 1 ,-2,"y, z",99999999999999999999,NaN, c2 ,2024-02-29,surplus,"more, still"',
    ],
    ("customer_financials", "zürich/100%=1.csv"): [
        "customer_id,snapshot_date,annual_income,num_of_loan",
        "customer_id,snapshot_date,annual_income,num_of_loan",
        "c1,2024-01-01,1e3,2",
    ],
    ("clickstream", "007"): [
        ",".join(CLICKSTREAM.columns),
        "c1,2024-01-01,1, 2.5 ,3000000000,2024-01-01",
    ],
    ("clickstream", "blank.csv"): ["", "  "],
    ("other feed", "_hidden.csv"): ["age", "23_", "24"],
    ("", ""): ["age", "1"],
}


def _add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month + months, 12)
    month_end = date(year, month + 1, 1) - timedelta(1)
    return month_end.replace(day=min(start.day, month_end.day))


def _generate_clean_rows(rng: random.Random) -> dict:
    def random_date() -> date:
        return _add_months(
            date(2023, 12, rng.choice([1, 1, 1, 15, 31])), rng.randrange(20)
        )

    ledger_rows = []
    for index in range(60):
        customer_id, start = rng.choice(CUSTOMERS), (
            date(2024, 1 + index % 2, 1) if index < 12 else random_date()
        )
        for mob in range(rng.choice([3, 8, 13])):
            overdue = f"{100.02 * rng.choice([0, 0, 0, 1, 1.5, 3, -1]):.2f}"
            measures = (
                "12",
                mob,
                "1200.24",
                "100.02" if mob else "0",
                "100.02",
                overdue,
                f"{1200 - 90 * mob}.005",
            )
            ledger_rows.append(
                (
                    f"L{index % 55}",
                    customer_id,
                    start,
                    *measures,
                    _add_months(start, mob),
                )
            )
    snapshot_keys = [(rng.choice(CUSTOMERS), random_date()) for _ in range(90)]
    return {
        LEDGER: ledger_rows,
        ATTRIBUTES: [
            (
                customer_id,
                "Ann Example",
                rng.randrange(10, 110),
                "000-00-0001",
                rng.choice("ab"),
                "single",
                snapshot_date,
            )
            for customer_id, snapshot_date in snapshot_keys[:85]
        ],
        FINANCIALS: [
            (
                customer_id,
                *(rng.randrange(-5, 70) for _ in FINANCIAL_MEASURES),
                "car, home",
                rng.choice("AB"),
                snapshot_date,
            )
            for customer_id, snapshot_date in snapshot_keys[5:]
        ],
        CLICKSTREAM: [
            (
                rng.choice(CUSTOMERS),
                random_date() - timedelta(rng.choice([0, 0, 1, 90, 91])),
            )
            + tuple(rng.randrange(-20, 20) / 4 for _ in CLICK_MEASURES)
            for _ in range(200)
        ],
    }


def _maybe_corrupt_value(
    rng: random.Random, column: str, value: object, corruption_rate: float
) -> str | None:
    if column.endswith("_id"):
        edge_cases = (None, "")
    elif column.endswith("_date") and column not in FINANCIAL_MEASURES:
        edge_cases = EDGE_CASE_DATES
    elif column in (
        "full_name",
        "ssn",
        "occupation",
        "marital_status",
        "loan_types",
        "credit_grade",
    ):
        edge_cases, corruption_rate = EDGE_CASE_TEXTS, 0.4
    else:
        edge_cases = EDGE_CASE_NUMBERS
    return rng.choice(edge_cases) if rng.random() < corruption_rate else str(value)


def write_feeds(output_dir: Path, empty: bool = False) -> str:
    """Write the five input tables as Parquet and return their directory. If ``empty``, write only the schemas."""
    rng = random.Random(7)
    clean_rows = _generate_clean_rows(rng)
    for feed in FEEDS:
        records = []
        for values in () if empty else clean_rows[feed]:
            row = dict(zip(feed.columns, values, strict=True))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                delay = timedelta(
                    rng.choice([0, 0, 0, 1, 45, 400]), hours=rng.choice([0, 23])
                )
                record = {
                    column: _maybe_corrupt_value(rng, column, value, 0.05)
                    for column, value in row.items()
                }
                record["delivered_at"] = (
                    datetime.fromisoformat(str(row["snapshot_date"])) + delay
                )
                records += [record] * rng.choice([1] * 9 + [3])
        rng.shuffle(records)
        schema = pa.schema(
            {
                **dict.fromkeys(feed.columns, pa.string()),
                "delivered_at": pa.timestamp("us"),
            }
        )
        pq.write_table(pa.Table.from_pylist(records, schema), feed.path(output_dir))

    line_records = [
        {
            "file_name": file_name,
            "feed": feed,
            "line_no": 1 + 150_000 * index,
            "line_text": line,
        }
        for (feed, file_name), lines in ({} if empty else LANDED_FILES).items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(line_records)
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "feed": pa.string(),
            "line_no": pa.int64(),
            "line_text": pa.string(),
        }
    )
    pq.write_table(
        pa.Table.from_pylist(line_records, schema), output_dir / "landing_lines.parquet"
    )
    return str(output_dir)
