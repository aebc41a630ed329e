"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

TRAIN = "Train"
OUT_OF_TIME = "OOT"


def as_date(day: date | str) -> date:
    """Parse and validate a date argument. Strings must be valid dates in strict ``yyyy-MM-dd`` format."""
    text = str(day)
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != text:
        raise ValueError(f"{text!r} is not a date written as yyyy-MM-dd")
    return parsed


def epoch_seconds(day: Column) -> Column:
    """Return the Unix timestamp, in seconds, of midnight UTC on ``day``."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def month_number(day: Column) -> Column:
    """Return the number of calendar months since January of year 1, so consecutive months differ by one."""
    return (F.year(day) - 1) * 12 + F.month(day) - 1


def temporal_split(day: Column, cutoff: date) -> Column:
    """Return ``OOT`` (out of time) for dates on or after the cutoff, and ``Train`` otherwise."""
    return F.when(day >= F.lit(cutoff), OUT_OF_TIME).otherwise(TRAIN)
