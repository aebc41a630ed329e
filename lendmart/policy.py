"""Default business rules for plans and jobs."""

from dataclasses import dataclass
from datetime import date

from lendmart.operators.quality import RangeRule

# Valid value ranges. Bounds are inclusive.
AGE_RULE = RangeRule("age", 18, 100)
LOAN_COUNT_RULE = RangeRule("num_of_loan", 0, 50)
INCOME_RULE = RangeRule("annual_income", 0)

# Incomes are capped (winsorized) at this quantile.
INCOME_CAP_QUANTILE = 0.99

# Lookback window for click features.
CLICK_WINDOW_DAYS = 90

# First date of the out-of-time period, which is held out of training.
OUT_OF_TIME_START = date(2025, 5, 1)


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is at least ``dpd`` days past due in its ``mob``-th month on book."""

    dpd: int
    mob: int

    @property
    def tag(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


STANDARD_LABEL = LabelDefinition(dpd=30, mob=6)
