"""Predicates for selecting valid rates and tracked currencies."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_STATUS = "A"
HOLIDAY_STATUS = "H"


class RateRule(StrEnum):
    """Rules for which source observations qualify as rates.

    Latest rates use published values, averages use all non-null values, and the business layer uses
    positive values.
    """

    PRESENT = "present"
    PUBLISHED = "published"
    POSITIVE = "positive"
    EMPTY_AS_ZERO = "empty_as_zero"

    @property
    def holds(self) -> Column:
        return F.expr(
            {
                RateRule.PRESENT: "obs_value is not null",
                RateRule.PUBLISHED: f"obs_value is not null and obs_status = '{PUBLISHED_STATUS}'",
                RateRule.POSITIVE: "obs_value > 0",
                RateRule.EMPTY_AS_ZERO: "true",
            }[self]
        )


def is_tracked() -> Column:
    """Check whether a currency's rates are kept current (active and non-reference). False if either flag is null."""
    return F.expr("is_active <=> true and is_reference <=> false")
