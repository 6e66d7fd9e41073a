"""Date and TIMESTAMP_NTZ expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Day and second offsets start at this Monday, so they are never negative and division rounds them down.
_EPOCH_DATE = date(1, 1, 1)

_YEAR_FIRST_PATTERN = "(?!0000)[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}"
_YEAR_LAST_PATTERN = "[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?!0000)[0-9]{4}"
_TIME_24H_PATTERN = "(?:[01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2}"
_TIME_12H_PATTERN = "(?:0?[1-9]|1[0-2])(?::[0-5][0-9]){1,2} [AP]M"
_TIMESTAMP_PATTERN = rf"\A(?:{_YEAR_FIRST_PATTERN}|{_YEAR_LAST_PATTERN})(?:[ T](?:{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN}))?\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def start_of_day(date_col: str) -> Column:
    return F.col(date_col).cast("timestamp_ntz")


def end_of_day(date_col: str) -> Column:
    """Return 23:59:59.997 on the given date, the inclusive end of a daily business rate's validity."""
    return start_of_day(date_col) + F.expr("INTERVAL '23:59:59.997' HOUR TO SECOND")


def timestamp_to_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def to_day_number(date_col: Column | str) -> Column:
    return F.datediff(date_col, F.expr(f"DATE'{_EPOCH_DATE.isoformat()}'"))


def day_bucket(date_col: Column | str, bucket_days: int) -> Column:
    """Return the bucket index of a date or timestamp, using buckets of `bucket_days` consecutive days."""
    return F.floor(to_day_number(date_col) / bucket_days)


def to_second_number(timestamp_col: Column) -> Column:
    return (timestamp_col - timestamp_literal(_EPOCH_DATE)).cast("bigint")


def from_second_number(seconds: Column) -> Column:
    return timestamp_literal(_EPOCH_DATE) + seconds.cast("interval second")


def month_ends(start_date: Column, end_date: Column) -> Column:
    """Return an array of month ends from `start_date` to `end_date` inclusive, or null if there are none."""
    first_days = F.sequence(
        F.trunc(start_date, "month"), end_date, F.expr("INTERVAL 1 MONTH")
    )
    last_days = F.filter(
        F.transform(first_days, lambda day: F.last_day(day)),
        lambda day: day <= end_date,
    )
    return F.when(F.last_day(start_date) <= end_date, last_days)


def weekdays_between(start_col: str, end_col: str) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day_number: Column) -> Column:
        return F.floor(day_number / 7) * 5 + F.least(day_number % 7, F.lit(5))

    count = count_weekdays_before(to_day_number(end_col)) - count_weekdays_before(
        to_day_number(start_col) + 1
    )
    return F.greatest(count, F.lit(0)).cast("int")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, or return null if it is invalid."""
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_flexible_timestamp(text: Column) -> Column:
    """Parse a date with an optional 24- or 12-hour time as a timestamp, or return null if it is invalid.

    Date formats are tried in this order: year-month-day, month-day-year, day-month-year.
    """

    def build_timestamp(parts: Column) -> Column:
        first, second, third, hour, minute, sec = (
            F.get(parts, i).try_cast("int") for i in range(6)
        )
        is_year_first = F.length(F.get(parts, 0)) == 4
        hour = (
            F.when(text.endswith("AM"), hour % 12)
            .when(text.endswith("PM"), hour % 12 + 12)
            .otherwise(hour)
        )
        return F.try_make_timestamp_ntz(
            F.when(is_year_first, first).otherwise(third),
            F.when(is_year_first | (first > 12), second).otherwise(first),
            F.when(is_year_first, third).when(first > 12, first).otherwise(second),
            *(F.zeroifnull(part) for part in (hour, minute, sec)),
        )

    # Transform a single-element array so that the split is evaluated once rather than once per part.
    parsed = F.transform(F.array(F.split(text, "[-/.: T]")), build_timestamp)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), parsed[0])
