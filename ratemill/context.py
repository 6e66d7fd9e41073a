"""Job context: the date range to process and the run metadata."""

from __future__ import annotations

import calendar
import getpass
import uuid
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The earliest date for which rates are requested and stored.
FIRST_RATE_DATE = date(1999, 4, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Period:
        return cls(*(bound and date.fromisoformat(bound) for bound in (start, end)))

    @classmethod
    def years_up_to(cls, end: date, years: int) -> Period:
        start_year = end.year - years
        return cls(
            date(
                start_year,
                end.month,
                min(end.day, calendar.monthrange(start_year, end.month)[1]),
            ),
            end,
        )

    @classmethod
    def since_days_before(cls, reference_date: date, lookback_days: int) -> Period:
        return cls(date.fromordinal(max(reference_date.toordinal() - lookback_days, 1)))

    def has_day(self, col_name: str) -> Column:
        """Check whether a date column falls within the period."""
        return self._between(col_name, ">= date'{}'", "<= date'{}'")

    def has_moment(self, col_name: str) -> Column:
        """Check whether a timestamp column falls within the period, regardless of time of day."""
        return self._between(
            col_name, ">= timestamp_ntz'{}'", "<= timestamp_ntz'{} 23:59:59.999999'"
        )

    def has_year(self, col_name: str) -> Column:
        """Check whether the period overlaps the year in an integer column."""
        return self._between(col_name, ">= {.year}", "<= {.year}")

    def _between(self, col_name: str, start_fmt: str, end_fmt: str) -> Column:
        bounds = [(start_fmt, self.start), (end_fmt, self.end)]
        return F.expr(
            " and ".join(
                f"{col_name} {fmt.format(bound)}" for fmt, bound in bounds if bound
            )
            or "true"
        )


ALL_DATES = Period()


@dataclass(frozen=True)
class Run:
    """A single job execution. Restarting a job with the same `run_id` resumes it."""

    today: date = field(default_factory=date.today)
    now: datetime = field(default_factory=lambda: datetime.now().replace(microsecond=0))
    user: str = field(default_factory=getpass.getuser)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def part(self, label: object) -> Run:
        """Return a sub-run with `label` appended to the run id, e.g. for a backfill date or a micro-batch."""
        return replace(self, run_id=f"{self.run_id}-{label}")
