"""Example-based tests for reconciling rate history with source observations."""

from datetime import datetime

import pytest

from ratemill import Period
from ratemill.operators import audit
from ratemill.schemas import CURRENCIES, OBSERVATIONS, RATE_HISTORY
from tests.builders import (
    ago,
    at_midnight,
    currency,
    make_df,
    history_row,
    observation,
    values,
)

PERIOD = Period(ago(6), ago(0))
NOON = datetime(2026, 2, 27, 12)


@pytest.fixture
def layers(spark):
    observations = [observation("AAA", ago(age), "1.1") for age in (0, 1, 2, 3, 7)]
    observations += [
        observation("AAA", ago(4), 2_000_000),
        observation("OFF", ago(1), 5),
    ]
    history = [
        history_row(1, NOON, "1.1"),
        history_row(1, ago(1), "1.1"),
        history_row(1, ago(2), None),
        history_row(1, ago(3), "1.100000000001"),
        history_row(1, ago(4), 2),
        history_row(1, ago(5), 2),
        history_row(2, ago(1), 5),
        history_row(99, ago(1), 5),
    ]
    currencies = [currency(1, "AAA"), currency(2, "OFF", is_active=False)]
    return (
        make_df(OBSERVATIONS, observations),
        make_df(CURRENCIES, currencies),
        make_df(RATE_HISTORY, history),
    )


def test_audit_reports_every_status(layers):
    assert values(
        audit.audit_history(*layers, PERIOD), "currency", "rate_date", "status"
    ) == [
        ("AAA", at_midnight(ago(5)), audit.STATUS_EXTRA),
        ("AAA", at_midnight(ago(4)), audit.STATUS_MISMATCH),
        ("AAA", at_midnight(ago(3)), audit.STATUS_MISMATCH),
        ("AAA", at_midnight(ago(2)), "OK"),
        ("AAA", at_midnight(ago(1)), "OK"),
        ("AAA", at_midnight(ago(0)), audit.STATUS_MISSING),
        ("AAA", NOON, audit.STATUS_EXTRA),
        ("OFF", at_midnight(ago(1)), audit.STATUS_EXTRA),
    ]


def test_strict_audit_flags_null_rate_that_passes_plain_audit(layers):
    assert values(
        audit.strict_audit(*layers).filter("passes_plain_audit"), "rate_date"
    ) == [ago(2)]


def test_publish_blockers_report_discrepancies_unresolved_by_merge(layers):
    assert values(
        audit.publish_blockers(*layers, PERIOD), "cause", "first_date", "row_count"
    ) == [
        ("NOT_MIDNIGHT", ago(0), 1),
        ("NO_SOURCE_VALUE", ago(5), 1),
        ("OVERFLOW", ago(4), 1),
        ("UNTRACKED_CURRENCY", ago(1), 1),
    ]
