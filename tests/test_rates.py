"""Example-based tests for last rates, tariffs, snapshots and currency conversion."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from ratemill.operators import business_rates, source_rates
from ratemill.operators.conversion import convert_sales
from ratemill.operators.snapshots import flag_snapshots_due
from ratemill.operators.tariffs import (
    TariffPolicy,
    compute_rolling_tariffs,
    compute_tariffs_at_anchors,
)
from ratemill.schemas import (
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    TARIFF_SNAPSHOTS,
)
from tests.builders import (
    FRIDAY,
    ago,
    at_midnight,
    currency,
    make_df,
    history_row,
    series_key_for,
    observation,
    series,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_declining_rates(code: str, days: int) -> list[dict]:
    return [observation(code, ago(age), 1 + Decimal(age) / 1000) for age in range(days)]


def test_tariff_uses_longest_window_with_enough_points():
    rows = [
        row
        for days in (19, 20, 38, 39, 59, 60, 91)
        for row in make_declining_rates(f"N{days}", days)
    ]
    tariffs_df = source_rates.series_tariff_rates(make_df(OBSERVATIONS, rows))
    assert values(
        tariffs_df, "currency", "nb_points_90d", "tariff_rate_source", "tariff_rate"
    ) == [
        ("N19", 19, "LAST_KNOWN", Decimal("1")),
        ("N20", 20, "STABLE_30D", Decimal("1.0095")),
        ("N38", 38, "STABLE_30D", Decimal("1.0145")),
        ("N39", 39, "STABLE_60D", Decimal("1.019")),
        ("N59", 59, "STABLE_60D", Decimal("1.029")),
        ("N60", 60, "STABLE_90D", Decimal("1.0295")),
        ("N91", 90, "STABLE_90D", Decimal("1.0445")),
    ]


def test_windows_span_interleaved_series_keys_for_old_anchor_dates():
    # The former series key covers every other day from 200 to 298 days ago; each rate equals its age in days.
    former_key = {"series_key": "former"}
    rows = [
        observation(
            "AAA", ago(age), age, **(former_key if age in range(200, 300, 2) else {})
        )
        for age in range(400)
    ]
    tariffs_df = source_rates.series_tariff_rates(make_df(OBSERVATIONS, rows))
    assert values(
        tariffs_df,
        "asof_date",
        "series_key",
        "nb_points_90d",
        "stable_rate_30d",
        "tariff_rate",
    ) == [
        (ago(200), "former", 90, Decimal("214.5"), Decimal("244.5")),
        (ago(0), series_key_for("AAA"), 90, Decimal("14.5"), Decimal("44.5")),
    ]


@pytest.mark.parametrize("rows", [[], [observation("AAA", FRIDAY, None)]])
def test_empty_or_null_rates_produce_no_tariffs(rows):
    assert source_rates.series_tariff_rates(make_df(OBSERVATIONS, rows)).isEmpty()


def test_business_windows_include_all_intraday_rates():
    timestamps = [
        at_midnight(ago(age)) + timedelta(hours=hour)
        for age in range(100)
        for hour in (6, 12, 18)
    ]
    # The anchor is Friday noon, so the longest window includes only the evening rate from the day 90 days earlier.
    history_df = make_df(
        RATE_HISTORY, [history_row(1, ts, ts.hour) for ts in sorted(timestamps)[:-1]]
    )
    stable_rates_df = business_rates.currency_stable_rates(
        make_df(CURRENCIES, [currency(1, "AAA")]), history_df
    )
    assert values(
        stable_rates_df, "nb_points_30d", "nb_points_90d", "stable_rate_90d"
    ) == [(90, 270, 12)]


def test_last_rate_date_is_null_for_requested_series_without_published_rate():
    invalid_status_row = observation("BBB", FRIDAY, 1, obs_status="a")
    df = make_df(
        OBSERVATIONS,
        [
            observation("AAA", ago(2), 0),
            observation("AAA", ago(1), None),
            invalid_status_row,
        ],
    )
    assert values(
        source_rates.lookup_last_rate_dates(df, series_key_for("AAA")), "last_rate_date"
    ) == [ago(2)]
    lookup_keys = [
        series_key_for("BBB"),
        "EXR.D..EUR.SP00.A",
        f"{series_key_for('AAA')} ",
    ]
    assert values(source_rates.lookup_last_rate_dates(df, lookup_keys)) == [
        (key, None) for key in sorted(lookup_keys)
    ]


def test_windows_and_thresholds_are_configurable():
    df = make_df(OBSERVATIONS, make_declining_rates("AAA", 10))
    tariffs_df = source_rates.series_tariff_rates(df, TariffPolicy({7: 5, 200: 11}))
    results = values(tariffs_df, "tariff_rate_source", "tariff_rate", "nb_points_200d")
    assert results == [("STABLE_7D", Decimal("1.003"), 10)]
    with pytest.raises(ValueError, match="at least one day"):
        TariffPolicy({})


def test_rolling_tariffs_are_independent_of_block_boundaries():
    rows = [
        row
        for age, row in enumerate(make_declining_rates("AAA", 400))
        if age % 7 < 5 and not 150 < age < 230
    ]
    points_df = source_rates.get_source_points(make_df(OBSERVATIONS, rows))
    anchors_df = points_df.selectExpr(
        "currency", "at as asof_date", "rate as last_known_rate"
    )
    expected_df = compute_tariffs_at_anchors(anchors_df, points_df, ["currency"])
    for block_days in (17, 128):
        rolling_df = compute_rolling_tariffs(
            points_df, ["currency"], block_days=block_days
        )
        assert values(rolling_df, *expected_df.columns) == values(expected_df)


def test_provisional_rate_anchors_tariff_but_is_excluded_from_last_rate():
    series_df = make_df(
        RATE_SERIES, [series("AAA"), series("NONE"), series("OFF", is_active=False)]
    )
    observations_df = make_df(
        OBSERVATIONS,
        [observation("AAA", ago(1), 1), observation("AAA", ago(0), 2, obs_status="P")],
    )
    last_rates_df = source_rates.series_last_rate(series_df, observations_df)
    assert values(last_rates_df, "currency", "last_rate_value") == [
        ("AAA", 1),
        ("NONE", None),
    ]
    assert values(
        source_rates.series_tariff_rates(observations_df), "currency", "last_known_rate"
    ) == [("AAA", 2)]
    summary_df = source_rates.series_summary(series_df, observations_df, FRIDAY)
    assert values(
        summary_df, "currency", "daily_row_count", "is_active_but_missing_daily"
    ) == [
        ("AAA", 2, 0),
        ("NONE", None, 1),
        ("OFF", None, 0),
    ]


def test_business_windows_are_measured_from_anchor_timestamp():
    start_times = [
        datetime(2026, 1, 31, 12),
        datetime(2026, 1, 1, 12, 0, 1),
        datetime(2026, 1, 1, 12),
    ]
    history_df = make_df(
        RATE_HISTORY,
        [*(history_row(1, ts, 2) for ts in start_times), history_row(1, FRIDAY, 0)],
    )
    stable_rates_df = business_rates.currency_stable_rates(
        make_df(CURRENCIES, [currency(1, "AAA")]), history_df
    )
    assert values(stable_rates_df, "asof_date", "nb_points_30d", "nb_points_60d") == [
        (start_times[0], 2, 3)
    ]


def test_watermark_uses_tracked_currency_with_greatest_lag():
    currencies_df = make_df(
        CURRENCIES,
        [currency(1, "AAA"), currency(2, "BBB"), currency(3, "OFF", is_active=None)],
    )
    history = [
        history_row(1, ago(0), 1),
        history_row(2, ago(5), 1),
        history_row(3, ago(50), 1),
    ]
    assert values(
        business_rates.compute_sync_watermark(
            currencies_df, make_df(RATE_HISTORY, history)
        )
    ) == [(ago(5),)]
    assert values(
        business_rates.compute_sync_watermark(currencies_df, make_df(RATE_HISTORY, []))
    ) == [(date(1999, 4, 1),)]


def test_snapshot_is_due_on_initial_load_or_when_missing_at_month_end():
    run_dates = [date(2026, 1, 31), date(2026, 2, 27), date(2026, 2, 28)]
    for snapshots, expected in (
        ([], [1, 1, 1]),
        ([{"asof_date": run_dates[0]}], [0, 0, 1]),
    ):
        assert values(
            flag_snapshots_due(make_df(TARIFF_SNAPSHOTS, snapshots), run_dates)
        ) == list(zip(run_dates, expected))


def test_sales_are_converted_with_rates_as_of_sale_date():
    history = [
        history_row(1, ago(5), 2),
        history_row(1, datetime(2026, 2, 22, 12), 3),
        history_row(1, ago(1), 0),
    ]
    snapshots = [{"currency": "AAA", "asof_date": ago(3), "tariff_rate": Decimal(4)}]
    snapshots.append({"currency": "AAA", "asof_date": ago(1), "tariff_rate": None})
    sales = [(1, 1, ago(6), 10.0), (2, 1, ago(5), 10.0), (3, 1, ago(0), 10.0)]
    sales += [(4, 1, ago(0), None), (5, 9, ago(0), 1.0)]
    converted_df = convert_sales(
        make_df("sale_id int, currency_id bigint, sale_date date, price double", sales),
        "price",
        make_df(CURRENCIES, [currency(1, "AAA")]),
        make_df(RATE_HISTORY, history),
        make_df(TARIFF_SNAPSHOTS, snapshots),
    )
    assert values(converted_df, "sale_id", "spot_amount", "tariff_amount") == [
        (1, None, None),
        (2, 30, None),
        (3, 30, 40),
        (4, None, None),
        (5, None, None),
    ]
