"""Tests for source layer jobs: write scope, reported results and idempotency."""

from dataclasses import replace
from datetime import date

import pytest

from ratemill.plans import reloads, setup, snapshots
from ratemill.schemas import (
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    SERIES_CATALOG,
    SETUP_REQUESTS,
    TARIFF_SNAPSHOTS,
)
from tests import builders as build
from tests.builders import (
    FRIDAY,
    ago,
    feed_line,
    make_df,
    series_key_for,
    landed_file,
    observation,
    series,
    seed_table,
    values,
)


@pytest.fixture
def loaded(warehouse):
    seed_table(
        warehouse,
        RATE_SERIES,
        [series("AAA"), series("BBB"), series("CCC"), series("OFF", is_active=False)],
    )
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation(code, ago(9), 1) for code in ("AAA", "BBB", "CCC", "OFF")],
    )
    return warehouse


def read_stored_rates(warehouse):
    return values(warehouse.read(OBSERVATIONS), "currency", "time_period", "obs_value")


def test_reload_loads_latest_file_per_active_series_only_if_valid(loaded):
    landing = build.landing(
        landed_file(1, "AAA", ago(0), [feed_line("AAA", ago(1), 2)]),
        landed_file(2, "AAA", ago(1), [feed_line("AAA", ago(1), 3)]),
        landed_file(3, "BBB", ago(1), [feed_line("BBB", ago(1), 4)]),
        landed_file(
            4,
            "BBB",
            ago(0),
            [feed_line("BBB", ago(1), 5)] * 2 + [feed_line("AAA", ago(0), 5)],
        ),
        landed_file(5, "CCC", ago(0), []),
        landed_file(6, "OFF", ago(0), [feed_line("OFF", ago(1), 6)]),
    )
    for _ in range(2):
        result = reloads.reload_active_series(loaded, landing)
        assert result == {"outcome": "LOADED", "files_sound": 2, "files_rejected": 1}
        assert read_stored_rates(loaded) == [
            ("AAA", ago(1), 2),
            ("BBB", ago(9), 1),
            ("OFF", ago(9), 1),
        ]
        assert values(loaded.read(reloads.REJECTED_FILES), "file_id", "reason") == [
            (4, "FOREIGN_LINES REPEATED_LINES")
        ]


def test_rollback_requires_valid_file_for_same_series(loaded):
    landing = build.landing(
        landed_file(1, "OFF", ago(0), [feed_line("OFF", ago(1), 2)]),
        # Synthetic error page returned instead of rate data.
        landed_file(2, "OFF", ago(0), ["<html>Try again later</html>"]),
    )
    rates_before = read_stored_rates(loaded)
    reloads.reload_series(loaded, landing, series_key_for("OFF"), 2)
    reloads.reload_series(loaded, landing, series_key_for("AAA"), 1)
    assert read_stored_rates(loaded) == rates_before
    for _ in range(2):
        reloads.reload_series(loaded, landing, series_key_for("OFF"), 1)
    assert read_stored_rates(loaded) == [*rates_before[:3], ("OFF", ago(1), 2)]


def test_replay_overwrites_only_its_period(loaded):
    landing = build.landing(
        landed_file(
            1,
            "AAA",
            ago(0),
            [feed_line("AAA", ago(age), 2) for age in (1, 5, 9)],
            start_period=ago(3),
        ),
        landed_file(2, "BBB", ago(0), [], end_period=ago(9)),
    )
    for _ in range(2):
        reloads.replay_periods(loaded, landing)
    assert read_stored_rates(loaded) == [
        ("AAA", ago(9), 1),
        ("AAA", ago(1), 2),
        ("CCC", ago(9), 1),
        ("OFF", ago(9), 1),
    ]


def test_incremental_load_ignores_revisions_and_is_idempotent(loaded):
    lines = [feed_line("AAA", ago(age), 2, OBS_STATUS="P") for age in (10, 9, 8)]
    landing = build.landing(landed_file(1, "AAA", ago(0), lines))
    assert [
        reloads.append_new_observations(loaded, landing)["rows_inserted"]
        for _ in range(2)
    ] == [1, 0]
    assert read_stored_rates(loaded)[:2] == [("AAA", ago(9), 1), ("AAA", ago(8), 2)]


def test_rebuild_uses_latest_valid_file_covering_each_date(loaded):
    def make_file(file_id: int, rates_by_age: dict[int, object], **period) -> dict:
        lines = [feed_line("OFF", ago(age), rate) for age, rate in rates_by_age.items()]
        return landed_file(file_id, "OFF", ago(file_id), lines, **period)

    # Ordered newest to oldest. The first file contains a synthetic invalid number.
    archive = build.landing(
        make_file(1, {1: "bad"}),
        make_file(2, {60: 0, 1: 2}, start_period=ago(70), end_period=ago(3)),
        make_file(3, {}, end_period=ago(400)),
        make_file(4, {400: 4, 399: None, 60: 4, 3: 4, 2: 4}),
        make_file(5, {5: 5, 0: 5}),
    )
    result = reloads.rebuild_from_archive(loaded, replace(archive, empty_as_zero=True))
    assert (result["files_sound"], result["files_rejected"]) == (4, 1)
    assert values(
        loaded.read(OBSERVATIONS),
        "time_period",
        "obs_value",
        "source_file_id",
        "was_empty",
    ) == [
        (ago(399), 0, 4, True),
        (ago(60), 0, 2, False),
        (ago(2), 4, 4, False),
    ]


def test_large_file_rows_get_unique_ids(loaded):
    lines = [feed_line("AAA", ago(age), 2) for age in range(2500)]
    reloads.reload_active_series(
        loaded, build.landing(landed_file(1, "AAA", FRIDAY, lines))
    )
    assert len(set(values(loaded.read(OBSERVATIONS), "rate_daily_id"))) == 2503


def test_snapshot_overwrites_its_date_even_when_empty(loaded):
    assert snapshots.take_snapshot(loaded, FRIDAY, dry_run=True).count() == 4
    assert loaded.table(TARIFF_SNAPSHOTS).pointer().commit is None
    for day in (ago(1), FRIDAY, FRIDAY):
        snapshots.take_snapshot(loaded, day)
    assert (
        values(loaded.read(TARIFF_SNAPSHOTS), "asof_date")
        == [ago(1)] * 4 + [FRIDAY] * 4
    )
    assert snapshots.take_snapshot_if_due(loaded, ago(2))["outcome"] == "NOT_DUE"
    seed_table(loaded, OBSERVATIONS, [])
    snapshots.take_snapshot(loaded, FRIDAY)
    assert values(loaded.read(TARIFF_SNAPSHOTS), "asof_date") == [ago(1)] * 4


def test_backfill_is_idempotent_and_preserves_other_dates(warehouse):
    seed_table(
        warehouse,
        OBSERVATIONS,
        [
            observation("AAA", date(2025, 11, 30), 1),
            observation("AAA", date(2026, 1, 2), 2),
        ],
    )
    seed_table(
        warehouse,
        TARIFF_SNAPSHOTS,
        [{"currency": "AAA", "asof_date": date(2025, 12, day)} for day in (15, 31)],
    )
    for _ in range(2):
        snapshots.backfill_snapshots(warehouse, FRIDAY, date(2025, 12, 1))
    assert values(warehouse.read(TARIFF_SNAPSHOTS), "asof_date", "tariff_rate") == [
        (date(2025, 12, 15), None),
        (date(2025, 12, 31), 1),
        (date(2026, 1, 31), 2),
    ]


def test_seed_series_records_rejection_reasons_and_is_idempotent(warehouse, run):
    seed_table(warehouse, SERIES_CATALOG, [{"currency": "AAA"}, {"currency": "NEW"}])
    seed_table(warehouse, RATE_SERIES, [series("AAA", is_active=False)])
    requests = [
        ("AAA", series_key_for("AAA")),
        ("AAA", "other"),
        ("NEW", None),
        ("NEW", "first"),
        ("NEW", "rival"),
        ("ZZZ", "k"),
    ]
    requests_df = make_df(
        SETUP_REQUESTS,
        [{"currency": code, "series_key": key} for code, key in requests],
    )

    setup.seed_series(warehouse, run, requests_df.union(requests_df))
    assert values(
        warehouse.read(setup.REJECTED_SERIES_REQUESTS), "request_id", "reason"
    ) == [
        (1, "EXISTS"),
        (2, "EXISTS_UNDER_OTHER_KEY"),
        (3, "REQUIRED series_key"),
        (5, "RIVAL_REQUEST"),
        (6, "NOT_IN_CATALOG"),
    ]
    assert setup.seed_series(warehouse, run, requests_df)["rows_inserted"] == 0
    stored = values(
        warehouse.read(RATE_SERIES), "rate_series_id", "series_key", "is_active"
    )
    assert stored == [(1, series_key_for("AAA"), False), (2, "first", True)]


def test_seed_currencies_does_not_reuse_deleted_ids(warehouse, run):
    seed_table(warehouse, RATE_HISTORY, [build.history_row(7, FRIDAY, 1)])
    assert [
        setup.seed_currencies(warehouse, run)["rows_inserted"] for _ in range(2)
    ] == [3, 0]
    stored = values(
        warehouse.read(CURRENCIES), "currency_id", "currency", "is_reference"
    )
    assert stored == [(8, "EUR", True), (9, "USD", False), (10, "CNY", False)]
