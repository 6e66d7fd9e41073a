"""Tests for the business-layer jobs: history merges, the pre-publish audit, and recovery after a failure."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from ratemill import Period
from ratemill.plans import daily, history, onboarding, publishing
from ratemill.plans.restart_drill import Stopped, inject_failure_at
from ratemill.schemas import (
    CURRENCIES,
    LANDING_FILES,
    LANDING_LINES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    SERIES_CATALOG,
    SETUP_REQUESTS,
    STORED_TABLES,
)
from tests import builders as build
from tests.builders import (
    ago,
    at_midnight,
    currency,
    history_row,
    observation,
    seed_table,
    values,
)


@pytest.fixture
def behind(warehouse):
    """Return a warehouse whose rate history lags the source observations by three days."""
    seed_table(warehouse, CURRENCIES, [currency(1, "AAA", spot_rate=Decimal(9))])
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation("AAA", ago(age), "1.1215") for age in range(4)],
    )
    seed_table(warehouse, RATE_HISTORY, [history_row(1, ago(3), "1.1215")])
    return warehouse


def test_merge_upserts_only_new_and_changed_rows(warehouse, run):
    seed_table(warehouse, CURRENCIES, [currency(1, "AAA")])
    rates = {0: 0, 1: 3, 2: 2, 3: None, 4: 1_000_000}
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation("AAA", ago(age), rate) for age, rate in rates.items()],
    )
    seed_table(
        warehouse, RATE_HISTORY, [history_row(1, ago(age), 2) for age in (1, 2, 3)]
    )

    merge_result = history.merge_history(warehouse, run)
    assert merge_result == {
        "outcome": "MERGED",
        "rows_inserted": 1,
        "rows_updated": 1,
        "rows_rejected": 1,
    }
    seeded_at = datetime(2020, 1, 1)
    assert values(
        warehouse.read(RATE_HISTORY),
        "valid_from",
        "inverse_rate",
        "created_at",
        "updated_at",
    ) == [
        (at_midnight(ago(3)), Decimal("0.5"), seeded_at, None),
        (at_midnight(ago(2)), Decimal("0.5"), seeded_at, None),
        (at_midnight(ago(1)), Decimal("0.333333333333"), seeded_at, run.now),
        (at_midnight(ago(0)), None, run.now, run.now),
    ]
    committed_pointer = warehouse.table(RATE_HISTORY).pointer()
    history.merge_history(warehouse, run.part("again"))
    assert warehouse.table(RATE_HISTORY).pointer() == committed_pointer
    assert values(warehouse.read(history.OVERFLOWING_RATES), "time_period") == [ago(4)]


def test_sync_skips_merge_when_audit_passes(warehouse, run):
    seed_table(warehouse, CURRENCIES, [currency(1, "AAA")])
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation("AAA", ago(0), 2), observation("AAA", ago(9), 2)],
    )
    seed_table(warehouse, RATE_HISTORY, [history_row(1, ago(0), None)])
    assert (
        history.sync_history(warehouse, run, Period(ago(1), ago(0)))["outcome"]
        == "IN_SYNC"
    )
    assert values(warehouse.read(RATE_HISTORY), "rate") == [None]


def test_business_job_publishes_after_history_sync(behind, run):
    results = daily.sync_business(behind, run)
    assert (
        results["sync_history"]["rows_inserted"],
        results["publish"]["rows_updated"],
    ) == (3, 1)
    published = values(
        behind.read(CURRENCIES),
        "spot_rate",
        "tariff_rate",
        "inverse_rate",
        "updated_at",
    )
    assert published == [
        (Decimal("1.1215"), Decimal("1.1215"), Decimal("0.891662951404"), run.now)
    ]
    assert (
        publishing.refresh_current_rates(behind, run.part("next"))["rows_updated"] == 0
    )


def test_merged_untracked_currency_blocks_full_publish_but_not_per_currency_publish(
    behind, run
):
    seed_table(
        behind,
        CURRENCIES,
        [currency(1, "AAA", spot_rate=Decimal(9)), currency(2, "OFF", is_active=False)],
    )
    one_day_ahead = [observation("AAA", ago(age), "1.1215") for age in (2, 3)]
    seed_table(behind, OBSERVATIONS, [*one_day_ahead, observation("OFF", ago(0), 2)])
    assert daily.sync_business(behind, run)["publish"] == {
        "outcome": "SKIPPED",
        "rows_updated": 0,
        "anomaly_count": 1,
    }
    assert values(behind.read(CURRENCIES), "spot_rate") == [None, 9]
    outcomes_df = publishing.publish_clean_currencies(behind, run, Period())
    assert values(outcomes_df, "currency", "outcome", "spot_rate") == [
        ("AAA", "UPDATED", Decimal("1.1215"))
    ]


def test_failure_before_commit_preserves_existing_observations(behind, run, tmp_path):
    seed_table(behind, RATE_SERIES, [build.series("AAA")])
    files = [build.landed_file(1, "AAA", ago(0), [build.feed_line("AAA", ago(0), 7)])]
    build.write_dataset(tmp_path, LANDING_FILES, files)
    build.write_dataset(tmp_path, LANDING_LINES, build.make_landing_lines(files))

    with pytest.raises(Stopped):
        daily.load_rates(
            replace(behind, listener=inject_failure_at("staged", "observations")),
            run,
            str(tmp_path),
        )
    assert behind.read(OBSERVATIONS).count() == 4
    daily.load_rates(behind, run, str(tmp_path))
    assert values(behind.read(OBSERVATIONS), "obs_value") == [7]


def test_restart_after_merge_reuses_original_watermark(behind, run):
    # A manually inserted row that the audit only detects if it starts from the original watermark.
    seed_table(behind, RATE_HISTORY, [history_row(1, datetime(2026, 2, 24, 12), 5)])
    with pytest.raises(Stopped):
        daily.sync_business(
            replace(behind, listener=inject_failure_at("committed", "rate_history")),
            run,
        )
    assert history.read_watermark(behind) == ago(0)

    results = daily.sync_business(behind, run)
    assert (results["watermark"], results["publish"]["outcome"]) == (
        str(ago(3)),
        "SKIPPED",
    )
    assert behind.read(RATE_HISTORY).count() == 5


def test_backfill_resumes_from_first_incomplete_date(behind, run):
    dates = [ago(2), ago(1)]
    history.backfill_missed_syncs(behind, run, dates[:1])
    with pytest.raises(Stopped):
        history.backfill_missed_syncs(
            replace(behind, listener=inject_failure_at("committed", "rate_history")),
            run,
            dates,
        )
    metrics = (
        "watermark",
        "anomalies_before",
        "rows_inserted",
        "anomalies_after",
        "history_rows",
    )
    assert [
        [result[name] for name in metrics]
        for result in history.backfill_missed_syncs(behind, run, dates)
    ] == [
        [ago(3), 1, 1, 0, 2],
        [ago(2), 1, 1, 0, 3],
    ]


def test_watermark_falls_back_to_earlier_partition_without_rescanning_it(
    warehouse, run
):
    seed_table(warehouse, CURRENCIES, [currency(1, "AAA")])
    seed_table(warehouse, OBSERVATIONS, [observation("AAA", ago(0), 0)])
    warehouse.stage(
        RATE_HISTORY,
        build.make_df(RATE_HISTORY, [history_row(1, ago(n), 2) for n in (0, 300)]),
    ).append()
    assert history.read_watermark(warehouse) == ago(0)
    build.corrupt_other_partitions(warehouse, RATE_HISTORY, needed=2026)
    history.merge_history(warehouse, run, Period(ago(0)))
    assert history.read_watermark(warehouse) == ago(300)


def test_onboarding_backfills_full_history_for_new_currencies_only(
    behind, run, tmp_path
):
    rates = {"NEW": {900: 2, 0: 4}, "HUGE": {900: 10**6, 0: 4}, "AAA": {0: 7}}
    files = [
        build.landed_file(
            file_id,
            code,
            ago(0),
            [build.feed_line(code, ago(age), rate) for age, rate in by_age.items()],
        )
        for file_id, (code, by_age) in enumerate(rates.items())
    ]
    build.write_dataset(tmp_path, LANDING_FILES, files)
    build.write_dataset(tmp_path, LANDING_LINES, build.make_landing_lines(files))
    seed_table(behind, SERIES_CATALOG, [{"currency": code} for code in rates])
    seed_table(behind, RATE_SERIES, [build.series("AAA")])
    requests = [
        {"currency": code, "series_key": build.series_key_for(code)}
        for code in [*rates, "BARE"]
    ]

    result_df = onboarding.onboard(
        behind, run, build.make_df(SETUP_REQUESTS, requests), str(tmp_path)
    )
    assert values(result_df) == [
        ("BARE", False, True, 0, 0, 0, None, None, None),
        ("HUGE", True, True, 2, 1, 1, None, None, None),
        ("NEW", True, True, 2, 2, 0, 4, 4, Decimal("0.25")),
    ]
    assert behind.read(RATE_HISTORY).filter("currency_id = 1").count() == 1
    assert values(behind.read(CURRENCIES).filter("currency_id = 1"), "spot_rate") == [9]
    committed_pointers = [behind.table(spec).pointer() for spec in STORED_TABLES]
    assert onboarding.onboard(
        behind,
        run.part("again"),
        build.make_df(SETUP_REQUESTS, requests),
        str(tmp_path),
    ).isEmpty()
    assert [
        behind.table(spec).pointer() for spec in STORED_TABLES
    ] == committed_pointers
