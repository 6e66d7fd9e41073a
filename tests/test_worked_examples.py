"""Tests for report queries on small synthetic datasets with hand-computed results. Invalid rows are intentional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ratemill import schemas
from ratemill.queries.index import QUERIES
from tests import builders as build
from tests.builders import (
    ago,
    at_midnight,
    currency,
    feed_line,
    history_row,
    series_key_for,
    landed_file,
    observation,
    series,
)

TABLES = [
    *schemas.STORED_TABLES,
    schemas.LANDING_FILES,
    schemas.LANDING_LINES,
    schemas.CATALOG_LINES,
    schemas.SETUP_REQUESTS,
]
NOON = datetime(2026, 2, 25, 12)
AUDIT_START_DATE = date(2021, 2, 28)

AUDIT_INPUT_TABLES = {
    "rate_series": [series("AAA"), series("NONE")],
    "currencies": [currency(1, "AAA"), currency(2, None)],
    "observations": [
        observation("AAA", day, 2)
        for day in (date(2021, 2, 27), AUDIT_START_DATE, *map(ago, range(4)))
    ],
    "rate_history": [
        history_row(1, ago(3), 3),
        history_row(1, NOON, 2),
        history_row(1, ago(1), None),
        history_row(2, ago(0), 5),
        history_row(99, ago(0), 5),
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on the given tables (all others empty) and collects the named columns."""

    def run_query(
        query_name: str, columns: str, options: dict | None = None, **tables: list
    ) -> list:
        tables["landing_lines"] = build.make_landing_lines(
            tables.get("landing_files", [])
        )
        for spec in TABLES:
            build.write_dataset(tmp_path, spec, tables.get(spec.name, []))
        return build.values(
            QUERIES[query_name](spark, str(tmp_path), **options or {}), *columns.split()
        )

    return run_query


def rate_file(
    file_id: int, file_age: int, *rates: tuple[int, object], **fields: str
) -> dict:
    return landed_file(
        file_id,
        "AAA",
        ago(file_age),
        [feed_line("AAA", ago(age), rate, **fields) for age, rate in rates],
    )


def test_compare_layers_matches_within_tolerance(ask):
    actual = ask(
        "compare_layers",
        "measure currency difference status",
        rate_series=[series(code) for code in ("EDGE", "OVER", "SRC")],
        observations=[observation(code, ago(0), 2) for code in ("EDGE", "OVER", "SRC")],
        currencies=[currency(1, "EDGE"), currency(2, "OVER"), currency(3, "BIZ")],
        rate_history=[
            history_row(n, ago(0), rate)
            for n, rate in enumerate(["1.999999", "2.000001000001", 2], 1)
        ],
    )
    assert len(actual) == 5 * 4
    assert {row[1:] for row in actual} == {
        ("BIZ", None, "BUSINESS_ONLY"),
        ("EDGE", Decimal("-0.000001"), "MATCH"),
        ("OVER", Decimal("0.000001000001"), "DIFFERENT"),
        ("SRC", None, "SOURCE_ONLY"),
    }


def test_anomaly_summary_starts_on_first_day_of_five_year_window(ask):
    assert ask(
        "anomaly_summary",
        "status currency anomaly_count first_rate_date last_rate_date",
        **AUDIT_INPUT_TABLES,
    ) == [
        ("EXTRA_IN_TARGET", None, 1, at_midnight(ago(0)), at_midnight(ago(0))),
        ("EXTRA_IN_TARGET", "AAA", 1, NOON, NOON),
        (
            "MISSING_IN_TARGET",
            "AAA",
            3,
            at_midnight(AUDIT_START_DATE),
            at_midnight(ago(0)),
        ),
        ("VALUE_MISMATCH", "AAA", 1, at_midnight(ago(3)), at_midnight(ago(3))),
    ]


def test_recent_anomalies_are_sorted_by_date_desc_then_currency_nulls_first(ask):
    assert ask(
        "recent_anomalies",
        "place currency rate_date target_id",
        {"count": 4},
        **AUDIT_INPUT_TABLES,
    ) == [
        (1, None, at_midnight(ago(0)), 4),
        (2, "AAA", at_midnight(ago(0)), None),
        (3, "AAA", NOON, 2),
        (4, "AAA", at_midnight(ago(2)), None),
    ]


def test_scorecard_total_includes_anomalies_with_null_currency(ask):
    assert ask("quality_report_job", "", **AUDIT_INPUT_TABLES) == [
        ("AAA", 6, 1, 3, 3, 1, 1, 6, "WARNING"),
        ("NONE", None, None, 0, 0, 0, 0, 6, "WARNING"),
    ]


def test_changes_behind_watermark_exclude_watermark_date(ask):
    assert ask("changes_behind_watermark", "", **AUDIT_INPUT_TABLES) == [
        ("AAA", ago(2), 2, 1, date(2021, 2, 27), ago(3))
    ]


def test_duplicate_keys_are_detected_per_scope(ask):
    catalog = [
        build.CATALOG_HEADER,
        build.catalog_line("AAA"),
        build.catalog_line("AAA", TITLE=""),
        "k,D,AAA",
    ]
    assert ask(
        "check_unique_keys",
        "rule scope_id currency rate_date row_count",
        landing_files=[
            rate_file(1, 0, (0, 1), (0, 1), (0, "bad")),
            rate_file(2, 0, (0, 1)),
        ],
        catalog_lines=[(1, *line) for line in enumerate(catalog, start=1)],
        setup_requests=[
            {"currency": code} for code in ("BBB", "BBB", "bbb", None, None)
        ],
        rate_history=[
            history_row(7, NOON, 1),
            history_row(7, ago(2), 1),
            history_row(8, ago(2), 1),
        ],
    ) == [
        ("catalog", None, "AAA", None, 2),
        ("feed", 1, "AAA", ago(0), 2),
        ("history_day", 7, None, ago(2), 2),
        ("requests", None, "BBB", None, 2),
    ]


def test_orphan_rows_are_counted_per_exact_foreign_key_value(ask):
    assert ask(
        "check_references",
        "",
        rate_series=[series("BBB", is_active=False)],
        observations=[
            observation(code, ago(age), 1) for code in ("BBB", "bbb") for age in (0, 1)
        ],
        tariff_snapshots=[{"currency": "BBB "}],
        landing_files=[rate_file(1, 0, (0, 1), (0, 1), (0, "bad"))],
        currencies=[currency(1, None)],
        rate_history=[history_row(currency_id, ago(0), 1) for currency_id in (1, 2)],
    ) == [
        ("feed_to_series", "AAA", None, 2),
        ("history_to_currencies", None, 2, 1),
        ("observations_to_series", "bbb", None, 2),
        ("series_to_catalog", "BBB", None, 1),
        ("snapshots_to_series", "BBB ", None, 1),
    ]


def test_domain_checks_flag_values_just_out_of_bounds(ask):
    rates = ["999999.999999", -1000000, "0.000001", "0.000002", 0, None]
    assert ask(
        "check_domains",
        "",
        setup_requests=[{"request_id": 1, "series_key": "k" * 30}] * 2,
        currencies=[
            currency(1, "ABCDE", name="😀" * 20),
            currency(2, "AB", name="n" * 21),
            currency(3, None),
        ],
        observations=[
            observation("AAA", ago(age), rate) for age, rate in enumerate(rates)
        ],
    ) == [
        ("currencies", 2, "currency", "CODE"),
        ("currencies", 2, "name", "WIDTH"),
        ("observations", 2, "obs_value", "OVERFLOW"),
        ("observations", 3, "obs_value", "OVERFLOW"),
        ("setup_requests", 1, "currency", "REQUIRED"),
    ]


def test_valid_rates_are_counted_per_validity_rule(ask):
    rows = [
        observation("AAA", date(2025, 1, day), rate)
        for day, rate in enumerate([None, 0, -1, 1], start=1)
    ]
    rows += [
        observation("AAA", date(2025, 12, 31), 1, obs_status="a"),
        observation("AAA", date(2026, 1, 1), 1),
    ]
    currencies = [
        currency(1, "AAA"),
        currency(2, "NONE"),
        currency(3, "OFF", is_reference=None),
        currency(4, None),
    ]
    assert ask("valid_rate_counts", "", observations=rows, currencies=currencies) == [
        ("AAA", 5, 4, 3, 2),
        ("NONE", 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("pattern", ["D..EUR.SP00.A", "D.AAA+CCC.EUR.SP00.A"])
def test_series_metadata_uses_latest_row_including_nulls(ask, pattern):
    rows = [
        observation("AAA", ago(1), 1, title="older", unit="AAA"),
        observation("AAA", ago(0), None, title="newer"),
        observation("BBB", ago(0), 1, series_key=f"{series_key_for('AAA')}.X"),
    ]
    actual = ask(
        "select_series_metadata",
        "series_key title unit",
        {"pattern": pattern},
        observations=rows,
    )
    assert actual == [(series_key_for("AAA"), "newer", None)]


def test_each_tariff_rule_uses_its_own_anchor_date_and_observations(ask):
    rows = [observation("AAA", ago(age), 2) for age in range(3, 21)]
    rows += [
        observation("AAA", ago(2), 4),
        observation("AAA", ago(1), -19, obs_status="P"),
    ]
    rows.append(observation("AAA", ago(0), None))
    assert ask("tariff_rule_variants", "", observations=rows) == [
        ("AAA", "empty_as_zero", ago(0), 1, 30, Decimal("-0.05")),
        ("AAA", "positive", ago(2), 4, 0, Decimal("2.95")),
        ("AAA", "present", ago(1), Decimal("1.05"), 30, 0),
        ("AAA", "published", ago(2), 4, 0, Decimal("2.95")),
    ]


def test_month_end_snapshot_is_reported_missing_despite_mid_month_snapshot(ask):
    mid_december = date(2025, 12, 15)
    end_of_december = date(2025, 12, 31)
    end_of_january = date(2026, 1, 31)
    assert ask(
        "missed_snapshots",
        "",
        observations=[
            observation("AAA", ago(900), 1),
            observation("BBB", end_of_january, 1),
        ],
        tariff_snapshots=[
            {"currency": "AAA", "asof_date": day}
            for day in (mid_december, end_of_january)
        ],
    ) == [
        ("AAA", end_of_december, True, mid_december),
        ("BBB", end_of_january, False, None),
    ]


def test_snapshot_restatement_uses_rates_up_to_asof_date(ask):
    stored_rates = {ago(400): Decimal(1), ago(100): Decimal(1), ago(0): None}
    assert ask(
        "snapshot_restatement",
        "asof_date restated_rate restated_window_days difference",
        observations=[
            observation("AAA", ago(age), age) for age in (*range(300, 320), 0)
        ],
        tariff_snapshots=[
            {"currency": "AAA", "asof_date": day, "tariff_rate": rate}
            for day, rate in stored_rates.items()
        ],
    ) == [
        (ago(400), None, None, None),
        (ago(100), Decimal("309.5"), 30, Decimal("308.5")),
        (ago(0), 0, 0, None),
    ]


def test_revisions_are_ordered_by_file_date_and_include_reverted_values(ask):
    files = [
        rate_file(5, 5, (9, "1.50")),
        rate_file(4, 4, (9, 7), (9, "1.5"), OBS_STATUS="P"),
        rate_file(3, 3, (8, 1)),
        rate_file(2, 2, (9, None)),
        rate_file(1, 1, (9, "1.5")),
    ]
    assert ask(
        "rate_revisions", "revision_no file_id old_value new_value", landing_files=files
    ) == [
        (1, 2, Decimal("1.5"), None),
        (2, 1, None, Decimal("1.5")),
    ]


def test_reload_report_lists_added_revised_and_removed_rows(ask):
    rows = [
        observation("AAA", ago(age), rate)
        for age, rate in {5: 1, 4: "1.5", 3: None, 2: 1}.items()
    ]
    assert ask(
        "reload_change_report",
        "time_period change_type old_value new_value",
        rate_series=[series("AAA")],
        observations=[*rows, observation("AAA", ago(1), 1, obs_status="P")],
        landing_files=[
            rate_file(1, 0, (4, "1.500"), (3, None), (2, None), (1, 1), (0, 2)),
            rate_file(2, 1),
        ],
    ) == [
        (ago(5), "REMOVED", 1, None),
        (ago(2), "REVISED", 1, None),
        (ago(1), "REVISED", 1, 1),
        (ago(0), "ADDED", None, 2),
    ]


def test_overlap_is_flagged_when_any_earlier_interval_ends_at_or_after_start(ask):
    covered_until = at_midnight(ago(3))
    rows = [
        history_row(1, ago(5), 1, valid_to=covered_until),
        history_row(1, ago(4), 1, valid_to=at_midnight(ago(9))),
    ]
    rows += [
        history_row(1, ago(3), 1),
        history_row(1, ago(2), 1),
        history_row(2, ago(4), 1),
    ]
    assert ask(
        "history_interval_faults", "history_id fault covered_until", rate_history=rows
    ) == [
        (2, "INVERTED", None),
        (3, "OVERLAP", covered_until),
    ]


def test_file_profile_counts_duplicates_and_excludes_malformed_lines(ask):
    files = [
        rate_file(1, 0, (3, -1), (2, 2), (2, 3), (1, 12), (0, None), (9, "bad")),
        rate_file(2, 0, (0, None)),
    ]
    columns = "n_rows first_time_period n_missing n_repeated mean_value median_value"
    assert ask("profile_landing_files", columns, landing_files=files) == [
        (1, ago(0), 1, 0, None, None),
        (5, ago(3), 1, 1, 4, 2.5),
    ]
