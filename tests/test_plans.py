"""Tests for the physical plan properties the jobs rely on at scale, with automatic broadcast joins disabled."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ratemill.operators.snapshots import build_month_end_snapshots
from ratemill.operators.source_rates import series_tariff_rates
from ratemill.queries.index import QUERIES
from ratemill.schemas import OBSERVATIONS
from ratemill.sources.datasets import read_dataset
from ratemill.sources.scratch import materialize
from tests.builders import generate_rates
from tests.comparing import data_folder


@pytest.fixture
def plan_of(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(name: str, scale: str = "sf0.001", **options) -> str:
        QUERIES[name](spark, data_folder(scale), **options).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "series_tariff_rates",
        "rolling_tariff_rates",
        "compare_layers",
        "recent_anomalies",
        "check_landing_files",
        "assign_history_ids",
        "snapshot_restatement",
        "parse_datetime_columns",
    ],
)
def test_plan_has_no_cartesian_join_broadcast_python_udf_or_global_window(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Cartesian|Broadcast|Python", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    return re.findall(rf"FileScan.*/(?:{table})\b.*", "\n".join(plans))


def test_tariffs_read_four_columns_in_one_full_and_one_date_filtered_scan(
    spark, plan_of, executed
):
    executed.append(plan_of("series_tariff_rates", "sf0.01"))
    scans = find_table_scans("observations", executed)
    assert [
        "GreaterThanOrEqual(time_period" in scan and "LessThanOrEqual(" in scan
        for scan in scans
    ] == [False, True]
    scanned_columns = {
        name
        for scan in scans
        for name in re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    }
    assert scanned_columns == {"series_key", "currency", "time_period", "obs_value"}


def test_runtime_bloom_filter_prunes_old_rates_from_large_scan_before_shuffle(
    spark, settings
):
    bloom_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    settings(
        bloom_conf
        | {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    # Of 100 series with 3,000 days each, ten used a different series key until 1,000 days ago.
    series_key_expr = F.expr(
        "if(currency_id < 10 and id % 3000 >= 1000, 'former', series_key)"
    )
    tariffs_df = series_tariff_rates(
        materialize(generate_rates(100, 3000).withColumn("series_key", series_key_expr))
    )
    assert [row.nb_points_90d for row in tariffs_df.collect()] == [90] * 110

    node = tariffs_df._jdf.queryExecution().executedPlan()
    shuffle_records = None
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffle_records = node.metrics().apply("shuffleRecordsWritten").value()
        node = node.children().head()
    assert 110 * 90 <= shuffle_records <= 110 * 270


@pytest.mark.parametrize(
    ("name", "of_observations", "of_history"),
    [("quality_report_job", 3, 2), ("register_sql_views", 6, 2)],
)
def test_reports_and_views_share_scans(
    plan_of, executed, name, of_observations, of_history
):
    executed.append(plan_of(name, "sf0.01"))
    assert len(find_table_scans("observations", executed)) == of_observations
    assert len(find_table_scans("rate_history", executed)) == of_history


def test_business_job_joins_layers_once_for_sync_and_once_for_publish_audit(
    plan_of, executed
):
    executed.append(plan_of("business_sync_job"))
    assert (
        len(find_table_scans("observations", executed))
        == "".join(executed).count("FullOuter")
        == 2
    )


def test_audit_period_filter_is_pushed_down_to_both_scans(plan_of):
    plan = plan_of("audit_history")
    assert "GreaterThanOrEqual(time_period,2021-02-28)" in plan
    assert "GreaterThanOrEqual(valid_from,2021-02-28" in plan


@pytest.mark.parametrize("name", ["rolling_tariff_rates", "preview_snapshot"])
def test_plan_has_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("snapshot_restatement", ["observations", "tariff_snapshots"]),
        ("publish_blockers", ["observations", "rate_history"]),
    ],
)
def test_each_large_table_is_scanned_once(plan_of, name, tables):
    assert (
        sorted(
            re.findall(
                "FileScan.*/(observations|rate_history|tariff_snapshots)", plan_of(name)
            )
        )
        == tables
    )


def test_month_end_snapshots_share_one_scan_and_one_shuffle(spark, capsys):
    build_month_end_snapshots(
        read_dataset(spark, data_folder("sf0.001"), OBSERVATIONS), date(2026, 1, 31)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_all_rule_variants_share_one_scan(plan_of):
    assert plan_of("tariff_rule_variants").count("FileScan") == 1


def test_each_line_is_parsed_once(plan_of):
    assert (
        plan_of("parse_feed_lines").count("from_csv(")
        == plan_of("check_landing_files").count("from_csv(")
        == 1
    )


def test_previews_apply_limit_before_shuffle(plan_of):
    assert (
        len(re.findall(r"WindowGroupLimit .* 10, Partial", plan_of("preview_records")))
        == 2
    )


def test_previews_limit_duplicates_per_record_before_shuffle(plan_of):
    plan = plan_of("preview_records")
    assert re.search(r"WindowGroupLimit .*cells.* 11, Partial", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(.*cells", plan)) == 1


def test_business_tariffs_prune_old_rates_before_shuffle(plan_of):
    plan = plan_of("currency_tariff_rates")
    assert re.search(r"WindowGroupLimit .* 91, Partial", plan)
    assert len(re.findall("FileScan.*rate_history", plan)) == 1
    assert (
        len(
            re.findall(
                "FileScan.*(?:observations|rate_history)", plan_of("compare_layers")
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("pattern", "pushed"),
    [
        ("D.QEL.EUR.SP00.A", "EqualTo(series_key,EXR.D.QEL.EUR.SP00.A)"),
        (
            "D+W.QEL.EUR.SP00.A",
            "In(series_key, [EXR.D.QEL.EUR.SP00.A,EXR.W.QEL.EUR.SP00.A])",
        ),
        ("D.QEL..SP00.A", "StringStartsWith(series_key,EXR.D.QEL.)"),
    ],
)
def test_key_pattern_literal_prefix_is_pushed_down(plan_of, pattern, pushed):
    assert pushed in plan_of("select_series_observations", pattern=pattern)


def test_series_reload_parses_once_and_pushes_down_filters(plan_of, executed):
    plan_of("reload_single_series")
    plans = "".join(executed)
    assert plans.count("from_csv(") == 1
    assert re.search(r"FileScan.*landing_lines.*GreaterThanOrEqual\(file_id", plans)
    assert re.search(
        r"FileScan.*observations.*GreaterThanOrEqual\(currency,.*GreaterThanOrEqual\(time_period",
        plans,
    )
