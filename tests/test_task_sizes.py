"""Tests that rates are never broadcast and task size stays bounded as tables grow. All rates and files are synthetic."""

import re
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ratemill import Warehouse, schemas
from ratemill.context import ALL_DATES
from ratemill.plans import cycle, daily, onboarding, publishing, reloads, restart_drill
from ratemill.profiling import rate_files
from ratemill.schemas import OBSERVATIONS, RATE_SERIES
from ratemill.sources import scratch, tasks
from ratemill.streaming import files, lines, runner, tariffs
from tests import builders as build
from tests import comparing
from tests.builders import ago, feed_line, landed_file, observation, seed_table, values


def test_append_does_not_broadcast_existing_observations(warehouse, executed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    seed_table(warehouse, RATE_SERIES, [build.series("AAA")])
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation("AAA", ago(2), 1), observation("AAA", ago(1), None)],
    )
    landing = build.landing(
        landed_file(
            1, "AAA", ago(0), [feed_line("AAA", ago(age), 2) for age in range(4)]
        )
    )
    assert reloads.append_new_observations(warehouse, landing)["rows_inserted"] == 1
    assert (
        re.findall(r"(\w+Join) \[currency#\d+, time_period#", "".join(executed))
        == ["SortMergeJoin"] * 2
    )


def test_rebuild_resolves_source_file_per_date_without_exploding_date_ranges(
    warehouse, executed
):
    seed_table(warehouse, RATE_SERIES, [build.series("AAA")])
    days = [ago(age) for age in range(690, 830)]
    periods = [
        (None, None),
        (None, date(2024, 1, 31)),
        (date(2024, 2, 29), None),
        (date(2023, 12, 31), date(2024, 1, 1)),
        (date(2024, 3, 10), date(2024, 3, 10)),
        (date(2024, 1, 20), date(2024, 1, 10)),
    ]
    archive, expected = [], {}
    for i, (start, end) in enumerate(periods):
        file_days = [day for day in days if day.toordinal() % 7 != i]
        file_lines = [feed_line("AAA", day, 1) for day in file_days]
        archive.append(
            landed_file(
                9 - i, "AAA", ago(9 - i), file_lines, start_period=start, end_period=end
            )
        )
        expected |= {
            day: day in file_days and 9 - i
            for day in days
            if (start or day) <= day <= (end or day)
        }
    reloads.rebuild_from_archive(warehouse, build.landing(*archive))
    actual = values(warehouse.read(OBSERVATIONS), "time_period", "source_file_id")
    assert actual == sorted(
        (day, file_id) for day, file_id in expected.items() if file_id
    )
    assert "explode(sequence(" not in "".join(executed)


@pytest.fixture
def crowded(warehouse, tmp_path, monkeypatch, settings):
    """Return a warehouse with 8,000 rates (1,000 per bucket) and tasks limited to a few hundred rows.

    The landing data has one file for C7, which revises its latest rate and removes all but its latest ten.
    """
    monkeypatch.setattr(tasks, "TASK_BYTES", 100_000)
    monkeypatch.setattr(tasks, "LIMITS", dict(zip(tasks.LIMITS, (4000, 40_000, 250))))
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    rate_keys = [(i, ago(age)) for i in range(200) for age in range(40)]
    file = landed_file(
        1,
        "C7",
        ago(0),
        [feed_line("C7", ago(age), 1 if age else 2) for age in range(10)],
    )
    datasets = {
        RATE_SERIES: [build.series(f"C{i}") for i in range(200)],
        OBSERVATIONS: [observation(f"C{i}", day, 1) for i, day in rate_keys],
        schemas.CURRENCIES: [build.currency(i, f"C{i}") for i in range(200)],
        schemas.RATE_HISTORY: [build.history_row(i, day, 1) for i, day in rate_keys],
    }
    for spec, rows in datasets.items():
        path = tmp_path / f"{spec.name}.parquet"
        pq.write_to_dataset(
            build.make_arrow_table(spec, rows),
            path,
            max_rows_per_file=400,
            row_group_size=400,
        )
    build.write_dataset(tmp_path, schemas.LANDING_FILES, [file])
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    return warehouse.adopt(str(tmp_path), *datasets)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Count the rows each task wrote to the DataFrame's input files, using the task number and job ID in each file name."""
    row_counts = Counter()
    for file in df.inputFiles():
        task_id = re.search(r"part-\d+-[0-9a-f-]{36}", file)[0]
        row_counts[task_id] += pq.read_metadata(unquote(urlparse(file).path)).num_rows
    return list(row_counts.values())


def assert_written_by_small_tasks(
    warehouse: Warehouse, spec: schemas.TableSpec, n_rows: int
) -> None:
    table = warehouse.table(spec)
    assert table.read().count() == n_rows
    written_df = warehouse.spark.read.parquet(
        f"{table.location}/data", recursiveFileLookup=True
    )
    assert max(count_rows_per_task(written_df)) <= 500


def test_reload_cycle_splits_large_buckets_across_tasks(crowded, run, tmp_path):
    crowded.stage(OBSERVATIONS, crowded.read(OBSERVATIONS)).overwrite()
    cycle.run_reload_cycle(crowded, run, str(tmp_path), [ago(0)])
    assert_written_by_small_tasks(crowded, OBSERVATIONS, 7970)


def test_limit_task_size_keeps_lower_limits_and_restores_session_config(
    spark, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2MB"})
    conf_before = spark.conf.getAll
    with tasks.limit_task_size(spark, 500 * tasks.TASK_BYTES), tasks.limit_task_size(
        spark
    ):
        assert [int(spark.conf.get(name)) for name in tasks.LIMITS] == [
            8 << 20,
            2 << 20,
            500_000,
        ]
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "500"
        )
    assert spark.conf.getAll == conf_before


def read_input_stream(
    warehouse: Warehouse, input_dir, spec: schemas.TableSpec
) -> DataFrame:
    return runner.read_parquet_stream(
        warehouse.spark, str(input_dir / f"{spec.name}.parquet"), spec
    )


def test_streaming_revision_splits_year_partition_across_tasks_without_broadcast(
    crowded, run, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stream_df = read_input_stream(crowded, tmp_path, schemas.LANDING_LINES)
    lines.stream_history_upsert(
        crowded, stream_df, str(tmp_path), lambda: run
    ).awaitTermination()
    history_df = crowded.read(schemas.RATE_HISTORY)
    assert values(history_df, "history_id") == list(range(1, 8001))
    assert values(history_df.filter("rate = 2"), "currency_id") == [7]
    assert (
        max(
            count_rows_per_task(
                history_df.sparkSession.read.parquet(
                    f"{crowded.root}/rate_history/data"
                )
            )
        )
        <= 1000
    )


def test_publishing_stream_splits_both_layers_across_tasks(crowded, run, tmp_path):
    stream_df = read_input_stream(crowded, tmp_path, schemas.LANDING_FILES)
    files.stream_publish_rates(
        crowded, stream_df, str(tmp_path), lambda: run
    ).awaitTermination()
    assert_written_by_small_tasks(crowded, OBSERVATIONS, 7970)
    assert_written_by_small_tasks(crowded, schemas.RATE_HISTORY, 8000)
    assert values(crowded.read(schemas.CURRENCIES), "spot_rate") == [1] * 199 + [2]


def test_sync_of_few_currencies_splits_unmatched_history_across_tasks(crowded, run):
    seed_table(crowded, schemas.CURRENCIES, [build.currency(7, "C7")])
    seed_table(crowded, OBSERVATIONS, [observation("C7", ago(0), 2)])
    assert daily.sync_business(crowded, run)["sync_history"]["rows_updated"] == 1
    assert_written_by_small_tasks(crowded, schemas.RATE_HISTORY, 8000)


def test_single_series_reload_splits_adopted_bucket_across_tasks(crowded):
    landing = build.landing(landed_file(1, "C7", ago(0), [feed_line("C7", ago(0), 2)]))
    reloads.reload_series(crowded, landing, build.series_key_for("C7"), 1)
    assert_written_by_small_tasks(crowded, OBSERVATIONS, 7961)
    assert len(crowded.table(OBSERVATIONS).pointer().folders) == 1


def get_shuffle_partition_counts(key_pattern: str, plans: list[str]) -> set[int]:
    """Return the partition counts of hash shuffles whose leading keys match `key_pattern`."""
    normalized_plans = re.sub(r"#\d+L?", "", "".join(plans))
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key_pattern}[\w, ]*, (\d+)\)", normalized_plans
            ),
        )
    )


def test_file_stream_validation_scales_tasks_with_line_count(
    crowded, tmp_path, executed
):
    file = landed_file(1, "C7", ago(0), [feed_line("C7", ago(0), 2)] * 10_000)
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    files.stream_ingest(
        crowded,
        read_input_stream(crowded, tmp_path, schemas.LANDING_FILES),
        str(tmp_path),
    ).awaitTermination()
    assert values(crowded.read(reloads.REJECTED_FILES), "repeated_lines") == [9999]
    assert get_shuffle_partition_counts(
        "file_id, currency, line_key, time_period", executed
    ) == {13}


def test_period_replay_splits_bucket_across_tasks_and_preserves_other_dates(crowded):
    file = landed_file(
        1,
        "C7",
        ago(0),
        [feed_line("C7", ago(3), 2)],
        start_period=ago(5),
        end_period=ago(2),
    )
    reloads.replay_periods(crowded, build.landing(file))
    assert_written_by_small_tasks(crowded, OBSERVATIONS, 7997)
    actual = values(
        crowded.read(OBSERVATIONS).filter("currency = 'C7'"), "time_period", "obs_value"
    )
    assert actual[-4:] == [(ago(6), 1), (ago(3), 2), (ago(1), 1), (ago(0), 1)]


def test_onboarding_splits_new_series_bucket_across_tasks(crowded, run, tmp_path):
    file = landed_file(1, "NEW", ago(0), [feed_line("NEW", ago(0), 4)])
    build.write_dataset(tmp_path, schemas.LANDING_FILES, [file])
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    seed_table(crowded, schemas.SERIES_CATALOG, [{"currency": "NEW"}])
    requests_df = build.make_df(
        schemas.SETUP_REQUESTS,
        [{"currency": "NEW", "series_key": build.series_key_for("NEW")}],
    )
    assert values(
        onboarding.onboard(crowded, run, requests_df, str(tmp_path)),
        "currency",
        "spot_rate",
    ) == [("NEW", 4)]
    assert_written_by_small_tasks(crowded, OBSERVATIONS, 8001)


def test_large_materialized_micro_batch_is_read_in_small_partitions(crowded, tmp_path):
    file = landed_file(
        1, "C7", ago(0), [feed_line("C7", ago(age), age) for age in range(4000)]
    )
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    stream_df = read_input_stream(crowded, tmp_path, schemas.LANDING_LINES)
    partition_sizes = []

    def record_partition_sizes(batch: runner.MicroBatch) -> None:
        partition_ids_df = scratch.materialize(batch.rows).selectExpr(
            "spark_partition_id() as task"
        )
        partition_sizes.extend(
            values(partition_ids_df.groupBy("task").count(), "count")
        )

    runner.start_stream(
        crowded, "weighed", stream_df, record_partition_sizes
    ).awaitTermination()
    assert sum(partition_sizes) == 4001 and max(partition_sizes) <= 500


def test_replaced_rates_in_large_table_are_filtered_before_any_shuffle(
    crowded, executed, settings
):
    keys_df = build.make_df(
        "series_key string", [(build.series_key_for(f"C{i}"),) for i in range(1, 200)]
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    staged = crowded.table(OBSERVATIONS).stage_without(keys_df)
    (plan,) = (plan for plan in executed if "_matched" in plan)
    assert (
        comparing.count_shuffles_above(
            "FileScan.*observations", plan[plan.index("BroadcastHashJoin") :]
        )
        == 0
    )
    assert values(staged.rows, "currency") == ["C0"] * 40


@pytest.mark.parametrize(
    ("since", "parses", "rate"),
    [("nothing", 0, 2), ("copy freed", 1, 2), ("new file", 1, 3)],
)
def test_restart_reparses_only_when_necessary(
    warehouse, run, tmp_path, executed, since, parses, rate
):
    def write_landing_files(*rates: int) -> None:
        landed_files = [
            landed_file(value, "AAA", ago(0), [feed_line("AAA", ago(0), value)])
            for value in rates
        ]
        build.write_dataset(tmp_path, schemas.LANDING_FILES, landed_files)
        build.write_dataset(
            tmp_path, schemas.LANDING_LINES, build.make_landing_lines(landed_files)
        )

    seed_table(warehouse, RATE_SERIES, [build.series("AAA")])
    write_landing_files(2)
    failing_warehouse = replace(
        warehouse, listener=restart_drill.inject_failure_at("staged", OBSERVATIONS.name)
    )
    with pytest.raises(restart_drill.Stopped), (
        scratch.scratch_scope() if since == "copy freed" else nullcontext()
    ):
        daily.load_rates(failing_warehouse, run, str(tmp_path))
    if since == "new file":
        write_landing_files(2, 3)
    executed.clear()
    assert daily.load_rates(warehouse, run, str(tmp_path)).keys() == {
        "reload",
        "snapshot",
    }
    assert "".join(executed).count("from_csv(") == parses
    assert values(warehouse.read(OBSERVATIONS), "obs_value") == [rate]


def test_profiling_scales_tasks_with_line_count(crowded, executed):
    file = landed_file(
        1,
        "C7",
        ago(0),
        [feed_line("C7", ago(age % 9000), age) for age in range(10_000)],
    )
    profile_df = rate_files.profile_rate_files(build.landing(file).lines)
    assert values(profile_df, "n_rows", "n_repeated", "median_value") == [
        (10_000, 1000, 4999.5)
    ]
    assert get_shuffle_partition_counts(
        "file_id, series_key, time_period", executed
    ) == {13}


def test_cold_start_splits_initial_load_of_both_layers_across_tasks(
    spark, crowded, run, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    codes = [f"C{i}" for i in range(200)]
    landed_files = [
        landed_file(
            i, code, ago(0), [feed_line(code, ago(age), 2) for age in range(40)]
        )
        for i, code in enumerate(codes)
    ]
    build.write_dataset(tmp_path, schemas.LANDING_FILES, landed_files)
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines(landed_files)
    )
    new_warehouse = Warehouse(spark, str(tmp_path / "new")).adopt(
        str(tmp_path), RATE_SERIES, schemas.CURRENCIES
    )
    assert (
        daily.cold_start(new_warehouse, run, str(tmp_path))["publish"]["rows_updated"]
        == 200
    )
    assert_written_by_small_tasks(new_warehouse, OBSERVATIONS, 8000)
    assert_written_by_small_tasks(new_warehouse, schemas.RATE_HISTORY, 8000)


def test_live_tariffs_size_estimate_includes_retained_points(crowded, executed):
    tariffs.update_live_tariffs(crowded, crowded.read(OBSERVATIONS))
    executed.clear()
    tariffs.update_live_tariffs(
        crowded, build.make_df(OBSERVATIONS, [observation("C7", ago(-1), 1)])
    )
    (retained_rows_plan,) = (plan for plan in executed if "_matched" in plan)
    assert "SortMergeJoin" not in retained_rows_plan
    live_df = crowded.read(tariffs.LIVE_TARIFFS)
    assert values(live_df, "nb_points_90d") == [40] * 199 + [41]
    assert max(count_rows_per_task(live_df)) <= 100


@pytest.mark.parametrize(("n_lines", "n_tasks"), [(200, 11), (10_000, 24)])
def test_streaming_upsert_scales_tasks_with_input_and_history_size(
    crowded, run, tmp_path, executed, n_lines, n_tasks
):
    file = landed_file(
        1, "C7", ago(0), [feed_line("C7", ago(0), rate + 1) for rate in range(n_lines)]
    )
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    stream_df = read_input_stream(crowded, tmp_path, schemas.LANDING_LINES)
    lines.stream_history_upsert(
        crowded, stream_df, str(tmp_path), lambda: run
    ).awaitTermination()
    merge_plans = [plan for plan in executed if "stored_history_id" in plan]
    assert get_shuffle_partition_counts(
        "(?:currency|currency_id|_lane)", merge_plans
    ) == {n_tasks}
    assert values(crowded.read(schemas.RATE_HISTORY), "rate") == [1] * 7999 + [n_lines]


def test_publishing_stream_scales_load_and_merge_tasks_with_rate_count(
    crowded, run, tmp_path, executed
):
    landed_files = [
        landed_file(
            i, f"C{i}", ago(0), [feed_line(f"C{i}", ago(-age), 2) for age in range(50)]
        )
        for i in range(200)
    ]
    build.write_dataset(tmp_path, schemas.LANDING_FILES, landed_files)
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines(landed_files)
    )
    stream_df = read_input_stream(crowded, tmp_path, schemas.LANDING_FILES)
    later_run = replace(run, today=ago(-49))
    files.stream_publish_rates(
        crowded, stream_df, str(tmp_path), lambda: later_run
    ).awaitTermination()
    load_plan, merge_plan = (plan for plan in executed if "row_number()" in plan)
    assert min(get_shuffle_partition_counts("_lane", [load_plan])) > 13
    assert get_shuffle_partition_counts(
        "currency_id, valid_from",
        [plan for plan in executed if "AS is_anomaly" in plan],
    ) == {24}
    assert min(get_shuffle_partition_counts("_lane", [merge_plan])) >= 13
    assert (
        values(crowded.read(schemas.RATE_HISTORY), "rate") == [1] * 7800 + [2] * 10_000
    )
    assert values(crowded.read(schemas.CURRENCIES), "spot_rate") == [2] * 200


def test_publishing_one_currency_scales_tasks_with_full_history_size(
    crowded, run, executed
):
    seed_table(crowded, schemas.CURRENCIES, [build.currency(7, "C7")])
    assert publishing.publish_if_clean(crowded, run, ALL_DATES)["rows_updated"] == 1
    assert get_shuffle_partition_counts("currency_id, rate_date", executed) == {21}
    assert get_shuffle_partition_counts(
        "currency_id", [plan for plan in executed if "dense_rank" in plan]
    ) == {11}
    assert values(crowded.read(schemas.CURRENCIES), "spot_rate", "tariff_rate") == [
        (1, 1)
    ]


def test_small_replay_scales_tasks_with_existing_observations(crowded, executed):
    landed_files = [
        landed_file(
            i, code, ago(0), [feed_line(code, day, 2)], start_period=day, end_period=day
        )
        for i, (code, day) in enumerate([("C0", ago(39)), ("C99", ago(0))])
    ]
    assert (
        reloads.replay_periods(crowded, build.landing(*landed_files))["files_sound"]
        == 2
    )
    assert get_shuffle_partition_counts("currency, time_period", executed) == {11}
    assert values(crowded.read(OBSERVATIONS), "obs_value") == [1] * 7998 + [2] * 2


def test_onboarding_scales_merge_and_audit_tasks_with_history_size(
    crowded, run, tmp_path, executed
):
    file = landed_file(
        1, "NEW", ago(0), [feed_line("NEW", ago(age), 4) for age in range(2000)]
    )
    build.write_dataset(tmp_path, schemas.LANDING_FILES, [file])
    build.write_dataset(
        tmp_path, schemas.LANDING_LINES, build.make_landing_lines([file])
    )
    seed_table(crowded, schemas.SERIES_CATALOG, [{"currency": "NEW"}])
    requests_df = build.make_df(
        schemas.SETUP_REQUESTS,
        [{"currency": "NEW", "series_key": build.series_key_for("NEW")}],
    )
    onboarded_df = onboarding.onboard(crowded, run, requests_df, str(tmp_path))
    assert get_shuffle_partition_counts("currency_id, valid_from", executed) == {24}
    assert get_shuffle_partition_counts("currency_id, rate_date", executed) == {26}
    assert values(onboarded_df, "history_rows", "anomalies_left", "spot_rate") == [
        (2000, 0, 4)
    ]


def test_live_tariffs_scale_tasks_with_incoming_and_retained_points(crowded, executed):
    batch_df = crowded.read(OBSERVATIONS).coalesce(1)
    for n_tasks in (11, 21):
        executed.clear()
        tariffs.update_live_tariffs(crowded, batch_df)
        (tariff_plan,) = (plan for plan in executed if "dense_rank" in plan)
        assert get_shuffle_partition_counts("currency", [tariff_plan]) == {n_tasks}
        assert "Coalesce 1" not in tariff_plan
        assert (
            values(crowded.read(tariffs.LIVE_TARIFFS), "tariff_rate", "nb_points_90d")
            == [(1, 40)] * 200
        )
