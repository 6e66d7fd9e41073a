"""Tests for streaming jobs: late-arriving data, checkpoint recovery and micro-batch replay after a failure."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratemill import Warehouse
from ratemill.operators.source_rates import series_tariff_rates
from ratemill.plans.reloads import REJECTED_FEED_LINES, REJECTED_FILES
from ratemill.plans.restart_drill import Stopped, inject_failure_at
from ratemill.plans.writing import run_concurrently
from ratemill.schemas import (
    CURRENCIES,
    LANDING_FILES,
    LANDING_LINES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
)
from ratemill.streaming import files, lines, tariffs
from ratemill.streaming.runner import read_parquet_stream
from tests import builders as build
from tests.builders import (
    ago,
    feed_line,
    series_key_for,
    landed_file,
    make_landing_lines,
    observation,
    seed_table,
    values,
)

# The third file is the newest by date, but its last lines are deliberately corrupted for the test.
OLD_FILE = landed_file(
    9, "AAA", ago(2), [feed_line("AAA", ago(3), 1), feed_line("AAA", ago(2), 1)]
)
NEW = landed_file(
    2, "AAA", ago(1), [feed_line("AAA", ago(2), 2), feed_line("AAA", ago(1), None)]
)
INVALID_FILE = landed_file(
    3,
    "AAA",
    ago(0),
    [feed_line("AAA", ago(5), 4), feed_line("AAA", ago(4), 10**6), "cut"],
)
OLD_FILE["landed_at"] = NEW["landed_at"]


@pytest.fixture
def folder(warehouse, tmp_path):
    seed_table(warehouse, RATE_SERIES, [build.series("AAA")])
    seed_table(warehouse, CURRENCIES, [build.currency(1, "AAA")])
    build.write_dataset(tmp_path, LANDING_FILES, [OLD_FILE, NEW, INVALID_FILE])
    build.write_dataset(
        tmp_path, LANDING_LINES, make_landing_lines([OLD_FILE, NEW, INVALID_FILE])
    )
    return str(tmp_path)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to the input directory and runs a stream over all available data.

    If `fail_after` names a table, the stream first fails right after committing it, forcing a batch replay.
    """
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def run_stream(start_stream, spec, rows, *args, fail_after=None):
        pq.write_table(
            build.make_arrow_table(spec, rows),
            input_dir / f"{next(file_counter)}.parquet",
        )
        stream_df = read_parquet_stream(spark, str(input_dir), spec, files_per_batch=1)
        if fail_after:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_stream(
                    replace(
                        warehouse, listener=inject_failure_at("committed", fail_after)
                    ),
                    stream_df,
                    *args,
                ).awaitTermination()
        stream = start_stream(warehouse, stream_df, *args)
        stream.awaitTermination()
        return stream

    return run_stream


def test_late_or_invalid_file_does_not_overwrite_latest_valid_file(
    warehouse, folder, deliver
):
    seed_table(
        warehouse,
        OBSERVATIONS,
        [observation("AAA", ago(9), 7), observation("KEPT", ago(9), 7)],
    )
    deliver(
        files.stream_ingest, LANDING_FILES, [NEW], folder, fail_after="observations"
    )
    deliver(files.stream_ingest, LANDING_FILES, [OLD_FILE, INVALID_FILE, NEW], folder)
    deliver(files.stream_ingest, LANDING_FILES, [], folder)
    assert values(
        warehouse.read(OBSERVATIONS), "currency", "time_period", "source_file_id"
    ) == [
        ("AAA", ago(2), 2),
        ("AAA", ago(1), 2),
        ("KEPT", ago(9), None),
    ]
    assert values(warehouse.read(REJECTED_FILES), "file_id", "reason") == [
        (3, "BAD_LINES")
    ]


def test_batches_after_the_first_prune_partitions_by_series(warehouse, folder, deliver):
    observations_df = build.make_df(
        OBSERVATIONS,
        [observation(code, ago(9), 7) for code in ("AAA", "BBB", "CCC", "DDD")],
    )
    warehouse.stage(OBSERVATIONS, observations_df).overwrite()
    (target_partition,) = warehouse.table(OBSERVATIONS).partitions_of(
        observations_df.filter("currency = 'AAA'")
    )
    deliver(files.stream_ingest, LANDING_FILES, [], folder)
    build.corrupt_other_partitions(warehouse, OBSERVATIONS, target_partition)
    deliver(files.stream_ingest, LANDING_FILES, [NEW], folder)
    assert (
        warehouse.table(OBSERVATIONS)
        .read(partitions=[target_partition])
        .filter("source_file_id = 2")
        .count()
        == 2
    )


def test_state_store_deduplicates_redelivered_and_replayed_files(
    warehouse, folder, deliver
):
    commits = []
    warehouse.followers.append(commits.append)
    deliver(
        files.stream_ingest, LANDING_FILES, [NEW], folder, fail_after="observations"
    )
    pipeline = deliver(files.stream_ingest, LANDING_FILES, [NEW], folder)
    assert commits.count("observations") == 1
    (state_operator,) = pipeline.queries[-1].lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_single_file_batch_write_size_does_not_scale_with_table_size(spark, tmp_path):
    file = landed_file(
        1, "C7", ago(0), [feed_line("C7", ago(age), 2) for age in range(100)]
    )
    build.write_dataset(tmp_path, LANDING_FILES, [file])
    build.write_dataset(tmp_path, LANDING_LINES, make_landing_lines([file]))

    def measure_bytes_written(n_series: int) -> int:
        warehouse = Warehouse(spark, str(tmp_path / str(n_series)), bucket_bytes=80_000)
        rates_df = tables[n_series]
        warehouse.stage(RATE_SERIES, rates_df.dropDuplicates(["currency"])).overwrite()
        warehouse.stage(OBSERVATIONS, rates_df).overwrite()
        sizes_before = build.get_stored_file_sizes(warehouse)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "landing_files.parquet"), LANDING_FILES
        )
        files.stream_ingest(warehouse, stream_df, str(tmp_path)).awaitTermination()
        assert warehouse.read(OBSERVATIONS).filter("source_file_id = 1").count() == 100
        return sum(
            size
            for path, size in build.get_stored_file_sizes(warehouse).items()
            if path not in sizes_before
        )

    tables = {n_series: build.generate_rates(n_series, 100) for n_series in (500, 5000)}
    small_table_bytes, large_table_bytes = run_concurrently(
        spark, *(partial(measure_bytes_written, n_series) for n_series in tables)
    )
    assert large_table_bytes < 1.5 * small_table_bytes


def test_running_pipeline_publishes_rates_from_raw_files(warehouse, tmp_path, run):
    def write_and_process(file: dict) -> None:
        (landing_dir / ".draft").write_text("\r\n".join(file["lines"]))
        (landing_dir / ".draft").rename(landing_dir / file["file_name"])
        pipeline.processAllAvailable()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    seed_table(warehouse, RATE_SERIES, [build.series("AAA")])
    seed_table(warehouse, CURRENCIES, [build.currency(1, "AAA")])
    pipeline = files.stream_downloads(
        warehouse, str(landing_dir), lambda: run, every="200 milliseconds"
    )
    try:
        write_and_process(NEW)
        assert values(warehouse.read(CURRENCIES), "spot_rate") == [2]
        write_and_process(INVALID_FILE | {"lines": []})
        assert warehouse.table(OBSERVATIONS).is_empty()
    finally:
        pipeline.stop()
    assert not any(query.isActive for query in pipeline.queries)


def test_batch_is_published_only_if_audit_passes(warehouse, folder, deliver, run):
    deliver(
        files.stream_publish_rates,
        LANDING_FILES,
        [OLD_FILE],
        folder,
        lambda: run,
        fail_after="rate_history",
    )
    deliver(files.stream_publish_rates, LANDING_FILES, [NEW], folder, lambda: run)
    empty_file = landed_file(4, "AAA", ago(0), [])
    deliver(
        files.stream_publish_rates, LANDING_FILES, [empty_file], folder, lambda: run
    )
    assert values(
        warehouse.read(files.PUBLISH_LOG),
        "batch_id",
        "outcome",
        "rows_updated",
        "anomaly_count",
    ) == [
        (0, "PUBLISHED", 1, 0),
        (1, "PUBLISHED", 1, 0),
        (2, "SKIPPED", 0, 1),
    ]
    assert values(warehouse.read(CURRENCIES), "spot_rate", "inverse_rate") == [
        (2, Decimal("0.5"))
    ]


def test_history_upsert_keeps_rate_from_latest_file_per_date(
    warehouse, folder, deliver
):
    seed_table(
        warehouse,
        RATE_HISTORY,
        [build.history_row(1, ago(2), 8), build.history_row(1, ago(1), 8)],
    )
    deliver(
        lines.stream_history_upsert, LANDING_LINES, make_landing_lines([NEW]), folder
    )
    deliver(
        lines.stream_history_upsert,
        LANDING_LINES,
        make_landing_lines([OLD_FILE, INVALID_FILE]),
        folder,
        fail_after="rate_history",
    )
    assert values(
        warehouse.read(RATE_HISTORY).selectExpr(
            "date(valid_from)", "rate", "least(history_id, 3)"
        )
    ) == [
        (ago(5), 4, 3),
        (ago(3), 1, 3),
        (ago(2), 2, 1),
        (ago(1), 8, 2),
    ]
    assert values(warehouse.read(REJECTED_FEED_LINES), "line_no", "reason") == [
        (3, "OVERFLOW"),
        (4, "MALFORMED"),
    ]


def test_last_rate_is_not_overwritten_by_older_file(warehouse, folder, deliver):
    deliver(
        lines.stream_last_rate,
        LANDING_LINES,
        make_landing_lines([NEW]),
        folder,
        fail_after="last_rates",
    )
    deliver(
        lines.stream_last_rate,
        LANDING_LINES,
        make_landing_lines([OLD_FILE, INVALID_FILE]),
        folder,
    )
    assert values(warehouse.read(lines.LAST_RATES), *lines.LAST_RATES.names) == [
        (series_key_for("AAA"), ago(2), 2, 2)
    ]


def test_replayed_batch_is_not_double_counted(warehouse, folder, deliver):
    deliver(
        lines.stream_feed_health,
        LANDING_LINES,
        make_landing_lines([NEW, INVALID_FILE]),
        folder,
    )
    deliver(
        lines.stream_feed_health,
        LANDING_LINES,
        make_landing_lines([OLD_FILE]),
        folder,
        fail_after="feed_health",
    )
    assert values(warehouse.read(lines.FEED_HEALTH)) == [
        (datetime(2026, 2, 26, 17), 4, 0, 1, 2, ago(1)),
        (datetime(2026, 2, 27, 17), 3, 1, 0, 0, ago(4)),
    ]


def test_live_tariffs_match_batch_result_and_retain_one_window_of_state(
    warehouse, deliver
):
    rows = [
        observation("AAA", ago(age), 1 + age, rate_daily_id=age) for age in range(200)
    ]
    revision = observation("AAA", ago(3), 1000, rate_daily_id=500)
    deliver(
        tariffs.stream_tariff_rates,
        OBSERVATIONS,
        [*rows[60:], observation("ENDED", ago(900), 5)],
    )
    deliver(
        tariffs.stream_tariff_rates,
        OBSERVATIONS,
        [*rows[:60:2], revision],
        fail_after="live_tariffs",
    )
    deliver(tariffs.stream_tariff_rates, OBSERVATIONS, rows[1:60:2])

    final_rows = [*rows[:3], revision, *rows[4:], observation("ENDED", ago(900), 5)]
    live_df = warehouse.read(tariffs.LIVE_TARIFFS)
    columns = tariffs.LIVE_TARIFFS.names
    assert values(live_df, *columns) == values(
        series_tariff_rates(build.make_df(OBSERVATIONS, final_rows)), *columns
    )
    assert values(live_df.selectExpr("size(points) as remembered"), "remembered") == [
        1,
        90,
    ]


@pytest.mark.parametrize(
    ("start", "table", "columns", "expected"),
    [
        (
            lines.stream_last_rate,
            lines.LAST_RATES,
            ["last_rate_value", "source_file_id"],
            [(2, 2)],
        ),
        (
            lines.stream_feed_health,
            lines.FEED_HEALTH,
            ["data_lines", "empty_values"],
            [(4, 1)],
        ),
        (
            lines.stream_history_upsert,
            RATE_HISTORY,
            ["rate", "source_file_id"],
            [(1, 9), (2, 2)],
        ),
    ],
)
def test_lines_are_deferred_until_file_metadata_arrives(
    spark, warehouse, tmp_path, start, table, columns, expected
):
    def register_file(file: dict) -> None:
        pq.write_to_dataset(
            build.make_arrow_table(LANDING_FILES, [file]),
            tmp_path / "landing_files.parquet",
        )

    def register_file_and_fail_on_commit(event: str, name: str) -> None:
        if (event, name) == ("committed", table.name):
            register_file(NEW)
            raise Stopped(name)

    def run_stream(target_warehouse) -> None:
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), LANDING_LINES)
        start(target_warehouse, stream_df, str(tmp_path)).awaitTermination()

    seed_table(warehouse, CURRENCIES, [build.currency(1, "AAA")])
    register_file(OLD_FILE)
    pq.write_to_dataset(
        build.make_arrow_table(LANDING_LINES, make_landing_lines([OLD_FILE, NEW])),
        tmp_path / "inbox",
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream(replace(warehouse, listener=register_file_and_fail_on_commit))
    # The failed batch is replayed, then the file's metadata row alone triggers a batch for its deferred lines.
    run_stream(warehouse)
    assert values(warehouse.read(table), *columns) == expected
