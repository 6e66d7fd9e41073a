"""Tests for profiling CSV files on disk and tables with arbitrary schemas."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ratemill.plans.reports import PROFILE_COLUMNS, profile_folder
from ratemill.profiling import records, tables
from ratemill.profiling.column_types import detect_datetimes
from ratemill.profiling.csv_files import CsvFiles
from ratemill.profiling.records import find_duplicate_records
from ratemill.profiling.typed_files import cast_cells, typed_duplicates, typed_records
from ratemill.schemas import EXPORT_LINES
from tests.builders import make_df, values

# Synthetic price sheet with one malformed row (too few fields) and one duplicate row.
SAMPLE_CSV = """id,"rate, %",day,Update Time,ok,ok
1,1.50,2026-01-02,1/2/2026 1:30 PM,true,
2, 1.5 ,NA,13.01.2026,TRUE,x
ragged
3,4.5,2026-01-04,2026-01-05,false,y
3,4.5,2026-01-04,2026-01-05,false,y
"""


def make_single_csv_file(lines: list[str], **options) -> CsvFiles:
    return CsvFiles.from_lines(
        make_df(EXPORT_LINES, [("a.csv", *line) for line in enumerate(lines, start=1)]),
        **options,
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "sheet.csv").write_text(SAMPLE_CSV)
    (tmp_path / "header only.csv").write_text("a\n")
    (tmp_path / "notes.txt").write_text("not,profiled\n")
    return str(tmp_path)


def test_profile_folder_writes_all_reports(warehouse, folder):
    assert profile_folder(warehouse, folder)["files"] == 2
    assert values(
        warehouse.read("profile_overview"),
        "n_rows",
        "n_skipped",
        "n_duplicates",
        "size_mib",
    ) == [
        (0, 0, 0, 2 / 2**20),
        (4, 1, 1, len(SAMPLE_CSV) / 2**20),
    ]
    assert values(
        warehouse.read(PROFILE_COLUMNS),
        "position",
        "column_type",
        "n_missing",
        "n_distinct",
    ) == [
        (1, "boolean", 0, 0),
        (1, "number", 0, 3),
        (2, "number", 0, 2),
        (3, "date", 1, 3),
        (4, "timestamp", 0, 3),
        (5, "boolean", 0, 2),
        (6, "text", 1, 3),
    ]
    assert values(warehouse.read("profile_numbers"), "column_name", "median_value") == [
        ("rate, %", 3)
    ]
    assert values(warehouse.read("profile_dates"), "median_at") == [
        datetime(2026, 1, 4),
        datetime(2026, 1, 5),
    ]
    assert values(
        warehouse.read("profile_previews").filter("section = 'duplicates'"), "line_no"
    ) == [6]


def test_reads_file_with_inferred_schema(spark, folder):
    typed_df = typed_records(CsvFiles.read(spark, folder), "sheet.csv")
    assert typed_df.columns == ["id", "rate, %", "day", "Update Time", "ok_5", "ok_6"]
    assert values(typed_df)[:2] == [
        (1, 1.5, date(2026, 1, 2), datetime(2026, 1, 2, 13, 30), True, None),
        (2, 1.5, None, datetime(2026, 1, 13), True, "x"),
    ]


def test_duplicates_are_detected_on_typed_values(spark):
    files = make_single_csv_file(
        [
            "rate,date,note",
            "1.50,2026/1/2,",
            "1.5,1/2/2026 12:00 AM,NA",
            "1.5,2026/1/2,x",
            "-0,,",
            "0,,",
        ]
    )
    assert values(
        cast_cells(files).filter("is_duplicate and position = 1"), "line_no"
    ) == [3, 6]
    assert values(typed_duplicates(files, "a.csv")) == [
        (0, None, None),
        (1.5, datetime(2026, 1, 2), None),
    ]


def test_datetime_named_column_is_converted_when_at_least_80_percent_parses(spark):
    lines = ["eight_date,seven_date,TIME_FORMAT,note"]
    lines += [
        f"{'1/2/2026' if n < 8 else 'soon'},{'1/2/2026' if n < 7 else 'soon'},P1D,1/2/2026"
        for n in range(10)
    ]
    files = make_single_csv_file(lines)
    assert values(detect_datetimes(files), "position", "converted") == [
        (1, True),
        (2, False),
        (3, False),
        (4, None),
    ]


def test_duplicates_are_numbered_across_file_blocks(spark):
    lines = ["n", *(str(line_no % 3 or line_no) for line_no in range(2, 40))]
    files = make_single_csv_file(lines, block_lines=4)
    occurrences = [
        (n, lines.index(line) + 1, lines[:n].count(line))
        for n, line in enumerate(lines, start=1)
    ]
    assert values(find_duplicate_records(files).drop("file_name")) == [
        row for row in occurrences if row[2] > 1
    ]


def test_profiles_table_with_arbitrary_schema(spark):
    schema = "`a b.c` int, pos string, tags array<string>"
    df = make_df(
        schema,
        [
            (1, "", ["a, b"]),
            (1, "x", ["a", "b"]),
            (1, "x", ["a", "b"]),
            (None, "X", None),
        ],
    )
    exact_counts = values(
        tables.profile_columns(df), "column_name", "n_missing", "n_distinct"
    )
    assert (
        exact_counts
        == values(tables.estimate_distinct(df))
        == [("a b.c", 1, 2), ("pos", 0, 3), ("tags", 1, 3)]
    )
    assert values(tables.find_duplicate_rows(df)) == [(1, "x", ["a", "b"], 1)]
    assert values(tables.table_overview(df)) == [(3, 4, 1, True)]
    assert values(
        tables.profile_numbers(df), "column_name", "complete_rate", "sd_value"
    ) == [("a b.c", 0.75, 0)]
    assert tables.profile_dates(df).isEmpty()
    empty_profile_df = tables.profile_columns(make_df(schema, []))
    assert (
        values(empty_profile_df, "n_rows", "pct_missing", "n_distinct")
        == [(0, None, 0)] * 3
    )


def test_duplicates_do_not_change_approx_distinct_count(spark):
    unique_df = spark.range(60_000, numPartitions=1)
    duplicated_df = unique_df.union(unique_df).repartition(5)
    estimates = [
        values(tables.estimate_distinct(df), "approx_distinct")
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1] == [pytest.approx(60_000, rel=0.03)]


def test_only_records_with_duplicate_hashes_are_compared(spark, monkeypatch):
    candidate_counts = []
    original_repeats = records.repeats

    def repeats_spy(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_repeats(candidates_df)

    monkeypatch.setattr(records, "repeats", repeats_spy)
    files = make_single_csv_file(
        ["a,b", *(f"{number},x" for number in range(2000)), "7,x", "7.0,x"],
        block_lines=500,
    )
    result_df = cast_cells(files).filter("position = 1")
    assert values(result_df, "line_no", "is_duplicate") == [
        (line, line > 2001) for line in range(2, 2004)
    ]
    assert 3 <= candidate_counts[0] < 40


def test_hash_collisions_are_not_flagged_as_duplicates(spark):
    # xxhash64 skips null cells, so these records all have the same hash.
    records_df = make_single_csv_file(["a,b", "1,", ",1", "1,NA"]).records
    assert (
        len(
            set(
                values(records_df.select(F.xxhash64("cells").alias("digest")), "digest")
            )
        )
        == 1
    )
    assert values(records.flag_duplicates(records_df), "line_no", "is_duplicate") == [
        (2, False),
        (3, False),
        (4, True),
    ]
    assert records.flag_duplicates(make_single_csv_file(["a,b"]).records).isEmpty()
