"""Tests for warehouse table commits, constraints and scratch storage."""

from datetime import date

import pytest
from pyspark import TaskContext

from ratemill import Period, Warehouse
from ratemill.operators.ids import assign_ids
from ratemill.plans.writing import ConstraintViolation, append_checked, run_concurrently
from ratemill.schemas import OBSERVATIONS, RATE_SERIES, SERIES_CATALOG, TableSpec
from ratemill.sources import files
from ratemill.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tests.builders import ago, make_df, observation, series, seed_table, values

NOTES = TableSpec(
    "notes", "topic string, day date, text string", bucketed_by="topic", dated_by="day"
)
ENTRIES = TableSpec(
    "entries",
    "entry_id bigint, day date, text string",
    numbered_by="entry_id",
    dated_by="day",
)
DAY = date(2026, 1, 1)


def make_notes_df(*pairs: tuple[str, str]):
    return make_df(NOTES, [(topic, DAY, text) for topic, text in pairs])


def test_staged_rows_are_invisible_until_committed(warehouse):
    assert warehouse.read(NOTES).columns == NOTES.names
    warehouse.stage(NOTES, make_notes_df(("a", "old"))).overwrite()
    pre_commit_df = warehouse.read(NOTES)
    staged = warehouse.stage(NOTES, make_notes_df(("a", "new")))
    assert values(warehouse.read(NOTES), "text") == ["old"]
    staged.overwrite()
    assert values(warehouse.read(NOTES), "text") == ["new"]
    assert values(pre_commit_df, "text") == ["old"]


def test_task_retry_during_write_does_not_drop_or_duplicate_rows(
    spark, warehouse, many_blocks
):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise OSError("Executor lost")

    df = assign_ids(spark.range(50_000), "new_id", ["id"], after=0)
    warehouse.stage("numbers", df.mapInArrow(fail_first_attempt, df.schema)).overwrite()
    assert values(warehouse.read("numbers")) == values(df)


def test_upsert_and_replace_only_affect_matching_keys(warehouse):
    seed_table(warehouse, NOTES, [(topic, DAY, "adopted") for topic in "abcd"])
    warehouse.stage(NOTES, make_notes_df(("a", "first"))).upsert("topic")
    warehouse.stage(NOTES, make_notes_df(("a", "second"), ("e", "second"))).upsert(
        "topic"
    )
    warehouse.stage(NOTES, make_notes_df()).replace(
        make_df("topic string", [("b",), ("c",)])
    )
    warehouse.stage(NOTES, make_notes_df(("b", "again"))).append()
    warehouse.stage(NOTES, make_notes_df(("e", "third"))).upsert("topic", "day")
    expected = [("a", "second"), ("b", "again"), ("d", "adopted"), ("e", "third")]
    assert values(warehouse.read(NOTES), "topic", "text") == expected
    assert values(warehouse.read("notes"), "topic", "text") == expected


def test_repeated_upserts_keep_single_scan_plan_and_do_not_rewrite_other_partitions(
    warehouse, capsys
):
    table = warehouse.table(ENTRIES)
    table.stage(
        make_df(ENTRIES, [(7, date(2020, 1, 1), "old"), (0, DAY, "first")])
    ).overwrite()
    untouched_files = {
        path for path in table.read().inputFiles() if "part=2020" in path
    }
    for i in range(30):
        table.stage(make_df(ENTRIES, [(i % 3, DAY, str(i))])).upsert(
            "entry_id", "day", label=str(i)
        )
    assert values(table.read(), "text") == ["27", "28", "29", "old"]
    assert (table.pointer().label, table.last_id()) == ("29", 7)
    assert (
        untouched_files
        and untouched_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 3
    )
    table.read(Period(DAY)).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_written_rows_are_sorted_by_year_currency_and_date(warehouse):
    rows = [
        observation(code, ago(age), 1, series_key="k")
        for age in (0, 400, 1, 401)
        for code in ("BBB", "AAA")
    ]
    (path,) = warehouse.stage(
        OBSERVATIONS, make_df(OBSERVATIONS, rows)
    ).rows.inputFiles()
    actual = [
        tuple(row)
        for row in warehouse.spark.read.parquet(path)[
            "year", "currency", "time_period"
        ].collect()
    ]
    assert len(actual) == len(rows) and actual == sorted(actual)


def test_each_commit_records_max_id(warehouse):
    seed_table(warehouse, ENTRIES, [(40, DAY, "adopted")])
    warehouse.stage(ENTRIES, make_df(ENTRIES, [(5, DAY, "lower")])).append()
    assert warehouse.table(ENTRIES).pointer().last_id == 40
    warehouse.stage(ENTRIES, make_df(ENTRIES, [(41, DAY, "higher")])).append()
    assert warehouse.table(ENTRIES).pointer().last_id == 41


def test_pointer_file_is_replaced_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./tables", tmp_path.as_uri()
    )
    for content in ("first", "second"):
        files.replace_json(spark, "viewfs://tests/tables/current.json", content)
        assert files.read_json(spark, "viewfs://tests/tables/current.json") == content


def test_read_prunes_years_outside_period(warehouse):
    warehouse.stage(
        NOTES,
        make_df(
            NOTES, [("a", date(year, 6, 1), str(year)) for year in range(2020, 2026)]
        ),
    ).append()
    assert values(
        warehouse.read(NOTES, Period(date(2022, 12, 31), date(2023, 1, 1))), "text"
    ) == ["2022", "2023"]


def test_table_location_can_be_overridden(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "root"),
        locations={"notes": str(tmp_path / "other place")},
    )
    warehouse.stage(NOTES, make_notes_df(("a", "text"))).append()
    assert values(warehouse.read(NOTES), "text") == ["text"]
    assert warehouse.table_names() == ["notes"]
    assert not (tmp_path / "root").exists()


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        (series("AAA", rate_series_id=3), "REPEATED currency"),
        (series("BBB", rate_series_id=3), "REPEATED currency"),
        (series("CCC", rate_series_id=1), "REPEATED rate_series_id"),
        (series("ZZZ", rate_series_id=3), "ORPHAN currency"),
        (series("CCC", rate_series_id=3, is_active=None), "REQUIRED is_active"),
        (series("CCC", rate_series_id=3, series_key="k" * 31), "WIDTH series_key"),
    ],
)
def test_constraint_violation_rejects_entire_append(warehouse, row, problem):
    seed_table(
        warehouse,
        SERIES_CATALOG,
        [{"currency": code} for code in ("AAA", "BBB", "CCC")],
    )
    seed_table(warehouse, RATE_SERIES, [series("AAA")])
    with pytest.raises(ConstraintViolation, match=problem):
        append_checked(
            warehouse,
            RATE_SERIES,
            make_df(RATE_SERIES, [series("BBB", rate_series_id=2), row]),
        )
    assert values(warehouse.read(RATE_SERIES), "currency") == ["AAA"]


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    assert [
        files.exists(spark, folder) for folder in (outer_folder, *scoped_folders)
    ] == [True, False, False]


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)
