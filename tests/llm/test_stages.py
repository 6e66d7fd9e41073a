"""Tests for staged runs: restarts skip completed stages, and failed stages leave no output."""

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from ratemill.llm.stages import StagedRun
from ratemill.sources.scratch import create_scratch_folder
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    records,
    make_document_rows,
    count_by_columns,
)


def make_staged_run(spark, folder: Path, rows: list[tuple], **stages) -> StagedRun:
    make_documents_df(rows).write.parquet(str(folder / "documents.parquet"))
    return StagedRun(spark, list(stages.items()), str(folder), str(folder / "run [1]"))


def make_filter_stage(condition: str):
    return lambda spark, docs_df, corpus_dir: docs_df.filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    scratch_folders = []
    conditions = iter(["assert_true(doc_id <> 907) is null", "doc_id > 0"])

    def drop_null_ids(spark, docs_df, corpus_dir):
        scratch_folders.append(create_scratch_folder(spark))
        return docs_df.dropna(subset="doc_id")

    def fail_on_first_attempt(spark, docs_df, corpus_dir):
        return docs_df.filter(next(conditions))

    run = make_staged_run(
        spark,
        tmp_path,
        EDGE_CASE_ROWS,
        named=drop_null_ids,
        fails_once=fail_on_first_attempt,
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        run.finish()
    assert [path.name for path in Path(run.folder).glob("[0-9]*")] == ["1_named"]

    actual = records(run.finish())
    assert count_by_columns(actual, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS if (row[0] or 0) > 0
    )
    assert_extra_columns_preserved(actual)
    assert [Path(folder).exists() for folder in scratch_folders] == [False]


def test_funnel_reports_output_counts_per_stage(spark, tmp_path):
    rows = [*make_document_rows(["é", None, "abc"]), (3, "de", None, "src1")]
    run = make_staged_run(
        spark,
        tmp_path,
        rows,
        some=make_filter_stage("doc_id <> 2"),
        none=make_filter_stage("false"),
        same=make_filter_stage("true"),
    )
    assert run.finish().isEmpty()
    assert values(run.funnel()) == [
        (0, "input", 4, 7),
        (1, "some", 3, 4),
        (2, "none", 0, 0),
        (3, "same", 0, 0),
    ]
    assert values(run.funnel("source").filter("step > 0")) == [
        (1, "some", "src0", 2, 2),
        (1, "some", "src1", 1, 2),
    ]


def test_cli_writes_shards_idempotently(spark, tmp_path, monkeypatch, capsys):
    def shard_by_parity(spark, docs_df, corpus_dir):
        return docs_df.selectExpr(
            "doc_id", "text", "int(doc_id % 2) as shard", "doc_id div 2 as slot"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("parity", shard_by_parity)])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    make_documents_df(make_document_rows(["a", "bb", "ccc"])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for _ in range(2):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "run")])
        assert "|1|parity|3|6|" in capsys.readouterr().out.replace(" ", "")
    shards_df = spark.read.parquet(str(tmp_path / "run" / "shards"))
    assert values(shards_df, "shard", "slot", "text") == [
        (0, 0, "a"),
        (0, 1, "ccc"),
        (1, 0, "bb"),
    ]
