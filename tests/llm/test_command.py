"""Tests for the corpus report CLI."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from ratemill.llm.__main__ import main
from tests.comparing import data_folder
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, count_by_columns


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path):
    make_documents_df(EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    argv = ["exact_duplicates", str(tmp_path), f"{tmp_path}/copies/"]
    main(argv)
    with pytest.raises(SystemExit):
        main(argv)
    report_df = spark.read.parquet(str(tmp_path / "copies"))
    assert count_by_columns(
        report_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == plain.exact_dedup_results(EDGE_CASE_ROWS)


def test_reports_and_pipeline_run_without_package_on_workers(tmp_path):
    script = f"""
import sys
from concurrent.futures import ThreadPoolExecutor
sys.path.insert(0, {str(Path(__file__).parents[2])!r})
import corpus_pipeline
from ratemill import build_session
from ratemill.llm.__main__ import REPORTS

spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": 2, "spark.driver.extraJavaOptions": {FAST_STARTUP_JVM_OPTIONS!r}}})
with ThreadPoolExecutor(4) as pool:
    reports = pool.map(lambda query: query(spark, {data_folder("sf0.001")!r}), [corpus_pipeline.run, *REPORTS])
    assert all(report.collect() for report in reports)
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=900,
    )
