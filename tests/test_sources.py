"""Tests for downloading and parsing files on disk, including quoting, line endings and malformed input."""

import io
import os
from datetime import date
from decimal import Decimal
from http.client import HTTPResponse, IncompleteRead
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from ratemill import Period
from ratemill.plans import setup
from ratemill.plans.downloads import DOWNLOAD_LOG, download
from ratemill.schemas import CURRENCY_CODES, RATE_SERIES, SERIES_CATALOG
from ratemill.session import changed_settings
from ratemill.sources import text, transfer
from ratemill.sources.download import build_series_requests
from ratemill.sources.feed import get_valid_lines
from ratemill.sources.landing import (
    compact_and_read_landing,
    compact_new_files,
    read_landing,
)
from tests import builders as build
from tests.builders import (
    FEED_HEADER,
    FRIDAY,
    ago,
    codelist_xml,
    feed_line,
    make_df,
    series_key_for,
    series,
    values,
)


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "large.csv": [f"line {n} é" if n % 9 else "" for n in range(1, 500)],
        "a+b 50% (copy).csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "other.txt").write_text("passed over")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert values(text.read_lines(spark, str(tmp_path), ".csv")) == sorted(expected)


def test_rate_files_read_identically_before_and_after_compaction(spark, tmp_path):
    lines = [
        FEED_HEADER,
        feed_line("AAA", ago(1), "1.5", OBS_COM='" say ""é"", "'),
        feed_line("AAA", ago(0), None),
    ]
    (tmp_path / "data_AAA_to_eur_daily_27022026.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode("utf-8-sig")
    )
    (tmp_path / "data_BBB_to_eur_daily_26022026.csv").touch()
    series_df = make_df(RATE_SERIES, [series("BBB", series_key="EXR.W.BBB.EUR.SP00.A")])
    for n_uncompacted in (2, 0):
        landing = read_landing(spark, str(tmp_path), series_df)
        files = values(landing.files, "series_key", "file_date")
        assert files == [
            (series_key_for("AAA"), ago(0)),
            ("EXR.W.BBB.EUR.SP00.A", ago(1)),
        ]
        assert values(
            get_valid_lines(landing.lines), "line_no", "obs_value", "obs_com"
        ) == [
            (2, Decimal("1.5"), ' say "é", '),
            (3, None, None),
        ]
        assert compact_new_files(spark, str(tmp_path), series_df) == n_uncompacted


def test_file_redelivered_after_compaction_gets_new_file_id(spark, tmp_path):
    assert read_landing(spark, str(tmp_path)).lines.isEmpty()
    file = tmp_path / "data_AAA_to_eur_daily_27022026.csv"
    file.write_text("first")
    compact_new_files(spark, str(tmp_path))
    file.write_text("second")
    assert values(read_landing(spark, str(tmp_path)).lines, "file_id", "line") == [
        (1, "first"),
        (2, "second"),
    ]


def test_compaction_resumes_from_checkpoint_and_detects_empty_old_and_modified_files(
    spark, tmp_path
):
    def write_landing_file(name: str, content: str, epoch_day: int) -> None:
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (epoch_day * 86_400, epoch_day * 86_400))

    with changed_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        write_landing_file("data_AAA_to_eur_daily_26022026.csv", "first", 20_000)
        assert compact_new_files(spark, str(tmp_path)) == 1
        write_landing_file("data_A+B 50%_to_eur_daily_26022026.csv", "", 10_000)
        assert compact_new_files(spark, str(tmp_path)) == 1
        write_landing_file("data_AAA_to_eur_daily_26022026.csv", "mended", 20_001)
        write_landing_file("data_CCC_to_eur_daily_27022026.csv", "new", 20_002)
        assert [compact_new_files(spark, str(tmp_path)) for _ in range(2)] == [2, 0]
    landing = compact_and_read_landing(spark, str(tmp_path))
    assert values(landing.files.filter("file_id = 2"), "series_key") == [
        series_key_for("A+B 50%")
    ]
    assert values(landing.lines, "file_id", "line") == [
        (1, "first"),
        (3, "mended"),
        (4, "new"),
    ]


def test_strict_mode_raises_on_invalid_line_even_for_count(spark):
    valid_file = build.landed_file(1, "AAA", FRIDAY, [feed_line("AAA", FRIDAY, None)])
    # Synthetic, deliberately corrupted line.
    invalid_file = build.landed_file(
        2, "AAA", FRIDAY, [feed_line("AAA", FRIDAY, "1.1234567")]
    )
    assert values(
        get_valid_lines(
            build.landing(valid_file).lines, strict=True, empty_as_zero=True
        ),
        "obs_value",
    ) == [0]
    with pytest.raises(
        SparkRuntimeException, match="Line 2 of file 2 is BAD_NUMBER OBS_VALUE"
    ):
        get_valid_lines(
            build.landing(valid_file, invalid_file).lines, strict=True
        ).count()


def test_download_preserves_bytes_and_any_failure_blocks_loading(
    spark, warehouse, tmp_path
):
    mirror_dir = tmp_path / "mirror"
    landing_dir = tmp_path / "landing"
    mirror_dir.mkdir()
    landing_dir.mkdir()
    payload = b"\xef\xbb\xbfheader\r\n\xff not text\r\nno line end"
    (mirror_dir / "D.AAA.EUR.SP00.A").write_bytes(payload)
    target_path = landing_dir / "data_AAA_to_eur_daily_27022026.csv"
    target_path.write_text("an earlier attempt")
    series_df = make_df(
        RATE_SERIES, [series("AAA"), series("GONE"), series("OFF", is_active=False)]
    )
    requests = build_series_requests(
        series_df, FRIDAY, Period(date(2026, 1, 1)), f"{mirror_dir.as_uri()}/"
    )

    assert download(warehouse, requests, str(landing_dir))["may_load"] is False
    log_df = warehouse.read(DOWNLOAD_LOG).selectExpr(
        "currency", "line_count", "byte_count", "left(error, 12)"
    )
    assert values(log_df) == [
        ("AAA", 3, len(payload), None),
        ("GONE", None, None, "FileNotFound"),
    ]
    assert target_path.read_bytes() == payload
    assert values(
        read_landing(spark, str(landing_dir)).files, "start_period", "end_period"
    ) == [(date(2026, 1, 1), FRIDAY)]


def test_download_timeout_leaves_no_partial_file(tmp_path, monkeypatch):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: io.BytesIO(b"a\nb\n")
    )
    with pytest.raises(TimeoutError):
        transfer.copy_to_folder(
            "https://rates.example/slow", str(tmp_path), "slow.csv", timeout=-1
        )
    with pytest.raises(ValueError, match="plain file name"):
        transfer.copy_to_folder(
            "https://rates.example/fast", str(tmp_path), "../fast.csv", timeout=60
        )
    assert transfer.copy_to_folder(
        "https://rates.example/fast", str(tmp_path), "fast.csv", timeout=60
    ) == (2, 4)
    assert [path.name for path in tmp_path.iterdir()] == ["fast.csv"]


@pytest.mark.parametrize(
    ("reply", "error"),
    [
        (b"Content-Length: 8\r\n\r\na\nb\n", ConnectionError),
        (b"Content-Length: 8\r\n\r\n", ConnectionError),
        (b"Transfer-Encoding: chunked\r\n\r\n4\r\na\nb\n\r\n", IncompleteRead),
    ],
)
def test_truncated_download_fails_and_preserves_existing_file(
    tmp_path, monkeypatch, reply, error
):
    def fetch(headers_and_body: bytes) -> tuple[int, int]:
        # Synthetic HTTP response read from memory.
        response = HTTPResponse(
            SimpleNamespace(
                makefile=lambda mode: io.BytesIO(
                    b"HTTP/1.1 200 OK\r\n" + headers_and_body
                )
            )
        )
        response.begin()
        monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: response)
        return transfer.copy_to_folder(
            "https://rates.example/series", str(tmp_path), "rates.csv", timeout=60
        )

    assert fetch(b"Content-Length: 6\r\n\r\nwhole\n") == (1, 6)
    with pytest.raises(error):
        fetch(reply)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("rates.csv", "whole\n")
    ]


def test_codelist_deduplicates_codes_and_keeps_first_name(warehouse, tmp_path):
    # The truncated document and irregular IDs are synthetic.
    documents = [
        codelist_xml('<s:Code id="CUT"><c:Name>Lost</c:Name></s:Code>')[:-5],
        codelist_xml(
            '<s:Code id="AAA"><c:Name/><c:Name xml:lang="fr"> é &amp; &#65; </c:Name><c:Name>Later</c:Name></s:Code>'
            '<s:Code id="AAA  padded"/><s:Code id="_T"/><s:Code/><s:Code id="bare"/>'
            f'<Code id="LONGER"><Name>{"n" * 300}</Name><s:Code id="INNER"/></Code>'
        ),
        codelist_xml('<s:Code id="AAA"><c:Name>Repeated</c:Name></s:Code>'),
        codelist_xml('<s:Code id="OTHER"/>', "CL_OTHER"),
        '<Codelist id="CL_CURRENCY"><Code id="ROOT"><Name><![CDATA[<raw>]]></Name></Code></Codelist>',
    ]
    (tmp_path / "codelist").mkdir()
    for i, document in enumerate(documents):
        (tmp_path / "codelist" / f"{i}.xml").write_text(document, encoding="utf-8")

    setup.load_currency_codelist(warehouse, str(tmp_path))
    codes = values(warehouse.read(CURRENCY_CODES))
    assert codes == [
        ("AAA", " é & A "),
        ("LONGE", "n" * 200),
        ("ROOT", "<raw>"),
        ("bare", None),
    ]
    assert values(warehouse.read(setup.REJECTED_CODES), "codelist_id", "reason") == [
        (1, "ILL_FORMED"),
        (2, "REPEATED_CODE"),
        (2, "SHORT_CODE"),
        (2, "SHORT_CODE"),
        (3, "REPEATED_CODE"),
    ]
    assert (
        setup.load_currency_codelist(warehouse, "nowhere")["outcome"]
        == "ALREADY_LOADED"
    )


def test_every_catalog_line_is_loaded_or_rejected(warehouse, tmp_path):
    make_line = build.catalog_line
    # The invalid lines are synthetic.
    lines = [
        make_line("AAA", TITLE=""),
        make_line("AAA"),
        make_line("AAA", KEY="later"),
        make_line("bbb"),
        "cut,short",
    ]
    (tmp_path / "catalog").mkdir()
    (tmp_path / "catalog" / "series.csv").write_text(
        "\r\n".join([build.CATALOG_HEADER, *lines])
    )

    setup.load_series_catalog(warehouse, str(tmp_path))
    assert values(warehouse.read(SERIES_CATALOG)) == [
        ("AAA", series_key_for("AAA"), "AAA per euro", "a, b")
    ]
    assert values(
        warehouse.read(setup.REJECTED_CATALOG_LINES), "line_no", "reason"
    ) == [
        (2, "REQUIRED title"),
        (4, "REPEATED currency"),
        (5, "CODE currency"),
        (6, "MALFORMED"),
    ]
    assert (
        setup.load_series_catalog(warehouse, "nowhere")["outcome"] == "ALREADY_LOADED"
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_byte_order_mark_in_field_is_preserved_regardless_of_partitioning(
    spark, partitions
):
    bom_file = build.landed_file(
        1, "AAA", FRIDAY, ["\ufeff" + feed_line("AAA", FRIDAY, 1)] * 14
    )
    lines_df = build.landing(bom_file).lines.repartition(partitions)
    assert (
        values(get_valid_lines(lines_df), "series_key")
        == ["\ufeff" + series_key_for("AAA")] * 14
    )
