"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from pyspark.sql import functions as F

from ratemill.llm.pii import BASE_RECOGNIZERS, detect_pii, redact_spans
from tests.builders import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    records,
    make_document_rows,
)

CARD = "4111 1111 1111 1111"


def test_base_recognizer_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [*"@.-+ _()é😀\n", "a", "b.c", "1", "25", "256", ".7", "0000"]
    fragments += ["192.0.2.1", CARD, "+1 555 010 0199", "order "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.0.0.1 99999999999.1.1.1",
        f"{CARD} 1",
        "+1 555 0100",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    actual = records(detect_pii(make_documents_df(rows), BASE_RECOGNIZERS))
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["pii"]
        ] == plain.find_pii(row["text"])
    assert {span["kind"] for row in actual for span in row["pii"]} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_extra_columns_preserved(actual, "pii")


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        CARD: [("card", 0.8)],
        f"Credit card: {CARD}": [("card", 1.0)],
        f"{CARD} is the order number": [("card", 0.6)],
        f"card{' ' * 41}{CARD}": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", 1.0)],
        "GB82WEST12345698765432": [("iban", 0.8)],
        "IBAN GB83WEST12345698765432": [],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 000-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = records(detect_pii(make_documents_df(make_document_rows(list(expected)))))
    assert {
        row["text"]: [(span["kind"], span["score"]) for span in row["pii"]]
        for row in actual
    } == expected


def test_scans_long_adversarial_texts_without_truncation(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "+1 " * 30_000,
        "é 192.0.2.1 " * 20_000,
    ]
    result_df = detect_pii(make_documents_df(make_document_rows(texts))).selectExpr(
        "doc_id", "size(pii)", "array_max(pii.end)"
    )
    assert values(result_df) == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 200_003),
        (3, 0, None),
        (4, 20_000, 239_999),
    ]


def test_redaction_covers_overlapping_spans(spark):
    pii_df = detect_pii(
        make_documents_df(
            make_document_rows([f"😀 me@192.0.2.1, {CARD}!", "nothing", None])
        )
    )
    redacted_df = pii_df.select("doc_id", redact_spans(F.col("text"), F.col("pii")))
    assert values(redacted_df) == [
        (0, "😀 [EMAIL], [CARD]!"),
        (1, "nothing"),
        (2, None),
    ]


def test_detection_uses_no_python_udf_or_shuffle(spark, capsys):
    detect_pii(spark.range(9).selectExpr("string(id) as text")).filter(
        "size(pii) > 0"
    ).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert detect_pii(make_documents_df([])).isEmpty()


def test_redacts_all_emails_in_long_text(spark):
    # The email addresses are synthetic.
    text = "".join(f"é😀 user{number}@mail.example " for number in range(20_000))
    pii_df = detect_pii(make_documents_df(make_document_rows([text])))
    assert (
        pii_df.select(redact_spans(F.col("text"), F.col("pii"))).first()[0]
        == "é😀 [EMAIL] " * 20_000
    )
