"""Test column expressions against pure-Python reference implementations."""

import csv
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemill import Period
from ratemill.functions.csv_text import split_csv_fields, parse_csv_record, is_malformed
from ratemill.functions.dates import (
    month_ends,
    parse_flexible_timestamp,
    weekdays_between,
)
from ratemill.functions.decimals import inverse_rate, truncated_mean
from ratemill.functions.series_keys import matches_pattern
from tests.builders import make_df, values


def parse_csv_line_strict(line: str) -> list[str] | None:
    if not re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', line + ","):
        return None
    return next(csv.reader([line])) or [""]


texts = st.text(' ,"\\#\ta\0é😀\u2028\ufeff', max_size=4)
fields = texts | texts.map(lambda text: '"' + text.replace('"', '""') + '"')


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(fields, min_size=12, max_size=16, unique=True))
def test_csv_parsing_matches_strict_parser(spark, sample_fields):
    lines = {
        "",
        *sample_fields,
        *(
            f"{a},{b},{c}"
            for a in sample_fields
            for b in sample_fields
            for c in sample_fields
        ),
    }
    df = make_df("line string", [(line,) for line in lines]).withColumn(
        "record", parse_csv_record("line", ["a", "b", "c"])
    )
    record_array = F.when(
        ~is_malformed("record"), F.array("record.a", "record.b", "record.c")
    )
    for line, split_fields, record_fields in df.select(
        "line", split_csv_fields("line"), record_array
    ).collect():
        expected = parse_csv_line_strict(line)
        assert split_fields == expected, repr(line)
        assert record_fields == (
            [f or None for f in expected] if len(expected or []) == 3 else None
        ), repr(line)


def test_long_quoted_fields_do_not_cause_regex_stack_overflow(spark):
    line = '"' + 'a""' * 100_000 + '",' + '"x",' * 50_000
    assert (
        make_df("line string", [(line,)])
        .select(F.size(split_csv_fields("line")))
        .first()[0]
        == 50_002
    )


@pytest.mark.parametrize("scale", [6, 12])
def test_inverse_rate_avoids_double_rounding(spark, scale):
    rng = random.Random(scale)
    unscaled = [
        rng.choice([1, -1]) * rng.randrange(10 ** rng.randint(1, 18))
        for _ in range(3000)
    ]
    rounding_ties = [
        sign * 2 ** (13 + scale) * 5**power for sign in (1, -1) for power in range(8)
    ]
    rates = [
        Decimal(n).scaleb(-scale)
        for n in [0, 1, 10 ** (scale - 6), 10**18 - 1, *rounding_ties, *unscaled]
    ]

    def reference_inverse(rate: Decimal) -> Decimal | None:
        with localcontext(prec=80):
            inverse = (
                (1 / rate).quantize(Decimal("1E-12"), ROUND_HALF_UP) if rate else None
            )
        return inverse if inverse is not None and abs(inverse) < 10**6 else None

    df = make_df(f"rate decimal(18,{scale})", [(rate,) for rate in rates])
    assert dict(df.select("rate", inverse_rate("rate", scale)).collect()) == {
        rate: reference_inverse(rate) for rate in rates
    }


def test_mean_is_truncated_toward_zero(spark):
    totals = [
        (Decimal("3.000005"), 3),
        (Decimal("-3.000005"), 3),
        (Decimal("89999999999999.999909"), 90),
    ]
    means_df = make_df("total decimal(28,6), n bigint", totals).select(
        truncated_mean("total", "n", 6).alias("mean")
    )
    assert values(means_df, "mean") == [
        Decimal("-1.000001"),
        Decimal("1.000001"),
        Decimal("999999999999.999998"),
    ]


def test_timestamp_parsing_tries_ymd_then_mdy_then_dmy(spark):
    expected = {
        "2026/1/2": datetime(2026, 1, 2),
        "1.2.2026": datetime(2026, 1, 2),
        "13-01-2026T7:05": datetime(2026, 1, 13, 7, 5),
        "1/2/2026 12:05:09 AM": datetime(2026, 1, 2, 0, 5, 9),
        "1/2/2026 12:05 PM": datetime(2026, 1, 2, 12, 5),
        "2018-11-04 0:30": datetime(2018, 11, 4, 0, 30),
        **dict.fromkeys(
            [
                "02/30/2026",
                "2026-13-01",
                "1/2/26",
                "1/2/2026 13:00 PM",
                "1/2/2026 1:00:60",
                "P1D",
            ]
        ),
    }
    df = make_df("text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", parse_flexible_timestamp(F.col("text"))).collect())
        == expected
    )


def test_weekdays_and_month_ends_between_two_dates(spark):
    days = [date(2024, 1, 25) + timedelta(n) for n in range(40)]
    df = make_df("a date, b date", [(a, b) for a in days for b in days])
    for a, b, weekdays, ends in df.select(
        "*", weekdays_between("a", "b"), month_ends(df.a, df.b)
    ).collect():
        assert weekdays == sum(a < day < b and day.weekday() < 5 for day in days)
        assert (ends or []) == [
            day for day in days if a <= day <= b and (day + timedelta(1)).day == 1
        ]


def test_key_patterns_match_whole_segments(spark):
    matching = ["EXR.D..EUR.SP00.A", "EXR.D.USD.EUR.SP00.A", "EXR.W.usd.EUR.SP00.*"]
    non_matching = [
        "EXR.DW.USD.EUR.SP00.A",
        "EXR.d.USD.EUR.SP00.A",
        "EXR.D.U.D.EUR.SP00.A",
        "EXR.D.USD.EUR.SP00.A\n",
        "D",
    ]
    keys_df = make_df("key string", [(key,) for key in matching + non_matching])
    assert (
        values(keys_df.filter(matches_pattern("key", "W+D..EUR.SP00.A+*")), "key")
        == matching
    )
    with pytest.raises(ValueError, match="5 dot-separated parts"):
        matches_pattern("key", "D.USD")


def test_lookback_from_leap_day_clamps_to_february_28():
    assert Period.years_up_to(date(2024, 2, 29), 5).start == date(2019, 2, 28)
