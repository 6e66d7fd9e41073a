"""Small, deliberately corrupted synthetic test data for all tables. Only the tables' key constraints are guaranteed."""

import random
from datetime import date, timedelta
from pathlib import Path

from ratemill import schemas
from tests import builders as build
from tests.builders import ago, at_midnight, to_decimal, feed_line, series_key_for

CODES = [
    "QEL",
    "AAA",
    "BBBB",
    "CCCCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "III",
    "JJJ",
    "KKK",
    "low",
    "EUR",
]
EDGE_CASE_RATES = [
    None,
    None,
    0,
    -2.5,
    "0.000001",
    "-0.000001",
    "0.000002",
    1000000,
    "999999.999999",
    "987654321098.765432",
]
EDGE_CASE_FILE_NAMES = ["x_31022026.csv", "x_01012026 (copy).csv", "9901022026.csv"]
EDGE_CASE_DATES = [
    "2026-02-30",
    "2026-2-3",
    "26-02-01",
    '"2026-02-02"',
    "2026-02-02 ",
    "0000-01-01",
    "1500-03-01",
]
EDGE_CASE_FIELDS = {
    "KEY": [
        "",
        '""',
        "x" * 23,
        series_key_for("AAA"),
        '"' + series_key_for("QEL") + '"',
        "\ufeff" + series_key_for("QEL"),
        "#note",
    ],
    "CURRENCY": ["", "aaa", "TOOLONG", " QEL", '"Q,L"'],
    "TIME_PERIOD": ["", *EDGE_CASE_DATES],
    "OBS_VALUE": [
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "1.1234567",
        "1234567890123",
        '"1,5"',
        '""',
        '"2.50"',
        "-0",
        "١",
    ],
    "OBS_STATUS": ["", "a", "AB", "H", '""""', " ", "😀"],
    "OBS_COM": [
        'a"b',
        '"a""b"',
        '"open',
        '"a"b',
        ' "a"',
        "é" * 50,
        "é" * 51,
        '"' + '""' * 50 + '"',
        "back\\",
        '"\\"',
    ],
    "DECIMALS": ["32767", "32768", "-32768", "0000004", "4.0", "-"],
    "TITLE": ["," * 30000, "x" * 30000, '"' + "," * 30000 + '"', "\t", "null", "\\N"],
    "UNIT_MULT": ['""', "0,", '"0"', '"'],
}
EDGE_CASE_CELLS = [
    *[
        "",
        "NA",
        " NA ",
        '"NA"',
        "na",
        "true",
        "FALSE",
        "1",
        "01.50",
        "1.5",
        "-0",
        "0.0",
        "100",
        "1.",
        "-",
        "\t1",
    ],
    *[
        "2026-01-31",
        "2026-02-30",
        "2026-01-31 23:59:59",
        "2026-01-31T00:00:00",
        "2026-01-31 24:00:00",
        "2026/1/5",
    ],
    *[
        "1.2.2026",
        "13/01/2026",
        "01-13.2026",
        "31/31/2026",
        "02/30/2026",
        "1/2/26",
        "2018-11-04 0:30",
        "1969-12-31",
    ],
    *[
        "1/2/2026 12:05 AM",
        "1/2/2026 12:05:09 PM",
        "1/2/2026 0:05 AM",
        "1/2/2026 13:05 PM",
        "1/2/2026 1:05:60",
    ],
    *['"a, b"', '"say ""hi"""', "é", '""""'],
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    series = [build.series(code, is_active=code != "DDD") for code in CODES[:-3]]
    series.append(build.series("TWIN", series_key=series_key_for("AAA")))
    series.append(build.series("NONE", series_key="a b", comment="c" * 201))
    currencies = [
        build.currency(10 + i, code, spot_rate=to_decimal(1))
        for i, code in enumerate(CODES)
        if code != "EEE"
    ]
    currencies[1] |= {"name": "n" * 21}
    currencies[5] |= {"is_active": None}
    currencies[6] |= {"is_active": False}
    currencies[-1] |= {"is_reference": True}
    currencies += [
        build.currency(1, None),
        build.currency(2, None),
        build.currency(3, "TINY"),
    ]
    observations = _generate_observations(rng)
    files = _generate_files(rng)
    snapshots = [
        {
            "currency": code,
            "asof_date": day,
            "series_key": "k",
            "tariff_rate": to_decimal(rng.choice([None, 2, -1])),
        }
        for code in [*CODES, "NONE"]
        for day in (
            date(2025, 9, 17),
            date(2025, 10, 31),
            date(2025, 12, 15),
            date(2026, 1, 31),
        )
        if rng.random() < 0.7
    ]
    tables = {
        schemas.RATE_SERIES: series,
        schemas.CURRENCIES: currencies,
        schemas.BRANCH_CURRENCIES: currencies[:2],
        schemas.OBSERVATIONS: observations,
        schemas.RATE_HISTORY: _generate_history(rng, observations),
        schemas.TARIFF_SNAPSHOTS: snapshots,
        schemas.LANDING_FILES: files[:-1],
        schemas.LANDING_LINES: build.make_landing_lines(files),
        schemas.CATALOG_LINES: _generate_catalog(rng),
        schemas.CODELIST_DOCS: [
            (1, build.codelist_xml('<s:Code id="QEL"><c:Name>Qel</c:Name></s:Code>')),
            (2, "<cut"),
        ],
        schemas.SETUP_REQUESTS: _generate_requests(rng),
        schemas.EXPORT_LINES: _generate_exports(rng),
    }
    for spec, rows in tables.items():
        build.write_dataset(folder, spec, rng.sample(rows, len(rows)))
    return str(folder)


def _generate_rate(rng: random.Random) -> object:
    return (
        rng.choice(EDGE_CASE_RATES)
        if rng.random() < 0.12
        else round(rng.uniform(1.5, 2), 6)
    )


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for code in CODES:
        min_age_days, density = rng.choice([-4, 0, 0, 3, 40, 200]), rng.choice(
            [0.2, 0.66, 0.7, 1]
        )
        days = {
            ago(min_age_days + offset)
            for offset in range(rng.choice([1, 29, 58, 150]))
            if rng.random() < density
        }
        days |= set(
            rng.sample(
                [
                    date(1969, 12, 31),
                    date(1999, 3, 31),
                    date(2018, 11, 4),
                    date(2021, 2, 28),
                ],
                2,
            )
        )
        for day in sorted(days):
            is_renamed = code in ("GGG", "HHH") and rng.random() < 0.2
            overrides = {
                "series_key": (
                    rng.choice([f"EXR.W.{code}.EUR.SP00.F", series_key_for("III")])
                    if is_renamed
                    else series_key_for(code)
                ),
                "obs_status": rng.choice(["A"] * 8 + ["a", "P", "H", None]),
                "freq": rng.choice(["D"] * 12 + ["W", None]),
                "title": rng.choice([None, "", "T", "t" * 256]),
                "decimals": rng.choice([None, 4]),
            }
            rows.append(build.observation(code, day, _generate_rate(rng), **overrides))
    return rows


def _generate_history(rng: random.Random, observations: list[dict]) -> list[dict]:
    rows = [
        build.history_row(3, ago(1), "0.000000999999"),
        build.history_row(3, ago(2), 3),
    ]
    rows += [
        build.history_row(currency_id, ago(age), "1.000000000001")
        for currency_id in (1, 2, 999)
        for age in range(3)
    ]
    for observation in observations:
        currency_id, day, value = (
            10 + CODES.index(observation["currency"]),
            observation["time_period"],
            observation["obs_value"],
        )
        if rng.random() < 0.8:
            use_source_value = rng.random() < 0.85 and abs(value or 0) < 1000000
            rows.append(
                build.history_row(
                    currency_id,
                    day,
                    value if use_source_value else rng.choice([None, 0, -1, 1.7]),
                )
            )
            rows[-1]["valid_to"] += rng.choice(
                [timedelta(0)] * 20 + [timedelta(-2), timedelta(3, milliseconds=3)]
            )
        if rng.random() < 0.05:
            intraday_timestamp = at_midnight(day) + rng.choice(
                [timedelta(hours=12), timedelta(1, microseconds=-1)]
            )
            rows.append(
                build.history_row(currency_id, intraday_timestamp, "1.234567890123")
            )
    return rows


def _generate_files(rng: random.Random) -> list[dict]:
    files = []
    for file_id in rng.sample(range(1, 60), 59):
        code = rng.choice(["QEL", "QEL", *CODES])
        days = [ago(age) for age in rng.sample(range(-2, 30), rng.choice([0, 5, 25]))]
        rates = (rng.choice([1.5, "1.50", _generate_rate(rng)]) for _ in days)
        lines = [
            feed_line(code, day, rate, OBS_STATUS=rng.choice("AAP"))
            for day, rate in zip(days, rates)
        ]
        if code == "AAA":
            lines.append(feed_line("TWIN", ago(0), 4, KEY=series_key_for("AAA")))
        if rng.random() < 0.2:
            duplicate_key_lines = [feed_line(code, day, 9) for day in days]
            lines.append(
                rng.choice(duplicate_key_lines + ["", feed_line("QEL", ago(50), 1)] * 9)
            )
        file = build.landed_file(file_id, code, ago(rng.randrange(-1, 5)), lines)
        file["landed_at"] += timedelta(hours=rng.choice([0, 0, 1, 30]))
        file["file_name"] = rng.choice([file["file_name"]] * 6 + EDGE_CASE_FILE_NAMES)
        file |= {
            "start_period": rng.choice([None, None, ago(20)]),
            "end_period": rng.choice([None, None, ago(5)]),
        }
        files.append(file)
    corrupted_lines = [
        feed_line("QEL", ago(0), 1, **{name: text})
        for name, texts in EDGE_CASE_FIELDS.items()
        for text in texts
    ]
    return [
        *files,
        build.landed_file(
            60, "QEL", ago(9), [*corrupted_lines, "", " ", "<html>", "," * 31, "," * 30]
        ),
        build.landed_file(61, "JJJ", ago(-1), []) | {"lines": []},
        build.landed_file(62, "QEL", ago(0), [feed_line("QEL", ago(-9), 7)]),
    ]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    overrides = [{}] * 8 + [
        {"TITLE": ""},
        {"TITLE": "t" * 201},
        {"KEY": "k" * 31},
        {"KEY": "other"},
        {"UNIT": '"'},
    ]
    return [
        (
            catalog_id,
            line_no,
            build.catalog_line(
                rng.choice([*CODES, "NEW", "NEWER", "", "AB"]), **rng.choice(overrides)
            ),
        )
        for catalog_id in (1, 2)
        for line_no in range(1, 30)
    ] + [(2, 30, ""), (2, 31, "a,b,QEL")]


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "currency": rng.choice(
                ["NEW", "NEWER", "KKK", "EEE", "QEL", "new", "", "TOOLONG", None]
            ),
            "series_key": rng.choice(
                [series_key_for("KKK"), series_key_for("NEW"), "k" * 31, None]
            ),
            "is_active": rng.choice([True, False, None]),
            "name": rng.choice(["Name", "é" * 20, "n" * 21, None]),
            "spot_rate": to_decimal(rng.choice([None, request_id])),
        }
        for request_id in range(1, 40)
    ]
    return requests + requests[::3]


def _generate_exports(rng: random.Random) -> list[tuple]:
    files = {
        "no_records.csv": ["a,b"],
        "bad_header.csv": ['a,"b', "1,2"],
        "upper.CSV": ["a", "1"],
        "single.csv": ["", "", "NA", "7", "7.0"],
        "late_words.csv": ["Date"] + ["1/2/2026"] * 160 + ["soon"] * 200,
        "early_words.csv": ["Date"] + ["soon"] * 41 + ["1/2/2026"] * 400,
    }
    for file_index in range(40):
        column_names = rng.choices(
            ["id", "LogId", "x", " x", "Start Date", "HOURS", '"time, local"'],
            k=rng.randint(1, 4),
        )
        offsets = [rng.randrange(len(EDGE_CASE_CELLS)) for _ in column_names]
        value_pools = [
            ["", *EDGE_CASE_CELLS[offset : offset + rng.choice([1, 2, 4])]]
            for offset in offsets
        ]
        records = [
            ",".join(map(rng.choice, value_pools))
            for _ in range(rng.choice([1, 4, 30]))
        ]
        files[f"sheet {file_index}.csv"] = [
            ",".join(column_names),
            *records,
            rng.choice(['"open', "a,b,c,d,e", records[0]]),
        ]
    headerless_rows = [("headless.csv", 2, "1,2")]
    return headerless_rows + [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
