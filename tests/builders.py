"""Test data builders. All currencies, rates and files are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill import Warehouse
from ratemill.schemas import (
    CATALOG_FIELDS,
    FEED_FIELDS,
    LANDING_FILES,
    LANDING_LINES,
    TableSpec,
)
from ratemill.sources.landing import Landing, with_file_date

FRIDAY = date(2026, 2, 27)
FEED_HEADER = ",".join(field.header for field in FEED_FIELDS)
CATALOG_HEADER = ",".join(field.header for field in CATALOG_FIELDS)


def ago(days: int) -> date:
    return FRIDAY - timedelta(days)


def at_midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def series_key_for(currency: str) -> str:
    return f"EXR.D.{currency}.EUR.SP00.A"


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_arrow_table(spec: TableSpec | str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. In dicts, the id defaults to the row number, other columns to null."""
    schema = to_arrow_schema(
        StructType.fromDDL(spec if isinstance(spec, str) else spec.columns)
    )
    id_columns = schema.names[:1] if schema.names[0].endswith("_id") else []
    row_dicts = (
        (
            dict.fromkeys(id_columns, row_number) | row
            if isinstance(row, dict)
            else dict(zip(schema.names, row))
        )
        for row_number, row in enumerate(rows, start=1)
    )
    return pa.Table.from_pylist(list(row_dicts), schema)


def make_df(spec: TableSpec | str, rows: Iterable[dict | tuple]) -> DataFrame:
    schema = spec if isinstance(spec, str) else spec.columns
    return SparkSession.active().createDataFrame(make_arrow_table(spec, rows), schema)


def write_dataset(
    directory: Path, spec: TableSpec, rows: Iterable[dict | tuple]
) -> None:
    pq.write_table(make_arrow_table(spec, rows), directory / f"{spec.name}.parquet")


def seed_table(warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Initialize a warehouse table with the given rows."""
    directory = Path(warehouse.root).with_name(
        f"{spec.name}-{warehouse.table(spec).pointer().commit}"
    )
    directory.mkdir()
    write_dataset(directory, spec, rows)
    warehouse.adopt(str(directory), spec)


def corrupt_other_partitions(
    warehouse: Warehouse, spec: TableSpec, needed: int
) -> None:
    """Deliberately corrupt a test table's files outside partition `needed`, so that reading any of them fails."""
    files = Path(warehouse.table(spec).location).glob("data/*/part=*/*.parquet")
    other_files = [file for file in files if file.parent.name != f"part={needed}"]
    assert other_files
    for file in other_files:
        file.write_text("not Parquet")


def get_stored_file_sizes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the size in bytes of each Parquet file in the warehouse."""
    return {
        file: file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet")
    }


def generate_rates(n_series: int, n_days: int) -> DataFrame:
    """Generate observations for series C0, C1, etc., including series, currency and history columns."""
    return (
        SparkSession.active()
        .range(n_series * n_days)
        .selectExpr(
            "id",
            f"id div {n_days} as currency_id",
            f"date'{FRIDAY}' - int(id % {n_days}) as time_period",
        )
        .selectExpr(
            "*",
            "'C' || currency_id as currency",
            "1 + pmod(xxhash64(id), 1000000) * 0.000001 as obs_value",
        )
        .selectExpr(
            "*",
            "'EXR.D.' || currency || '.EUR.SP00.A' as series_key",
            "id as rate_daily_id",
        )
        .selectExpr("*", "true as is_active", "false as is_reference")
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is requested. Nulls sort first."""
    table = df.select(*columns or "*").toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table)),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def observation(currency: str, day: date, value: object, **overrides) -> dict:
    defaults = {"series_key": series_key_for(currency), "freq": "D", "obs_status": "A"}
    return {
        **defaults,
        "currency": currency,
        "time_period": day,
        "obs_value": to_decimal(value),
        **overrides,
    }


def series(currency: str, **overrides) -> dict:
    defaults = {
        "series_key": series_key_for(currency),
        "is_active": True,
        "date_create": datetime(2020, 1, 1),
    }
    return {**defaults, "currency": currency, **overrides}


def currency(currency_id: int, code: str | None, **overrides) -> dict:
    return {
        "currency_id": currency_id,
        "currency": code,
        "is_active": True,
        "is_reference": False,
        **overrides,
    }


def history_row(
    currency_id: int, start: date | datetime, rate: object, **overrides
) -> dict:
    rate = to_decimal(rate)
    return {
        "currency_id": currency_id,
        "valid_from": start if isinstance(start, datetime) else at_midnight(start),
        "valid_to": datetime.combine(start, time(23, 59, 59, 997000)),
        "rate": rate,
        "inverse_rate": (
            round(1 / rate, 12) if rate and abs(rate) > Decimal("0.000001") else None
        ),
        "modified_by": "earlier",
        "created_at": datetime(2020, 1, 1),
        **overrides,
    }


def feed_line(currency: str, day: date | str, value: object, **fields: str) -> str:
    """Build a CSV line for a rate file. `fields` maps header names to raw string values."""
    row = {
        "KEY": series_key_for(currency),
        "FREQ": "D",
        "CURRENCY": currency,
        "TIME_PERIOD": str(day),
        "OBS_STATUS": "A",
    }
    row |= {
        "OBS_VALUE": "" if value is None else str(value),
        "TITLE_COMPL": '"Fixing, at noon"',
        **fields,
    }
    return ",".join(row.get(field.header, "") for field in FEED_FIELDS)


def catalog_line(currency: str, **fields: str) -> str:
    defaults = {
        "KEY": series_key_for(currency),
        "CURRENCY": currency,
        "TITLE": f"{currency} per euro",
        "TITLE_COMPL": '"a, b"',
    }
    return ",".join(
        (defaults | fields).get(field.header, "") for field in CATALOG_FIELDS
    )


def landed_file(
    file_id: int, currency: str, day: date, lines: Iterable[str], **overrides
) -> dict:
    return {
        "file_id": file_id,
        "series_key": series_key_for(currency),
        "file_name": f"data_{currency}_to_eur_daily_{day:%d%m%Y}.csv",
        "landed_at": datetime.combine(day, time(17, 30)),
        "lines": [FEED_HEADER, *lines],
        **overrides,
    }


def make_landing_lines(files: Iterable[dict]) -> list[tuple]:
    return [
        (file["file_id"], line_no, file["series_key"], line)
        for file in files
        for line_no, line in enumerate(file["lines"], start=1)
    ]


def landing(*files: dict) -> Landing:
    return Landing(
        with_file_date(make_df(LANDING_FILES, files)),
        make_df(LANDING_LINES, make_landing_lines(files)),
    )


def codelist_xml(codes: str, list_id: str = "CL_CURRENCY") -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?><Structure xmlns:s="urn:example:structure" xmlns:c="urn:example:common">'
        f'<s:Codelists><s:Codelist id="{list_id}">{codes}</s:Codelist></s:Codelists></Structure>'
    )
