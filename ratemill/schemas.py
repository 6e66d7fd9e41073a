"""Schemas and constraints for the feed files and stored tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

SOURCE_SCALE = 6
BUSINESS_SCALE = 12
SOURCE_RATE = f"decimal(18,{SOURCE_SCALE})"
BUSINESS_RATE = f"decimal(18,{BUSINESS_SCALE})"

CURRENCY_CODE_PATTERN = r"\A[A-Z]{3,5}\z"
CURRENCY_CODE_WIDTH = 5
BASE_CURRENCY = "EUR"


@dataclass(frozen=True)
class FeedField:
    """A field in a rate file. `width` is the maximum length of a string field."""

    header: str
    width: int | None = None
    type: str = "string"
    required: bool = False

    @property
    def column(self) -> str:
        return {"KEY": "series_key", "COLLECTION": "collection_code"}.get(
            self.header, self.header.lower()
        )


# The fields of an SDMX-CSV exchange-rate file, in file order.
FEED_FIELDS = (
    FeedField("KEY", 22, required=True),
    FeedField("FREQ", 1),
    FeedField("CURRENCY", CURRENCY_CODE_WIDTH, required=True),
    FeedField("CURRENCY_DENOM", 3),
    FeedField("EXR_TYPE", 4),
    FeedField("EXR_SUFFIX", 1),
    FeedField("TIME_PERIOD", type="date", required=True),
    FeedField("OBS_VALUE", type=SOURCE_RATE),
    FeedField("OBS_STATUS", 1),
    FeedField("OBS_CONF", 50),
    FeedField("OBS_PRE_BREAK", 50),
    FeedField("OBS_COM", 50),
    FeedField("TIME_FORMAT", 3),
    FeedField("BREAKS", 50),
    FeedField("COLLECTION", 1),
    FeedField("COMPILING_ORG", 50),
    FeedField("DISS_ORG", 50),
    FeedField("DOM_SER_IDS", 50),
    FeedField("PUBL_CB", 50),
    FeedField("PUBL_MU", 50),
    FeedField("PUBL_PUBLIC", 50),
    FeedField("UNIT_INDEX_BASE", 8),
    FeedField("COMPILATION", 50),
    FeedField("COVERAGE", 50),
    FeedField("DECIMALS", type="smallint"),
    FeedField("NAT_TITLE", 50),
    FeedField("SOURCE_AGENCY", 3),
    FeedField("SOURCE_PUB", 50),
    FeedField("TITLE", 100),
    FeedField("TITLE_COMPL", 100),
    FeedField("UNIT", CURRENCY_CODE_WIDTH),
    FeedField("UNIT_MULT", type="smallint"),
)

# Catalog files describe series, so they omit the observation-level fields.
CATALOG_FIELDS = tuple(
    f for f in FEED_FIELDS if not f.header.startswith(("TIME_PERIOD", "OBS_"))
)

# Maximum lengths of string columns, shared across tables.
COLUMN_WIDTHS = {
    "series_key": 30,
    "name": 20,
    "subunit_name": 20,
    "modified_by": 30,
    "comment": 200,
    "obs_com": 255,
    "title": 255,
    "title_compl": 255,
    "currency_name": 200,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (as DDL) and the constraints that Parquet itself doesn't enforce.

    `parents` defines foreign keys as (column, parent table) pairs, with the same column name in both tables.
    `lineage` defines extra columns that record which file or run wrote a stored row. `numbered_by` is the
    surrogate key column of a table that is too large to scan for its maximum ID.

    A stored table is hash-bucketed on `bucketed_by` if set, and otherwise partitioned by the year of `dated_by`.
    With `yearly_buckets`, both apply. Files are sorted by that year and then by `sorted_by` to enable data
    skipping on read.
    """

    name: str
    columns: str
    keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    own_widths: tuple[tuple[str, int], ...] = ()
    parents: tuple[tuple[str, "TableSpec"], ...] = ()
    lineage: str = ""
    numbered_by: str | None = None
    bucketed_by: str | None = None
    fewest_buckets: int = 1
    yearly_buckets: bool = False
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def widths(self) -> dict[str, int]:
        max_lengths = COLUMN_WIDTHS | dict(self.own_widths)
        return {name: max_lengths[name] for name in self.names if name in max_lengths}

    @property
    def is_cut_by_year(self) -> bool:
        return self.yearly_buckets or bool(self.dated_by and not self.bucketed_by)

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, {self.lineage}" if self.lineage else self.columns


LANDING_FILES = TableSpec(
    "landing_files",
    "file_id bigint, series_key string, file_name string, landed_at timestamp_ntz, "
    "start_period date, end_period date",
)
LANDING_RECEIPTS = TableSpec(
    "landing_receipts",
    "file_name string, fetched_at timestamp_ntz, series_key string, start_period date, end_period date",
)
LANDING_LINES = TableSpec(
    "landing_lines", "file_id bigint, line_no bigint, series_key string, line string"
)
CATALOG_LINES = TableSpec(
    "catalog_lines", "catalog_id bigint, line_no bigint, line string"
)
CODELIST_DOCS = TableSpec("codelist_docs", "codelist_id bigint, body string")
EXPORT_LINES = TableSpec(
    "export_lines", "file_name string, line_no bigint, line string"
)
SETUP_REQUESTS = TableSpec(
    "setup_requests",
    "request_id bigint, currency string, series_key string, is_active boolean, name string, "
    f"subunit_name string, spot_rate {BUSINESS_RATE}, tariff_rate {BUSINESS_RATE}, "
    f"inverse_rate {BUSINESS_RATE}",
    required=("currency", "series_key"),
)

CURRENCY_CODES = TableSpec(
    "currency_codes",
    "currency_code string, currency_name string",
    keys=(("currency_code",),),
    required=("currency_code",),
)
SERIES_CATALOG = TableSpec(
    "series_catalog",
    "currency string, series_key string, title string, title_compl string",
    keys=(("currency",),),
    required=("series_key", "currency", "title", "title_compl"),
    codes=("currency",),
    own_widths=(("title", 200), ("title_compl", 300)),
)
RATE_SERIES = TableSpec(
    "rate_series",
    "rate_series_id bigint, currency string, series_key string, is_active boolean, "
    "date_create timestamp_ntz, created_by string, comment string",
    keys=(("rate_series_id",), ("currency",)),
    required=("rate_series_id", "currency", "series_key", "is_active", "date_create"),
    parents=(("currency", SERIES_CATALOG),),
)
OBSERVATIONS = TableSpec(
    "observations",
    ", ".join(["rate_daily_id bigint", *(f"{f.column} {f.type}" for f in FEED_FIELDS)]),
    keys=(("rate_daily_id",), ("currency", "time_period")),
    required=("rate_daily_id", "series_key", "currency", "time_period"),
    parents=(("currency", RATE_SERIES),),
    lineage="source_file_id bigint, was_empty boolean",
    numbered_by="rate_daily_id",
    bucketed_by="series_key",
    fewest_buckets=8,
    dated_by="time_period",
    sorted_by=("currency", "time_period"),
)
TARIFF_SNAPSHOTS = TableSpec(
    "tariff_snapshots",
    "rate_tariff_monthly_id bigint, currency string, asof_date date, series_key string, "
    f"tariff_rate {SOURCE_RATE}, tariff_rate_window_days int",
    keys=(("rate_tariff_monthly_id",), ("asof_date", "currency")),
    required=("rate_tariff_monthly_id", "currency", "asof_date", "series_key"),
    parents=(("currency", RATE_SERIES),),
    lineage="anchor_date date",
    dated_by="asof_date",
    sorted_by=("asof_date", "currency"),
)
CURRENCIES = TableSpec(
    "currencies",
    f"currency_id bigint, currency string, name string, subunit_name string, spot_rate {BUSINESS_RATE}, "
    f"tariff_rate {BUSINESS_RATE}, inverse_rate {BUSINESS_RATE}, decimals smallint, parity smallint, "
    "is_active boolean, is_reference boolean, modified_by string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    keys=(("currency_id",), ("currency",)),
    required=("currency_id",),
    own_widths=(("currency", CURRENCY_CODE_WIDTH),),
    lineage="run_id string",
    bucketed_by="currency_id",
)
BRANCH_CURRENCIES = TableSpec("branch_currencies", CURRENCIES.columns)
RATE_HISTORY = TableSpec(
    "rate_history",
    "history_id bigint, currency_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    f"rate {BUSINESS_RATE}, inverse_rate {BUSINESS_RATE}, modified_by string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    keys=(("history_id",), ("currency_id", "valid_from")),
    required=("history_id", "currency_id", "valid_from", "valid_to"),
    lineage="run_id string, action string, source_file_date date, source_file_id bigint, "
    "source_line_no bigint",
    numbered_by="history_id",
    bucketed_by="currency_id",
    yearly_buckets=True,
    dated_by="valid_from",
    sorted_by=("currency_id", "valid_from"),
)

STORED_TABLES = (
    CURRENCY_CODES,
    SERIES_CATALOG,
    RATE_SERIES,
    OBSERVATIONS,
    TARIFF_SNAPSHOTS,
    CURRENCIES,
    RATE_HISTORY,
)
