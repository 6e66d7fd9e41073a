"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from ratemill.context import FIRST_RATE_DATE, Period, Run
from ratemill.operators.snapshots import get_latest_stored_tariffs
from ratemill.operators.source_rates import lookup_last_rate_dates
from ratemill.plans import (
    daily,
    diagnostics,
    history,
    onboarding,
    publishing,
    reloads,
    reports,
    setup,
    snapshots,
)
from ratemill.plans.cycle import RELOAD_STATES, run_reload_cycle
from ratemill.plans.downloads import download_or_fail
from ratemill.plans.journal import log
from ratemill.plans.sql_views import RELATIONS, RateViews
from ratemill.profiling.csv_files import CsvFiles
from ratemill.profiling.typed_files import typed_duplicates, typed_records
from ratemill.queries.index import QUERIES
from ratemill.schemas import (
    OBSERVATIONS,
    RATE_SERIES,
    SETUP_REQUESTS,
    STORED_TABLES,
    TARIFF_SNAPSHOTS,
)
from ratemill.session import build_session
from ratemill.sources.datasets import has_dataset
from ratemill.sources.download import build_series_requests
from ratemill.sources.feed import validate_lines, get_rejected_lines
from ratemill.sources.landing import Landing, compact_new_files, read_landing
from ratemill.sources.layout import BUCKET_BYTES
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.files import stream_downloads

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Run, Arguments], object]

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "landing": {"help": "the landing folder"},
    "folder": {"help": "the folder to read"},
    "requests": {"help": "a Parquet dataset of setup requests"},
    "file_name": {"help": "the name of a file in that folder"},
    "series_keys": {
        "nargs": "+",
        "metavar": "series_key",
        "help": "a whole key, such as EXR.D.USD.EUR.SP00.A",
    },
    "statement": {"help": "a SQL query over the stored tables and the rate views"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_url": {"help": "the address that series keys are appended to"},
    "first_missed": {**_DATE, "help": "the first date whose run was missed"},
    "--service": {
        "nargs": 2,
        "metavar": ("DATA_URL", "CODELIST_URL"),
        "help": "download from here first",
    },
    "--connections": {
        "type": int,
        "help": "how many downloads run at once; one per core by default",
    },
    "--adopt": {
        "metavar": "FOLDER",
        "help": "start from the <table>.parquet datasets in this folder",
    },
    "--start": {**_DATE, "help": "the first day of the period; open by default"},
    "--end": {**_DATE, "help": "the last day of the period; open by default"},
    "--dry-run": {"action": "store_true", "help": "show the rows and write nothing"},
    "--per-currency": {
        "action": "store_true",
        "help": "hold back only the currencies that have anomalies",
    },
    "--empty-as-zero": {
        "action": "store_true",
        "help": "load empty rates as 0 instead of null",
    },
    "--duplicates": {
        "action": "store_true",
        "help": "give only the rows that repeat an earlier one",
    },
    "--bucket-mb": {
        "type": int,
        "default": BUCKET_BYTES >> 20,
        "help": "how large a table's buckets should be",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look this often, such as '5 minutes'",
    },
    "--publish": {
        "action": "store_true",
        "help": "run the business job after each load",
    },
    "--lookback-years": {
        "type": int,
        "default": reports.LOOKBACK_YEARS,
        "help": "how far back to audit",
    },
}
_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given arguments and its docstring as help."""

    def register(command: Command) -> Command:
        _COMMANDS.append((command, arg_names))
        return command

    return register


def _create_run(args: Arguments) -> Run:
    return Run(
        **{
            name: value
            for name in ("today", "user", "run_id")
            if (value := getattr(args, name))
        }
    )


def _read_landing(warehouse: Warehouse, args: Arguments) -> Landing:
    return read_landing(
        warehouse.spark, args.landing, warehouse.read(RATE_SERIES), args.empty_as_zero
    )


def _read_requests(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.spark.read.schema(SETUP_REQUESTS.columns).parquet(args.requests)


def _get_period(args: Arguments) -> Period:
    return Period(args.start, args.end)


def _get_missed_dates(run: Run, args: Arguments) -> list[date]:
    return [
        args.first_missed + timedelta(offset)
        for offset in range((run.today - args.first_missed).days + 1)
    ]


@_register_command("--adopt", "--bucket-mb")
def init(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Create missing tables and seed the default currencies."""
    warehouse = replace(warehouse, bucket_bytes=args.bucket_mb << 20)
    for spec in STORED_TABLES:
        if (
            args.adopt
            and has_dataset(warehouse.spark, args.adopt, spec)
            and warehouse.table(spec).is_empty()
        ):
            warehouse.adopt(args.adopt, spec)
    warehouse.create_missing_tables()
    return setup.seed_currencies(warehouse, run)


@_register_command("requests")
def seed(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Add requested series and currencies."""
    requests_df = _read_requests(warehouse, args)
    return [
        setup.seed_series(warehouse, run, requests_df),
        setup.seed_currencies(warehouse, run, requests_df),
    ]


@_register_command("requests", "landing")
def onboard(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Add requested series and currencies, then backfill the full history and publish rates for the new ones."""
    return onboarding.onboard(
        warehouse, run, _read_requests(warehouse, args), args.landing
    )


@_register_command("landing", "--service", "--connections", "--empty-as-zero")
def ingest(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Run the daily source ingestion job."""
    service = daily.Service(*args.service, args.connections) if args.service else None
    return daily.ingest_daily(
        warehouse, run, args.landing, service=service, empty_as_zero=args.empty_as_zero
    )


@_register_command()
def sync(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Run the daily business sync job."""
    return daily.sync_business(warehouse, run)


@_register_command("landing", "--every", "--publish", "--empty-as-zero")
def watch(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Stream rate files from the landing folder, resuming from the last checkpoint."""
    run_factory = (lambda: _create_run(args)) if args.publish else None
    stream_downloads(
        warehouse, args.landing, run_factory, args.every, args.empty_as_zero
    ).awaitTermination()
    return {"outcome": "CAUGHT_UP"}


@_register_command("landing", "data_url", "--start", "--end", "--connections")
def download(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Download a file for each active series, optionally limited to a date range."""
    requests_df = build_series_requests(
        warehouse.read(RATE_SERIES), run.today, _get_period(args), args.data_url
    )
    return download_or_fail(warehouse, requests_df, args.landing, args.connections)


@_register_command("landing")
def pack(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Compact new rate files by appending them to the landing folder's Parquet datasets."""
    return {
        "files_packed": compact_new_files(
            warehouse.spark, args.landing, warehouse.read(RATE_SERIES)
        )
    }


@_register_command("landing", "--empty-as-zero")
def append(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Incrementally load observations dated after each series' last published rate."""
    return reloads.append_new_observations(warehouse, _read_landing(warehouse, args))


@_register_command("landing", "--empty-as-zero")
def replay(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Load the files downloaded for a specific period, leaving other dates unchanged."""
    return reloads.replay_periods(warehouse, _read_landing(warehouse, args))


@_register_command("landing", "--empty-as-zero")
def rebuild(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Rebuild the observations table from all full and partial downloads in the landing folder."""
    return reloads.rebuild_from_archive(warehouse, _read_landing(warehouse, args))


@_register_command("landing", "file_name", "--empty-as-zero")
def roll_back(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Overwrite a series with the contents of one of its landing files."""
    landing = _read_landing(warehouse, args)
    file = (
        landing.files.filter(landing.files.file_name == args.file_name)
        .orderBy("file_id", ascending=False)
        .first()
    )
    if file is None:
        raise FileNotFoundError(f"{args.file_name} is not in {args.landing}")
    return reloads.reload_series(warehouse, landing, file.series_key, file.file_id)


@_register_command("--dry-run")
def snapshot(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Snapshot the current tariffs under the run date."""
    return snapshots.take_snapshot(warehouse, run.today, args.dry_run)


@_register_command()
def price_list(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Show the latest stored tariff for each series."""
    return get_latest_stored_tariffs(warehouse.read(TARIFF_SNAPSHOTS))


@_register_command("--start", "--end")
def backfill(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Rebuild historical month-end snapshots."""
    return snapshots.backfill_snapshots(
        warehouse, args.end or run.today, args.start or FIRST_RATE_DATE
    )


@_register_command("--start", "--end")
def merge(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Repair the business history, including dates before the watermark."""
    return history.merge_history(warehouse, run, _get_period(args))


@_register_command("first_missed")
def catch_up(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Backfill missed history syncs through the run date."""
    return history.backfill_missed_syncs(warehouse, run, _get_missed_dates(run, args))


@_register_command("landing", "first_missed")
def cycle(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Backfill missed reloads through the run date and show every active series' state after each reload."""
    run_reload_cycle(warehouse, run, args.landing, _get_missed_dates(run, args))
    return warehouse.read(RELOAD_STATES)


@_register_command("--start", "--end", "--per-currency")
def publish(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Publish current rates if the period passes the audit."""
    publish_fn = (
        publishing.publish_clean_currencies
        if args.per_currency
        else publishing.publish_if_clean
    )
    return publish_fn(warehouse, run, _get_period(args))


@_register_command("--lookback-years")
def quality(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Write the post-load data quality report."""
    return reports.write_quality_report(warehouse, run.today, args.lookback_years)


@_register_command("folder")
def profile(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Profile the CSV files in a folder."""
    return reports.profile_folder(warehouse, args.folder)


@_register_command("folder", "file_name", "--duplicates")
def typed(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Read a CSV file from a folder as a table with inferred types and parsed dates."""
    read_fn = typed_duplicates if args.duplicates else typed_records
    return read_fn(CsvFiles.read(warehouse.spark, args.folder), args.file_name)


@_register_command("series_keys")
def last_rate_date(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Show the last published rate date for each given series, or null if it has none."""
    return lookup_last_rate_dates(warehouse.read(OBSERVATIONS), args.series_keys)


@_register_command("--start")
def blockers(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """List anomalies through the run date that block publishing and cannot be fixed by a merge."""
    return diagnostics.publish_blockers(warehouse, Period(args.start, run.today))


@_register_command()
def behind_watermark(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """List revisions and gaps before the watermark, which the daily sync does not pick up."""
    return diagnostics.changes_behind_watermark(warehouse)


@_register_command()
def missed_snapshots(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """List the month ends before the run date that have no snapshot."""
    return diagnostics.missed_snapshots(warehouse, run.today)


@_register_command("landing")
def bad_lines(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """List landing file lines that fail validation, with their rejection reasons."""
    return get_rejected_lines(
        validate_lines(read_landing(warehouse.spark, args.landing).lines)
    )


@_register_command()
def unused_folders(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """List folders of superseded data left by earlier runs. Nothing is deleted."""
    return [
        folder
        for name in warehouse.table_names()
        for folder in warehouse.table(name).unused_folders()
    ]


@_register_command("statement")
def sql(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Query the stored tables, reports and rate views by name."""
    referenced_names = [
        name
        for name in (*warehouse.table_names(), *RELATIONS)
        if name in args.statement.lower()
    ]
    return RateViews(warehouse, run, referenced_names).sql(args.statement)


@_register_command("name", "folder")
def query(warehouse: Warehouse, run: Run, args: Arguments) -> object:
    """Run a predefined query on a folder of Parquet tables, without accessing the warehouse."""
    return QUERIES[args.name](warehouse.spark, args.folder)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", default="warehouse", help="the folder of the stored tables"
    )
    common_parser.add_argument("--today", **_DATE, help="the run date")
    common_parser.add_argument(
        "--user", help="the name that changed rows are stamped with"
    )
    common_parser.add_argument("--run-id", help="the id of a stopped run to resume")
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all result rows to this new folder instead",
    )
    parser = argparse.ArgumentParser(
        prog="ratemill", description="Exchange-rate jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS:
        name, summary = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name:30}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
            )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is query and (args.today or args.user):
        parser.error(
            "ready-made queries have a fixed date and user; the other commands take --today and --user"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run = _create_run(args)
    log.info("run id: %s", run.run_id)

    warehouse = Warehouse(build_session(), args.warehouse)
    if (
        args.command not in (init, profile, typed, query)
        and not warehouse.table_names()
    ):
        parser.error(f"{args.warehouse} has no tables; check the path or run init")
    result = args.command(warehouse, run, args)
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2, default=str))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
