"""Run a predefined corpus report and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from ratemill.llm import queries
from ratemill.session import build_session
from ratemill.sources import files
from ratemill.sources.scratch import scratch_scope

REPORTS = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.shard_assignment,
    queries.source_mixture,
    queries.secret_findings,
    queries.quality_scores,
    queries.token_counts,
    queries.toxicity_scores,
    queries.personal_data_findings,
    queries.token_round_trip,
    queries.strongest_collocations,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ratemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "corpus",
            help="the folder with the tables that it reads, such as documents.parquet",
        )
        subparser.add_argument(
            "output", help="a new folder, which appears only once the report is whole"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session()
    output_path = args.output.rstrip("/")
    if files.exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    with scratch_scope(), files.written_whole(spark, output_path) as staging_path:
        args.report(spark, args.corpus).write.parquet(staging_path)


if __name__ == "__main__":
    main()
