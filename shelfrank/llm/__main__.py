"""Run a text operator with default settings on a directory of tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import queries
from shelfrank.session import build_session
from shelfrank.sources.scratch import scratch_scope

JOBS = (
    queries.archived_pages,
    queries.main_texts,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.license_matches,
    queries.language_model_scores,
    queries.token_counts,
    queries.mix_usage,
)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="python -m shelfrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="a new folder for the result"
        )
        if job is queries.archived_pages:
            subparser.add_argument(
                "--archive-dir", required=True, help="a new folder for the archives"
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
