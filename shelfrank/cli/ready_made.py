"""Command for running a predefined job by name."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from shelfrank.cli.commands import Commands, Results
from shelfrank.queries.registry import discover_jobs


def _run_job(spark: SparkSession, args: Namespace) -> Results:
    """Run a predefined job on a directory of input tables."""
    job = discover_jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        return {"result": job(spark, args.tables_dir, output_dir=args.output_dir)}
    return {"result": job(spark, args.tables_dir)}


def register(commands: Commands) -> None:
    """Register the run command, listing each job and its summary in the help text."""
    jobs = discover_jobs()
    parser = commands.add("run", _run_job, "tables")
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
