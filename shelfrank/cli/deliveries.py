"""Commands for incremental CSV files delivered after the initial exports."""

from argparse import Namespace

from pyspark.sql import SparkSession

from shelfrank.cli.commands import Commands, Results
from shelfrank.plans.deliveries import (
    CATALOG,
    USERS,
    DimensionTable,
    audit_deliveries,
    read_delivered_lines,
)
from shelfrank.sources.csv_files import FEEDS, read_csv

_FEEDS = {feed.name: feed for feed in FEEDS}
_DIMENSIONS = {dimension.feed.name: dimension for dimension in (USERS, CATALOG)}


def _run_audit(spark: SparkSession, args: Namespace) -> Results:
    """Count malformed lines per delivered file and quarantine those rejected by the cleaning rules."""
    lines_df = read_delivered_lines(spark, args.inbox_dir, _FEEDS[args.feed])
    return {"audit": audit_deliveries(lines_df, args.quarantine_dir)}


def _run_upsert(spark: SparkSession, args: Namespace) -> Results:
    """Upsert delivered user or book files into their dimension table, keeping the latest record per id."""
    dimension = _DIMENSIONS[args.feed]
    lines_df = read_delivered_lines(spark, args.inbox_dir, dimension.feed)
    table = DimensionTable(spark, args.state_dir, dimension)
    if args.export:
        table.load_export(read_csv(spark, args.export, dimension.feed))
    table.merge_lines(lines_df)
    return {args.feed: table.read()}


def register(commands: Commands) -> None:
    """Register the audit and merge commands."""
    commands.add("audit", _run_audit, "inbox", "quarantine").add_argument(
        "feed", choices=_FEEDS
    )
    merge_parser = commands.add("merge", _run_upsert, "inbox", "state")
    merge_parser.add_argument("feed", choices=_DIMENSIONS)
    merge_parser.add_argument(
        "--export", help="the CSV export that the table starts from; needed only once"
    )
