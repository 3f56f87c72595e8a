"""Build recommendation models from rating exports, keep their data up to date, and serve recommendations."""

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.cli import deliveries, following, ready_made
from shelfrank.session import build_session
from shelfrank.sources.parquet import write_parquet
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.storage import MissingInputError, join_path

MAX_DISPLAY_ROWS = 50


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
