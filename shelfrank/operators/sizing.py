"""Partition sizing for workloads whose per-row cost Spark cannot estimate."""

from math import ceil
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.storage import get_size_bytes

# Sample at most this many files to estimate a table's size, since each file requires a storage call.
MAX_SAMPLED_FILES = 32


def compute_task_count(
    spark: SparkSession, num_rows: float, min_rows: int, max_rows: int
) -> int:
    """Return a task count that uses as many cores as ``min_rows`` per task allows, with at most ``max_rows`` each."""
    usable_cores = min(spark.sparkContext.defaultParallelism, int(num_rows // min_rows))
    return max(1, usable_cores, ceil(num_rows / max_rows))


def round_up_to_core_multiple(spark: SparkSession, num_tasks: int) -> int:
    """Round ``num_tasks`` up to a multiple of the core count if there are more tasks than cores.

    Each iteration of a repeated step waits for its last wave of tasks, so that wave should use every core too.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_tasks + -num_tasks % num_cores if num_tasks > num_cores else num_tasks


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size in bytes of the input files of ``df``, or return 0 if it has none."""
    if not (files := sorted(df.inputFiles())):
        return 0
    sampled_files = files[:: ceil(len(files) / MAX_SAMPLED_FILES)]
    return len(files) * fmean(
        get_size_bytes(df.sparkSession, unquote(file)) for file in sampled_files
    )
