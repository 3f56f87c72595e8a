"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_STEPS = 4


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool to make use of otherwise idle cores.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
