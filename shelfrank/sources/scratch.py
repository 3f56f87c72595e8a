"""Intermediate tables on the cluster's shared storage.

A result that is read more than once, or that ends an iteration, is materialized under ``spark.checkpoint.dir``.
Unlike cached data, it survives executor loss, and Spark plans downstream joins from its actual size.
"""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfrank.concurrency import run_in_parallel
from shelfrank.sources.storage import join_path, resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Rows = TypeVar("_Rows", DataFrame, RDD)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_releasing_blocks: Counter[SparkSession] = Counter()
_releasing_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and enable MLlib checkpointing there.

    Only a local session may omit ``spark.checkpoint.dir``; it then falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfrank-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or in the shared folder if there is none."""
    return join_path(
        _scope_folder.get() or get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or join_path(
        get_shared_folder(spark), f"output-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated folder and delete it on exit.

    Use it for work that writes its results elsewhere: DataFrames built in the block cannot be read after it.
    """
    scope_dir = new_scratch_path(spark, "scope")
    file_system, hadoop_path = resolve(spark, scope_dir)
    file_system.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark clean up each query's shuffle files as soon as the query finishes.

    Otherwise they remain until garbage collection runs on the driver. Blocks may overlap across threads.
    """
    with _releasing_lock:
        manages_setting = (
            _releasing_blocks[spark] > 0
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() != "true"
        )
        if manages_setting:
            _releasing_blocks[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if manages_setting:
            with _releasing_lock:
                _releasing_blocks[spark] -= 1
                if not _releasing_blocks[spark]:
                    del _releasing_blocks[spark]
                    spark.conf.set(SHUFFLE_CLEANUP_SETTING, False)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage, using ``session`` if given."""
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: _Rows) -> Iterator[_Rows]:
    """Persist ``rows`` for the duration of the block. They should be cheap to recompute from a stored table."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent tables in parallel."""
    return run_in_parallel(
        tables[0].sparkSession, *(partial(materialize, table) for table in tables)
    )
