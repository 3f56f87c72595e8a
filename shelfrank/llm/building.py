"""Resumable training set builds under a single root directory.

Each step's directory is keyed by a hash of the input file fingerprints and the step names so far, and every attempt
writes to a new subdirectory. Completed steps are reused, new input triggers a rebuild, and nothing is overwritten.
Changes to a stage's code are not detected, so use a different root directory after changing it.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.mixing import write_shards
from shelfrank.llm.queries import read_table, table_path
from shelfrank.operators.joins import union_all
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.storage import list_complete_subfolders, fingerprint, join_path

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "benchmark")


@dataclass(frozen=True)
class TrainingSet:
    """Build result: the shard directory, plus the input and stage output ``tables`` keyed by name in run order."""

    shard_dir: str
    tables: dict[str, DataFrame]

    def funnel(self) -> DataFrame:
        """Return row counts per ``source``, including null, with one column per table."""
        union_df = union_all(
            df.select("source", F.lit(name).alias("step"))
            for name, df in self.tables.items()
        )
        return union_df.groupBy("source").agg(
            *(F.count_if(F.col("step") == name).alias(name) for name in self.tables)
        )


class _StepRunner:
    """Runner for resumable steps, each depending on the input files and all preceding steps."""

    def __init__(
        self, spark: SparkSession, root: str, input_paths: Sequence[str]
    ) -> None:
        self._spark, self._root = spark, root
        self._history = hashlib.sha1(
            repr([(path, fingerprint(spark, path)) for path in input_paths]).encode()
        )

    def once(self, name: str, write: Callable[[str], None]) -> str:
        """Return the next step's output directory, calling ``write`` unless a previous run completed the step."""
        self._history.update(f"/{name}".encode())
        step_dir = join_path(self._root, f"{name}-{self._history.hexdigest()[:12]}")
        if completed_attempts := list_complete_subfolders(self._spark, step_dir):
            log.info("keeping %s", name)
            return join_path(step_dir, completed_attempts[0])
        attempt_dir = join_path(step_dir, uuid.uuid4().hex)
        with scratch_scope(self._spark):
            write(attempt_dir)
        log.info("finished %s", name)
        return attempt_dir

    def apply(
        self, name: str, stage: Stage, docs: DataFrame, tables_dir: str
    ) -> DataFrame:
        """Run the next stage if needed and read back its Parquet output."""
        output_dir = self.once(
            name, lambda path: stage(self._spark, docs, tables_dir).write.parquet(path)
        )
        return self._spark.read.parquet(output_dir)


def build_training_set(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], tables_dir: str, root: str
) -> TrainingSet:
    """Run the incomplete ``stages`` on ``documents`` and write the shards. The last stage must produce the mix."""
    runner = _StepRunner(
        spark, root, [table_path(tables_dir, name) for name in INPUT_TABLES]
    )
    docs = read_table(spark, tables_dir, "documents")
    tables = {"input": docs}
    for name, stage in stages:
        docs = tables[name] = runner.apply(name, stage, docs, tables_dir)
    return TrainingSet(
        runner.once("shards", lambda path: write_shards(docs, path)), tables
    )
