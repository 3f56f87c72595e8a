"""Sharded Parquet output of a mixture, for sequential reads during training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.sizing import compute_task_count

MAX_SHARDS_PER_TASK = 16


def write_shards(docs: DataFrame, output_dir: str) -> None:
    """Write materialized ``Mixture.documents`` rows to ``output_dir``, which must not exist, one file per ``shard``.

    Each file is written under ``shard=<number>`` and sorted by ``position``. Shards are roughly equal in size
    regardless of source skew, so no task handles more than a few shards of data. Empty input produces no shards.
    """
    num_shards = docs.agg(F.max("shard") + 1).first()[0] or 0
    partitioned = docs.repartitionById(
        compute_task_count(docs.sparkSession, num_shards, 1, MAX_SHARDS_PER_TASK),
        "shard",
    )
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)
