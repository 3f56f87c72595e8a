"""SparkSession factory with defaults tuned for these jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every lookup table partition fits this threshold, to avoid sorting the ratings.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries and add no JARs of their own, so share and cache the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfrank", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULTS``, overridden by ``settings``.

    The master, executor sizes, shuffle partitions and ``spark.checkpoint.dir`` depend on the cluster and
    are left to ``spark-submit``.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((DEFAULTS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
