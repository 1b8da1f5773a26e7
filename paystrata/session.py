"""SparkSession setup shared by the CLI, tests and scheduled jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings only tune execution; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow AQE to coalesce and split the partitions of cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cache the generated code for all stages of a job, since streams reuse it in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `settings`.

    If `master` is omitted, the master configured by spark-submit is used.
    """
    builder = SparkSession.builder.appName("paystrata")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to one task per core, not one per path."""
    num_tasks = spark.sparkContext.defaultParallelism
    return defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )
