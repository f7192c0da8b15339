"""SparkSession setup and configuration helpers. The jobs also run on any other session."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job overflows the default codegen cache of 100 classes. Jobs and micro-batches can only share
    # generated classes if class names omit the stage ID and cloned sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Minimum shuffle partition count for the input that the session most recently read.
_FITTED_TASKS_KEY = "spark.lockstep.fittedTasks"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lockstep").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark):
        # In local mode, listing directories on the driver is faster than launching a task for each.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 2000)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at two per core in local mode and raised if the input needs more."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    baseline = (
        min(configured, 2 * spark.sparkContext.defaultParallelism)
        if is_single_machine(spark)
        else configured
    )
    return max(baseline, int(spark.conf.get(_FITTED_TASKS_KEY, "0")))


def set_min_shuffle_partitions(spark: SparkSession, n_partitions: int) -> None:
    """Set the session's minimum shuffle partition count until the next call.

    The setting outlives the calling job, whose result is evaluated lazily. A user-set initialPartitionNum is preserved.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) in (
        None,
        spark.conf.get(_FITTED_TASKS_KEY, None),
    ):
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)
        else:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)
    spark.conf.set(_FITTED_TASKS_KEY, n_partitions)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares only the catalog and storage, and inherits the minimum shuffle partition count."""
    new_session = spark.newSession()
    set_min_shuffle_partitions(new_session, int(spark.conf.get(_FITTED_TASKS_KEY, "0")))
    return new_session


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each action ends instead of at the next JVM garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently so that small stages don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
