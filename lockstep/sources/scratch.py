"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lockstep.session import is_single_machine
from lockstep.sources.files import ManagedDirectory, is_local, is_visible_to_executors

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single machine may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lockstep-"))
    return context.getCheckpointDir()


@cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    """Return this application's subdirectory of `shared`. It is deleted when the application exits."""
    spark = SparkSession.getActiveSession() or SparkSession(context)
    app_dir = ManagedDirectory(spark, shared, "lockstep")
    app_dir.remove_at_exit()
    if (
        not is_single_machine(spark)
        and is_local(spark, shared)
        and not is_visible_to_executors(spark, app_dir.path)
    ):
        raise RuntimeError(
            f"spark.checkpoint.dir is {shared}, which lies on one machine's own disk"
        )
    return app_dir.path


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Return a new managed directory in shared scratch space."""
    return ManagedDirectory(
        spark,
        _scope.get()
        or _get_application_dir(spark.sparkContext, get_checkpoint_dir(spark)),
        prefix,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, so that streaming jobs don't leak them."""
    scope_dir = create_scratch_dir(spark, "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def _write_and_read_back(df: DataFrame, folder: ManagedDirectory) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage of a reused result. Unlike a checkpoint, it also gives Spark
    accurate size statistics for deciding whether to use a broadcast join.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession, "rows"))


class IterationStore:
    """Scratch storage for the state of an iterative computation. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._latest: ManagedDirectory | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the new state. The DataFrame returned by the previous call is no longer readable."""
        iteration_dir = create_scratch_dir(df.sparkSession, "pass")
        materialized_df = _write_and_read_back(df, iteration_dir)
        if self._latest:
            self._latest.remove()
        self._latest = iteration_dir
        return materialized_df
