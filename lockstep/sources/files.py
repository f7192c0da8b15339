"""File utilities that work on any Hadoop-compatible file system Spark is configured for."""

import os
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, file: str) -> str:
    """Return the fully qualified path, e.g. hdfs://host/folder."""
    fs, path = _get_filesystem_and_path(spark, file)
    return fs.makeQualified(path).toString()


def is_local(spark: SparkSession, file: str) -> bool:
    """Return whether the path resolves to each node's local file system."""
    return qualify_path(spark, file).startswith("file:")


def is_visible_to_executors(spark: SparkSession, folder: str) -> bool:
    """Return whether executors can see a local directory (e.g. a shared mount), probing with one task per core."""
    dir_exists = F.udf(os.path.isdir, "boolean")(
        F.lit(qualify_path(spark, folder).removeprefix("file:"))
    )
    n_cores = spark.sparkContext.defaultParallelism
    return (
        spark.range(n_cores, numPartitions=n_cores)
        .agg(F.bool_and(dir_exists))
        .first()[0]
    )


def exists(spark: SparkSession, file: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, file)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    temp_file = f"{file}.{uuid4().hex}.draft"
    fs, path = _get_filesystem_and_path(spark, temp_file)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_file, file)


def move(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, target = _get_filesystem_and_path(spark, new)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, old)[1], target
    ):
        raise FileExistsError(f"cannot move {old} to {new}")


class ManagedDirectory:
    """A directory with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(path, True)

    def remove_parts(self, names: Iterable[str]) -> None:
        """Delete the named subdirectories."""
        for name in names:
            fs, path = _get_filesystem_and_path(self._spark, f"{self.path}/{name}")
            fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        fs, path = _get_filesystem_and_path(self._spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
