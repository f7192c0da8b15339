"""Scale the shuffle partition count to the input size.

Adaptive execution coalesces small shuffle partitions, but never splits those of an aggregate, a window or a bucket of
pairs. With a fixed partition count, each task's work and spill would grow linearly with the data.
"""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lockstep.session import setting

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory. File contents are not read."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    return files_df.agg(F.sum("length")).first()[0] or 0


def scale_shuffle_partitions(
    spark: SparkSession, table_paths: Iterable[str], partition_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily use one shuffle partition per `partition_bytes` of the largest table.

    The partition count never drops below the session's current setting.
    """
    max_bytes = max((stored_bytes(spark, path) for path in table_paths), default=0)
    return setting(
        spark,
        _SHUFFLE_PARTITIONS_KEY,
        max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            ceil(max_bytes / partition_bytes),
        ),
    )
