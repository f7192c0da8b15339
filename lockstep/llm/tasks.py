"""Helpers for running Python functions over a partition's rows with bounded memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

Rows = Iterator[tuple]


def map_partition_rows(
    rows: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It takes row tuples and returns tuples matching `schema`.

    Numeric and boolean arrays are passed as numpy arrays. Rows are transferred as Arrow batches, and only about
    a megabyte of them is held as Python objects at a time.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _to_batches(func(_to_rows(batches)), fields), schema
    )


def _to_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(*map(_to_values, batch.slice(start, rows_per_slice).columns))


def _to_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _to_batches(rows: Iterable[tuple], fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(rows, _estimate_row_size, SLICE_BYTES):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*batch), fields)
        ]
        yield pa.record_batch(columns, schema=fields)


def _estimate_row_size(row: tuple) -> int:
    return sum(len(value) + 8 if hasattr(value, "__len__") else 8 for value in row)


def batch_by_size(
    items: Iterable, size: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `limit`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


class WorkerSingleton:
    """An object, such as a tokenizer, that is built once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        # A worker caches a broadcast value for as long as its tasks use it.
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]


class BoundedCache(dict):
    """Memoizes a function by argument. The cache is cleared once the total length of its keys exceeds `capacity`."""

    def __init__(self, func: Callable, capacity: int):
        super().__init__()
        self._function = func
        self._capacity = capacity
        self._held = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._held > self._capacity:
            self.clear()
            self._held = 0
        self._held += len(key) + 1
        result = self[key] = self._function(key)
        return result
