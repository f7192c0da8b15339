"""Correlation matrices partitioned into row blocks (strips), for dense linear algebra that Spark's functions lack.

Each strip has a bounded number of cells, so a typical matrix fits in one strip and a wide one spans many tasks.
Null or missing cells are treated as zero. Arrays are serialized as raw float64 bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lockstep.operators.matrix import MATRIX_KEYS
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.sources.scratch import materialize

STRIP_CELLS = 2**20
_BATCH_BYTES = 2**20

Rows = Iterator[SimpleNamespace]


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge within its tolerance."""


def unpack_vectors(buffer: bytes, n_assets: int) -> np.ndarray:
    """Deserialize float64 bytes into a 2D array with one vector per row."""
    return np.frombuffer(buffer).reshape(-1, n_assets)


def build_matrix_index(cells: DataFrame, cells_per_strip: int) -> DataFrame:
    """Return each `ticker`'s matrix index (`place`), the matrix size (`n_assets`) and the rows per strip (`height`)."""
    matrix_window = Window.partitionBy(*MATRIX_KEYS)
    matrix_index = cells.where("ticker_a = ticker_b").select(
        *MATRIX_KEYS,
        F.col("ticker_a").alias("ticker"),
        (F.row_number().over(matrix_window.orderBy("ticker_a")) - 1).alias("place"),
        F.count("*").over(matrix_window).alias("n_assets"),
    )
    return materialize(
        matrix_index.withColumn(
            "height", F.expr(f"greatest({cells_per_strip} DIV n_assets, 1)")
        )
    )


def to_strips(cells: DataFrame, matrix_index: DataFrame) -> DataFrame:
    """Pack each matrix into `n_strips` dense blocks, with the `values` and row offset (`first`) of each `strip`."""
    keys = [*MATRIX_KEYS, "n_assets", "n_strips", "strip", "first"]
    indexed_cells = (
        cells.join(
            matrix_index.withColumnRenamed("ticker", "ticker_a"),
            [*MATRIX_KEYS, "ticker_a"],
        )
        .join(
            matrix_index.selectExpr(
                *MATRIX_KEYS, "ticker AS ticker_b", "place AS across"
            ),
            [*MATRIX_KEYS, "ticker_b"],
        )
        .selectExpr(
            *MATRIX_KEYS,
            "n_assets",
            "ceil(n_assets / height) AS n_strips",
            "place DIV height AS strip",
            "place - place % height AS first",
            "place % height AS down",
            "across",
            "coalesce(correlation, 0) AS value",
        )
    )

    def pack_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = batch["cells"].value_lengths().to_numpy().cumsum()
            columns = (
                np.split(column.to_numpy(), end_offsets[:-1])
                for column in batch["cells"].flatten().flatten()
            )
            strips = []
            for n_assets, row_idx, col_idx, values in zip(
                batch["n_assets"].to_pylist(), *columns
            ):
                strip = np.zeros((row_idx.max() + 1, n_assets))
                strip[row_idx, col_idx] = values
                strips.append(strip.tobytes())
            yield batch.select(keys).append_column(
                "values", pa.array(strips, pa.binary())
            )

    schema = StructType(
        [*indexed_cells.select(keys).schema, *StructType.fromDDL("values binary")]
    )
    grouped = (
        repartition_by_keys(indexed_cells, *keys)
        .groupBy(keys)
        .agg(F.expr("collect_list((down, across, value)) AS cells"))
    )
    return materialize(grouped.mapInArrow(pack_strips, schema))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[Rows], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each group through `func` and prepend the matrix keys to its output rows, which must match `schema`.

    Groups are transferred to and from Python in batches, because for a small matrix the per-group overhead
    would exceed the cost of the computation.
    """
    output_schema = StructType(
        [*df.select(MATRIX_KEYS).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            SimpleNamespace(**row) for batch in batches for row in batch.to_pylist()
        )
        results, n_bytes = [], 0
        for key, group in groupby(input_rows, attrgetter(*MATRIX_KEYS, *keys)):
            for row in func(group):
                results.append(dict(zip(MATRIX_KEYS, key)) | row)
                n_bytes += sum(
                    len(value) if isinstance(value, bytes) else 8
                    for value in results[-1].values()
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, n_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        repartition_by_keys(df, *MATRIX_KEYS, *keys)
        .sortWithinPartitions(*MATRIX_KEYS, *keys)
        .mapInArrow(process_partition, output_schema)
    )
