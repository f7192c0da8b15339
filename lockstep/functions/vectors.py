"""Helpers for fixed-length array columns, with Arrow/NumPy conversions for the dense linear algebra Spark lacks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(column: str, length: int) -> Column:
    """Aggregate arrays into their element-wise sum. Shorter arrays are treated as zero-padded."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum(get({column}, {i})), 0)' for i in range(length))})"
    )


def squared_l2_norm(vector: Column) -> Column:
    """Return the sum of an array's squared elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a NumPy matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
