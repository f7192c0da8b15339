"""Shared helpers for the embedding operators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from lockstep.llm.corpus import deduplicate_by_id

# Spark orders NaN above infinity, so this also rejects NaN.
IS_FINITE_SQL = "coalesce(forall(embedding, x -> abs(x) < double('Infinity')), false)"


def deduplicate_embeddings(embeddings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `vec_id`, `embedding` and `extra_columns`, keeping one row per id with `deduplicate_by_id`."""
    selected_df = embeddings_df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "embedding", *extra_columns
    )
    return deduplicate_by_id(selected_df, "vec_id", "embedding")


def to_padded_matrix(vectors: Sequence[Sequence[float]], width: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis. The result is exact for integers."""
    return np.einsum("...i,...i->...", vectors, vectors)
