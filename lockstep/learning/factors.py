"""Common market factors from principal component analysis (PCA).

With the unit-norm profiles as the rows of Z, the correlation matrix is Z Z', which has one row per ticker.
The Gram matrix Z' Z has the same nonzero eigenvalues but only one row per trading day, and is a simple sum over
tickers. A ticker's factor loading is the dot product of its profile with an eigenvector of the Gram matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.vectors import to_matrix


def compute_gram_matrix(profiles: DataFrame, length: int) -> np.ndarray:
    """Compute Z' Z by summing within each partition and then across partitions."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((length, length))
        for batch in batches:
            vectors = to_matrix(batch["profile"])
            partial_gram += vectors.T @ vectors
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    partials_df = profiles.select("profile").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    gram = np.zeros((length, length))
    for cell, product in partials_df.groupBy("cell").agg(F.sum("product")).collect():
        gram.flat[cell] = product
    return gram


def compute_factor_loadings(
    profiles: DataFrame, length: int, n_factors: int = 3
) -> DataFrame:
    """Compute each ticker's loadings on the top `n_factors` factors and the fraction of its variance they explain."""
    eigenvalues, eigenvectors = np.linalg.eigh(compute_gram_matrix(profiles, length))
    factors = np.zeros((length, n_factors))
    for i, column in enumerate(
        np.flatnonzero(eigenvalues > 1e-12 * eigenvalues[-1])[::-1][:n_factors]
    ):
        eigenvector = eigenvectors[:, column]
        # An eigenvector's sign is arbitrary, so normalize it for reproducible results.
        factors[:, i] = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
    output_cols = [*(f"loading_{i + 1}" for i in range(n_factors)), "explained"]

    def project_onto_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = to_matrix(batch["profile"]) @ factors
            explained_variance = np.minimum((loadings**2).sum(axis=1), 1)
            yield pa.record_batch(
                [batch["ticker"], *loadings.T, explained_variance],
                ["ticker", *output_cols],
            )

    schema = ", ".join(["ticker string", *(f"{name} double" for name in output_cols)])
    return profiles.select("ticker", "profile").mapInArrow(project_onto_factors, schema)
