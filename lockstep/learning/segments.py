"""K-means clustering of tickers by their unit-norm return profiles.

Clustering is deterministic. Initial centroids are sampled using ticker hashes, and profiles are quantized to
integers before summing, so results don't depend on row order or partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.vectors import from_matrix, to_matrix

# Profiles within this distance are identical up to rounding error.
SAME_PROFILE_TOLERANCE = 1e-9
# Fixed-point resolution for summing profiles. A long holds the sum of 100 million profiles without overflow.
_QUANTIZATION_STEP = 2.0**-36


def _find_nearest_centroids(
    profile: pa.Array, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vectors = to_matrix(profile)
    return vectors, np.argmin(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )


def _assign_segments(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign each profile to the `segment` of its nearest centroid and add its `distance` from that segment's mean."""

    @F.arrow_udf("segment int, distance double")
    def assign_segment(profile: pa.Array) -> pa.Array:
        vectors, segment = _find_nearest_centroids(profile, centroids)
        distance = np.linalg.norm(vectors - means[segment], axis=1)
        return pa.StructArray.from_arrays(
            [segment.astype(np.int32), distance], ["segment", "distance"]
        )

    return profiles.withColumn("place", assign_segment("profile")).select(
        "ticker", "profile", "place.*"
    )


def _seed_centroids(
    profiles: DataFrame, centroids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Add centroids up to `n_segments`, sampling with probability proportional to squared distance (k-means++)."""
    while len(centroids) < n_segments:
        candidates = _assign_segments(profiles, centroids, centroids).filter(
            f"distance > {SAME_PROFILE_TOLERANCE}"
        )
        sampling_key = F.expr(
            f"-ln(xxhash64(ticker, {len(centroids)}) / pow(2, 64) + 0.5) / (distance * distance)"
        )
        if not (sampled_row := candidates.orderBy(sampling_key, "ticker").first()):
            break
        centroids = np.vstack([centroids, sampled_row.profile])
    return centroids


def _compute_cluster_means(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and mean of each non-empty cluster."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The first column holds the ticker count.
        partial_sums = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for batch in batches:
            vectors, segment = _find_nearest_centroids(batch["profile"], centroids)
            np.add.at(
                partial_sums,
                segment,
                np.insert(
                    np.rint(vectors / _QUANTIZATION_STEP).astype(np.int64), 0, 1, axis=1
                ),
            )
        yield pa.record_batch([from_matrix(partial_sums.reshape(1, -1))], ["tallies"])

    partials_df = profiles.select("profile").mapInArrow(
        compute_partial_sums, "tallies array<long>"
    )
    totals_df = (
        partials_df.selectExpr("posexplode(tallies)")
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    sums = (
        totals_df.toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
        .reshape(len(centroids), -1)
    )
    sums = sums[sums[:, 0] > 0]
    return sums[:, 0], sums[:, 1:] * _QUANTIZATION_STEP / sums[:, :1]


def cluster_assets(
    profiles: DataFrame, n_segments: int = 5, tolerance: float = 1e-4
) -> DataFrame:
    """Run k-means and return each ticker's zero-based `segment` and its `distance` from that segment's mean profile.

    Stops when an iteration reduces the mean squared distance by less than `tolerance`. Convergence is guaranteed.
    """
    if not (seed_row := profiles.orderBy(F.xxhash64("ticker"), "ticker").first()):
        return profiles.selectExpr("ticker", "0 AS segment", "0D AS distance")
    means = np.array([seed_row.profile])
    objective = -np.inf
    while True:
        centroids = _seed_centroids(profiles, means, n_segments)
        sizes, means = _compute_cluster_means(profiles, centroids)
        prev_objective = objective
        objective = sizes @ (means**2).sum(axis=1) / sizes.sum()
        if objective - prev_objective < tolerance and len(means) == len(centroids):
            return _assign_segments(profiles, centroids, means).drop("profile")
