"""Dense clusters of near-duplicate vectors, which are the hot keys of a similarity join.

A dense cluster is a ball whose angular diameter is at most the match threshold angle. Any two vectors in it match, so
they need no pairwise comparison. Clusters are estimated from a sample, but this only affects performance: every match
is found even without them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import acos, cos, pi
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.subspaces import l2_normalize

# Angular margin, well above floating-point rounding error.
_RADIUS_TOLERANCE = 1e-6
_MIN_CLUSTER_SAMPLES = 3


@dataclass(frozen=True)
class DenseCluster:
    """The vectors within angle `radius` of the unit vector `centre`. `number` is a 1-based id; `size` is estimated."""

    number: int
    centre: np.ndarray
    radius: float
    size: float

    def holds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the unit vectors inside the cluster."""
        return unit_vectors @ self.centre >= cos(self.radius)

    def may_link(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of the unit vectors close enough that they could match a cluster member."""
        return unit_vectors @ self.centre >= cos(
            min(self.radius + acos(threshold) + _RADIUS_TOLERANCE, pi)
        )


def _find_dense_balls(
    unit_vectors: np.ndarray, threshold: float, min_size: float
) -> Iterator[tuple[np.ndarray, float, int]]:
    """Yield the centre, radius and size of balls containing at least `min_size` vectors, densest first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    while (
        len(neighbours := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()]))
        >= min_size
    ):
        (centre,) = l2_normalize([unit_vectors[neighbours].sum(axis=0)])
        angles = np.arccos((unit_vectors[neighbours] @ centre).clip(-1, 1))
        radius = min(
            1.25 * angles.max() + _RADIUS_TOLERANCE,
            acos(threshold) / 2 - _RADIUS_TOLERANCE,
        )
        if (size := (angles <= radius).sum()) >= min_size:
            yield centre, radius, size
        adjacency[neighbours] = adjacency[:, neighbours] = False


def find_dense_clusters(
    vectors: DataFrame, threshold: float, sample_size: int
) -> dict[int, list[DenseCluster]]:
    """Find dense clusters larger than one tile in each `space`, estimated from at most `sample_size` sampled vectors.

    `vectors` must have `vec_id`, `embedding`, `space`, and that space's `n_vectors` and `tile_rows`.
    """
    large_space_vectors = vectors.filter("n_vectors > tile_rows")
    sample = (
        large_space_vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .collect()
    )
    clusters = {}
    n_clusters = 0
    space_key = attrgetter("space", "n_vectors", "tile_rows")
    for (space, n_vectors, tile_rows), rows in groupby(
        sorted(sample, key=space_key), space_key
    ):
        unit_vectors = l2_normalize([row.embedding for row in rows])
        sample_rate = len(unit_vectors) / n_vectors
        for centre, radius, size in _find_dense_balls(
            unit_vectors, threshold, max(_MIN_CLUSTER_SAMPLES, tile_rows * sample_rate)
        ):
            n_clusters += 1
            clusters.setdefault(space, []).append(
                DenseCluster(n_clusters, centre, radius, size / sample_rate)
            )
    return clusters
