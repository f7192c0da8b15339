"""Compress embeddings to one byte per subvector with product quantization (Jégou et al., 2011).

The codebooks are trained on all vectors by k-means in integer arithmetic, so the result does not depend on
partitioning. Each task splits its vectors into blocks of bounded size and builds one ball tree per block and subspace.
The trees are materialized once. Each iteration reads them in place and returns only a count and sum per centroid.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
from pyspark.sql import DataFrame

from lockstep.llm.ball_tree import BallTree
from lockstep.llm.corpus import materialize_and_free_shuffle
from lockstep.llm.tasks import Rows, batch_by_size, map_partition_rows
from lockstep.llm.vectors import IS_FINITE_SQL, to_padded_matrix, deduplicate_embeddings


@dataclass(frozen=True)
class _Layout:
    """Quantization layout: multiply by `scale`, round down, and split into `n_parts` subvectors of length `width`."""

    scale: int
    n_parts: int
    width: int

    def points(self, vectors: list) -> np.ndarray:
        """Return the integer subvectors, indexed by (subspace, vector, component)."""
        quantized = np.floor(
            to_padded_matrix(vectors, self.n_parts * self.width) * self.scale
        ).astype(np.int64)
        return (
            quantized.reshape(len(vectors), self.n_parts, self.width)
            .swapaxes(0, 1)
            .copy()
        )


def _infer_layout(vectors_df: DataFrame, scale: int, n_parts: int) -> _Layout:
    magnitude_sql = "greatest(array_max(embedding), -array_min(embedding))"
    max_dims, max_magnitude = vectors_df.selectExpr(
        "max(size(embedding))", f"double(max({magnitude_sql}))"
    ).first()
    layout = _Layout(scale, n_parts, ceil((max_dims or 1) / n_parts))
    if (max_magnitude or 0) * scale >= isqrt(2**61 // (n_parts * layout.width)) - 1:
        raise ValueError(
            f"the error of a vector with the component {max_magnitude} may not fit 64 bits; lower the scale"
        )
    return layout


def _build_trees(rows: Rows, layout: _Layout, block_values: int) -> Rows:
    for block in batch_by_size(
        rows, lambda _: layout.n_parts * layout.width, block_values
    ):
        vec_ids, vectors = zip(*block)
        yield vec_ids, *(
            BallTree.build(points).to_bytes() for points in layout.points(vectors)
        )


def _sum_by_centroid(blocks: Rows, codebooks: np.ndarray) -> Rows:
    for trees in blocks:
        yield (
            np.ravel(
                [
                    BallTree.from_bytes(tree).totals(centroids)
                    for tree, centroids in zip(trees, codebooks)
                ]
            ),
        )


def _update_codebooks(codebooks: np.ndarray, trees_df: DataFrame) -> np.ndarray:
    """Move each centroid to the mean of its points, rounded down. Only codebook-sized totals reach the driver."""
    block_totals_df = map_partition_rows(
        trees_df, partial(_sum_by_centroid, codebooks=codebooks), "totals array<long>"
    )
    totals_table = (
        block_totals_df.selectExpr("posexplode(totals) AS (slot, total)")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    totals = (
        totals_table.sort_by("slot")
        .column(1)
        .to_numpy()
        .reshape(*codebooks.shape[:2], -1)
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode_blocks(blocks: Rows, codebooks: np.ndarray) -> Rows:
    for vec_ids, *trees in blocks:
        assignments, errors = zip(
            *(
                BallTree.from_bytes(tree).assign(centroids)
                for tree, centroids in zip(trees, codebooks)
            )
        )
        codes = map(np.ndarray.tobytes, np.array(assignments, np.uint8).T)
        yield from zip(vec_ids.tolist(), codes, sum(errors).tolist())


def compress_vectors(
    embeddings_df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_iterations: int = 6,
    scale: int = 4096,
    block_values: int = 1 << 20,
) -> tuple[DataFrame, np.ndarray]:
    """Return `vec_id, code, error` for each `embedding`, and the codebooks indexed by (subspace, centroid, component).

    Each component x becomes floor(`scale` * x), and each vector is split into `n_parts` equal contiguous subvectors.
    The codebooks are initialized from the vectors with the `n_entries` smallest ids. Each iteration assigns every
    subvector to its nearest centroid, breaking ties by lowest index, and moves the centroid of every non-empty cluster
    to its mean, rounded down. Byte p of `code` is the index of the centroid nearest to subvector p, and `error` is the
    sum of the squared distances. A task holds about `block_values` components in memory at a time.

    Vectors that are null or have a null or non-finite component are dropped. The rest are zero-padded to the smallest
    multiple of `n_parts` that fits the longest. The number of centroids is capped at the number of vectors. Null and
    duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    Raises ValueError if a component is large enough that `error` could overflow.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "a code has at least one part, and names one of at most 256 entries for each"
        )
    vectors_df = deduplicate_embeddings(embeddings_df).filter(IS_FINITE_SQL)
    layout = _infer_layout(vectors_df, scale, n_parts)
    codebooks = layout.points(
        [
            row.embedding
            for row in vectors_df.orderBy("vec_id").limit(n_entries).collect()
        ]
    )
    blocks_df = materialize_and_free_shuffle(
        map_partition_rows(
            vectors_df,
            partial(_build_trees, layout=layout, block_values=block_values),
            ", ".join(
                [
                    "vec_ids array<long>",
                    *(f"tree_{part} binary" for part in range(n_parts)),
                ]
            ),
        )
    )
    for _ in range(n_iterations if codebooks.size else 0):
        codebooks = _update_codebooks(codebooks, blocks_df.drop("vec_ids"))
    return (
        map_partition_rows(
            blocks_df,
            partial(_encode_blocks, codebooks=codebooks),
            "vec_id long, code binary, error long",
        ),
        codebooks,
    )
