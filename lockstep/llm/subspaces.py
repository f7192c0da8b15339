"""Pigeonhole filtering for cosine similarity search over unit vectors.

Two unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. If their coordinates
are split into equal blocks, at least one block contributes no more than an equal share of that: the distance budget.
Vectors are first rotated to spread their norm evenly over the blocks. The rotated coordinates are quantized to
integers, and the budget allows for the rounding error, so every task computes identical distances and agrees on the
first block in which a pair is within the budget.
"""

from collections.abc import Iterator, Sequence
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np

from lockstep.llm.hashing import mix64
from lockstep.llm.vectors import squared_norms

# L2 norm of a rotated, quantized vector. Dot products of such vectors are exact in double precision.
_QUANTIZED_NORM = 1 << 20
_SWEEP_ROWS = 64
_N_PROBES = 256


def l2_normalize(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Scale nonzero vectors to unit length in double precision, avoiding overflow and underflow in the norm."""
    matrix = np.array(vectors, float)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).cumsum(axis=1)[:, -1:])


def _hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Walsh-Hadamard transform. Unlike a matrix product, its rounding is machine-independent."""
    width = matrix.shape[1]
    for _ in range(width.bit_length() - 1):
        matrix = np.concatenate(
            [matrix[:, ::2] + matrix[:, 1::2], matrix[:, ::2] - matrix[:, 1::2]], axis=1
        )
    return matrix / sqrt(width)


class Subspaces:
    """Splits vectors into blocks of `block_dims` coordinates.

    Any two vectors with a cosine similarity of at least `threshold` are within the distance budget in some block.
    """

    def __init__(self, n_dims: int, threshold: float, block_dims: int):
        self.threshold = threshold
        self._block_dims = block_dims
        self._width = max(block_dims, 1 << (n_dims - 1).bit_length())
        self.n_blocks = self._width // block_dims
        self._budget = ceil(
            (_QUANTIZED_NORM * sqrt(2 - 2 * threshold) + sqrt(self._width) + 1) ** 2
            / self.n_blocks
        )

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors. The result is indexed by (block, vector, coordinate)."""
        matrix = np.pad(
            unit_vectors, [(0, 0), (0, self._width - unit_vectors.shape[1])]
        )
        for sign_flips in (
            mix64(np.arange(1, 2 * self._width + 1, dtype=np.uint64)).reshape(2, -1) & 1
        ):
            matrix = _hadamard_transform(np.where(sign_flips, -matrix, matrix))
        return (
            np.rint(matrix * _QUANTIZED_NORM)
            .reshape(len(matrix), self.n_blocks, self._block_dims)
            .swapaxes(0, 1)
            .copy()
        )

    def cells(
        self, points: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign a block's points to a grid of 2^depth cells.

        Returns the cell containing each point, then the point indices and cell ids of all (point, cell) pairs in range.
        Axes are bisected round-robin, at the coordinate quantiles of uniformly distributed unit vectors.
        """
        quantile = NormalDist(0, _QUANTIZED_NORM / sqrt(self._width)).inv_cdf
        primary_cells = cell_ids = np.zeros(len(points), np.int64)
        point_idx = np.arange(len(points))
        sq_dists = np.zeros(len(points))
        for axis, values in enumerate(points.T[:depth]):
            n_bins = 1 << len(range(axis, depth, self._block_dims))
            edges = np.array(
                [
                    -np.inf,
                    *(round(quantile(i / n_bins)) for i in range(1, n_bins)),
                    np.inf,
                ]
            )
            deltas = values[:, None] - values[:, None].clip(edges[:-1], edges[1:])
            bin_sq_dists = sq_dists[:, None] + (deltas * deltas)[point_idx]
            pair_idx, bins = np.nonzero(bin_sq_dists <= self._budget)
            point_idx = point_idx[pair_idx]
            cell_ids = cell_ids[pair_idx] * n_bins + bins
            sq_dists = bin_sq_dists[pair_idx, bins]
            primary_cells = (
                primary_cells * n_bins + np.searchsorted(edges, values, "right") - 1
            )
        return primary_cells, point_idx, cell_ids

    def grid_depth(self, n_parts: int) -> int:
        """Choose the grid depth at which a cell holds about one of `n_parts` parts, each filling one side of a tile.

        Without a grid, a vector is replicated once per part, covering all blocks. With a grid, it is replicated per
        block, to its own cell and to half of the other cells in range. Returns 0 unless the grid reduces replication
        for uniformly distributed probe vectors. The probes are derived from hashes, so every task gets the same depth.
        """
        if n_parts <= self.n_blocks:
            return 0
        depth = (n_parts - 1).bit_length()
        signs = (
            mix64(np.arange(1, _N_PROBES * self._width + 1, dtype=np.uint64))
            >> np.uint64(63)
        ) - 0.5
        _, in_range, _ = self.cells(
            self.rotate(l2_normalize(signs.reshape(_N_PROBES, -1)))[0], depth
        )
        return (
            depth
            if self.n_blocks * (_N_PROBES + len(in_range)) < 2 * _N_PROBES * n_parts
            else 0
        )

    def links(
        self, unit_vectors: np.ndarray, block: int, n_targets: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for vectors that meet the similarity threshold.

        Compares the first `n_targets` vectors against the rest, or all pairs if `n_targets` is None. A pair is only
        considered if `block` is its first block within the budget, so each candidate is verified once across blocks.
        Both sides are swept along one coordinate, and each batch of queries is compared with the targets in its range.
        """
        blocks = self.rotate(unit_vectors)
        points = blocks[block]
        radius = sqrt(self._budget) + 1
        order = np.argsort(points[:, -1], kind="stable")
        targets, queries = (
            (order, order)
            if n_targets is None
            else (order[order < n_targets], order[order >= n_targets])
        )
        target_points = points[targets]
        sweep_coords = points[targets, -1]
        for start in range(0, len(queries), _SWEEP_ROWS):
            left_idx = queries[start : start + _SWEEP_ROWS]
            low, high = np.searchsorted(
                sweep_coords,
                [points[left_idx[0], -1] - radius, points[left_idx[-1], -1] + radius],
            )
            window = slice(start if n_targets is None else low, high)
            is_candidate = self._in_range(points[left_idx], target_points[window])
            if n_targets is None:
                is_candidate[:, : len(left_idx)] = np.triu(
                    is_candidate[:, : len(left_idx)], 1
                )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left_idx = left_idx[rows]
            right_idx = targets[window][columns]
            is_candidate = is_candidate[np.ix_(rows, columns)]
            for prev_block in blocks[:block]:
                is_candidate &= ~self._in_range(
                    prev_block[left_idx], prev_block[right_idx]
                )
            rows, columns = np.nonzero(
                is_candidate
                & (unit_vectors[left_idx] @ unit_vectors[right_idx].T >= self.threshold)
            )
            yield left_idx[rows], right_idx[columns]

    def _in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = left @ right.T
        products -= squared_norms(right) / 2
        return products >= (squared_norms(left)[:, None] - self._budget) / 2
