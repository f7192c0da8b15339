"""Ball trees over integer points, which assign entire nodes to their nearest centroid at once (Moore, 2000).

Trees are built middle-out. The n points are partitioned among about sqrt(n) anchors. The upper levels come from merging
anchors pairwise into the smallest enclosing balls, and the lower levels from recursing on each anchor's points.
"""

from dataclasses import dataclass
from io import BytesIO
from math import isqrt
from typing import NamedTuple

import numpy as np

from lockstep.llm.vectors import squared_norms

# Radii have rounding error, so widen the bound slightly before pruning a centroid.
_TOLERANCE_FACTOR = 1 + 1e-9
_POINT_BATCH_SIZE = 2048


class _Group(NamedTuple):
    members: np.ndarray
    halves: tuple["_Group", ...] = ()


def _assign_anchors(points: np.ndarray, n_anchors: int) -> np.ndarray:
    """Choose anchors by farthest-first traversal and return the index of each point's nearest anchor."""
    anchors = [0]
    labels = np.zeros(len(points), np.int64)
    distances = squared_norms(points - points[0])
    while len(anchors) < n_anchors and distances[farthest := distances.argmax()] > 0:
        anchor_distances = squared_norms(points[anchors] - points[farthest])
        # By the triangle inequality, a point within half the distance from its anchor to the new one keeps its anchor.
        candidates = np.flatnonzero(distances > anchor_distances[labels] / 4)
        new_distances = squared_norms(points[candidates] - points[farthest])
        is_closer = new_distances < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(anchors),
            new_distances[is_closer],
        )
        anchors.append(farthest)
    return labels


def _build_middle_out(points: np.ndarray, members: np.ndarray) -> _Group:
    """Group the member points by anchor, then repeatedly merge the two groups with the smallest enclosing ball."""
    points = points[members].astype(float)
    labels = _assign_anchors(points, isqrt(len(members) - 1) + 1)
    order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    starts = sizes.cumsum() - sizes
    centres = np.add.reduceat(points[order], starts) / sizes[:, None]
    radii = np.sqrt(
        np.maximum.reduceat(squared_norms(points - centres[labels])[order], starts)
    )
    groups = [_Group(indices) for indices in np.split(members[order], starts[1:])]

    diameters = (
        np.sqrt(squared_norms(centres[:, None] - centres)) + radii[:, None] + radii
    )
    np.fill_diagonal(diameters, np.inf)
    i = 0
    for _ in groups[1:]:
        i, j = divmod(diameters.argmin(), len(groups))
        children = groups[i], groups[j]
        groups[i] = _Group(
            np.concatenate([child.members for child in children]), children
        )
        centres[i] += (
            (centres[j] - centres[i])
            * len(children[1].members)
            / len(groups[i].members)
        )
        radii[i], radii[j] = max(diameters[i, j] / 2, radii[i], radii[j]), np.inf
        diameters[i] = diameters[:, i] = (
            np.sqrt(squared_norms(centres - centres[i])) + radii + radii[i]
        )
        diameters[j] = diameters[:, j] = diameters[i, i] = np.inf
    return groups[i]


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand (start, count) ranges into a flat array of indices."""
    return np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(
        counts.sum()
    )


def _candidate_squared_distances(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return squared distances from each point to its candidate centroids. Non-candidates get the int64 maximum."""
    distances = np.full(candidates.shape, np.iinfo(np.int64).max)
    point_idx, centroid_idx = np.nonzero(candidates)
    distances[candidates] = squared_norms(
        points.take(point_idx, axis=0) - centroids.take(centroid_idx, axis=0)
    )
    return distances


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree. The root is node 0.

    `points` is in tree order, and `rows` holds each point's original index. Node i covers `counts[i]` points starting
    at offset `firsts[i]`. They add up to `sums[i]` and lie within `radii[i]` of their floored mean. The node's children
    are `halves[i]` and `halves[i] + 1`; for a leaf, `halves[i]` is 0.
    """

    points: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    halves: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = 32) -> "BallTree":
        """Build a tree from at least one point. Duplicate points always share a leaf, even beyond `leaf_size`."""
        rows, nodes = np.empty(len(points), np.int32), []
        queue = [(_Group(np.arange(len(points))), 0)]
        for (members, children), start in queue:
            if len(members) <= leaf_size:
                children = ()
            elif not children:
                children = _build_middle_out(points, members).halves
            node_points = points[members]
            total = node_points.sum(axis=0)
            radius = np.sqrt(
                squared_norms(node_points - total // len(node_points)).max()
            )
            nodes.append(
                (start, len(node_points), total, radius, len(queue) if children else 0)
            )
            if children:
                queue += [
                    (children[0], start),
                    (children[1], start + len(children[0].members)),
                ]
            else:
                rows[start : start + len(node_points)] = members
        return cls(points[rows].astype(np.int32), rows, *map(np.array, zip(*nodes)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(BytesIO(data)))

    def ownership(
        self, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes owned by one centroid and their labels, then the remaining points' indices and labels.

        Each node inherits its parent's candidate centroids and prunes those that are farther from all of its points
        than the candidate nearest its centre. A centroid that could tie is never pruned; ties go to the lowest index.
        """
        separations = np.sqrt(squared_norms(centroids[:, None] - centroids))
        is_duplicate = np.tril(separations == 0, -1).any(axis=1)
        nodes = np.zeros(1, np.int64)
        candidates = ~is_duplicate[None]
        terminal = []
        while len(nodes):
            distances = _candidate_squared_distances(
                self.sums[nodes] // self.counts[nodes, None], centroids, candidates
            )
            gap = distances - distances.min(axis=1, keepdims=True)
            candidates &= (
                gap
                <= 2
                * _TOLERANCE_FACTOR
                * self.radii[nodes, None]
                * separations[distances.argmin(axis=1)]
            )
            descend = (candidates.sum(axis=1) > 1) & (self.halves[nodes] > 0)
            terminal.append((nodes[~descend], candidates[~descend]))
            nodes = (self.halves[nodes[descend], None] + [0, 1]).ravel()
            candidates = candidates[descend].repeat(2, 0)

        nodes, candidates = map(np.concatenate, zip(*terminal))
        owned = candidates.sum(axis=1) == 1
        counts = self.counts[nodes[~owned]]
        indices = _expand_ranges(self.firsts[nodes[~owned]], counts)
        point_candidates = candidates[~owned].repeat(counts, 0)
        point_labels = np.empty(len(indices), np.int64)
        for start in range(0, len(indices), _POINT_BATCH_SIZE):
            batch = slice(start, start + _POINT_BATCH_SIZE)
            point_labels[batch] = _candidate_squared_distances(
                self.points[indices[batch]], centroids, point_candidates[batch]
            ).argmin(axis=1)
        return nodes[owned], candidates[owned].argmax(axis=1), indices, point_labels

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return each centroid's point count followed by its coordinate sums. Owned nodes use precomputed totals."""
        nodes, node_labels, indices, point_labels = self.ownership(centroids)
        totals = np.zeros((1 + centroids.shape[1], len(centroids)), np.int64)
        for total, node_values, point_values in zip(
            totals, [self.counts, *self.sums.T], [1, *self.points[indices].T]
        ):
            np.add.at(total, node_labels, node_values[nodes])
            np.add.at(total, point_labels, np.int64(point_values))
        return totals.T

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and the squared distance to it, in input order."""
        nodes, node_labels, indices, point_labels = self.ownership(centroids)
        labels = np.empty(len(self.points), np.int64)
        labels[_expand_ranges(self.firsts[nodes], self.counts[nodes])] = (
            node_labels.repeat(self.counts[nodes])
        )
        labels[indices] = point_labels
        input_order = np.argsort(self.rows)
        return (
            labels[input_order],
            squared_norms(self.points - centroids[labels])[input_order],
        )
