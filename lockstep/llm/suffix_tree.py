"""Suffix trees for constant-time longest common prefix (LCP) queries between two suffixes of a sequence.

The LCP length is the depth of the lowest common ancestor of the two leaves, which is the shallowest node that an
Euler tour of the tree visits between them (Bender and Farach-Colton, 2000).
"""

import numpy as np


def _build_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build the tree online (Ukkonen, 1995). Return each node's parent, a suffix in its subtree, and its depth.

    Node i is the leaf of suffix i, node len(text) is the root, and the internal nodes follow. Leaves are open-ended.
    """
    root = n = len(text)
    parent = [root] * (n + 1)
    start = [*range(n), 0]
    depth = [n] * n + [0]
    suffix_link = [root] * (n + 1)
    edges: dict[int, int] = {}
    # The active point: the longest suffix that has no leaf yet, and a node on its path.
    suffix, node = 0, root
    for end, symbol in enumerate(text):
        # The internal node that still needs a suffix link. Leaf 0 is a sentinel, as leaf links are never followed.
        pending_node = 0
        while suffix <= end:
            edge = node * n + text[suffix + depth[node]]
            child = edges.setdefault(edge, suffix)
            if child == suffix:
                parent[suffix] = suffix_link[pending_node] = node
                pending_node = 0
            elif depth[child] <= end - suffix:
                node = child
                continue
            elif (next_symbol := text[start[child] + end - suffix]) == symbol:
                suffix_link[pending_node] = node
                break
            else:
                split_node = len(parent)
                parent.append(node)
                start.append(suffix)
                depth.append(end - suffix)
                suffix_link.append(root)
                edges[edge] = parent[child] = parent[suffix] = suffix_link[
                    pending_node
                ] = split_node
                edges[split_node * n + next_symbol] = child
                edges[split_node * n + symbol] = suffix
                pending_node = split_node
            suffix += 1
            node = suffix_link[node]
    return parent, start, depth


def _euler_tour(
    parent: np.ndarray, first_symbol: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Return the steps of an Euler tour that visits each node's children in symbol order.

    Step v returns from node v to its parent. Step len(parent) + k descends into the k-th internal node.
    """
    n_nodes = len(parent)
    n_internal = len(parent) - n_leaves
    children = np.argsort(parent * n_leaves + first_symbol)
    children = children[children != n_leaves]
    entry_steps = np.where(children < n_leaves, children, children + n_internal)
    is_first_child = np.diff(parent[children], prepend=-1) != 0
    successor = np.concatenate([parent, entry_steps[is_first_child]])
    successor[children[:-1][~is_first_child[1:]]] = entry_steps[~is_first_child]
    tour = np.array([n_nodes])
    while len(tour) < len(successor):
        tour = np.concatenate([tour, successor[tour]])
        successor = successor[successor]
    return tour[: len(successor)]


class SuffixTree:
    """Suffix tree of an integer sequence. Symbols must be less than its length, and the last one must be unique.

    `order` holds the position of each suffix's leaf in the Euler tour, so it increases in lexicographic suffix order.
    """

    def __init__(self, text: list[int]):
        n = len(text)
        parent, start, depth = map(np.array, _build_tree(text))
        tour = _euler_tour(parent, np.array(text)[start + depth[parent]], n)
        positions = np.empty_like(tour)
        positions[tour] = np.arange(len(tour))
        self.order = positions[:n]

        # Sparse table for range minimum queries: row k holds the minimum depth over 2^k steps from each tour position.
        self._least = np.zeros((len(tour).bit_length(), len(tour)), np.int32)
        row = self._least[0] = np.concatenate([depth[parent], depth[n:]])[tour].astype(
            np.int32
        )
        for level in range(1, len(self._least)):
            half = 1 << level - 1
            row = np.minimum(
                row[:-half], row[half:], out=self._least[level, : len(row) - half]
            )

    def common_length(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length for each pair of suffixes. The two start positions in a pair must differ."""
        left_pos = self.order[left_starts]
        right_pos = self.order[right_starts]
        start = np.minimum(left_pos, right_pos)
        end = np.maximum(left_pos, right_pos)
        level = np.frexp(end - start)[1] - 1
        return np.minimum(
            self._least[level, start], self._least[level, end - (1 << level)]
        )
