"""Exact path-dependent TreeSHAP, which averages splits on absent features by cover (Lundberg et al., 2018).

For a leaf and a feature slot on its path, let ``z`` be the fraction of cover that satisfies the slot's splits
and ``o`` be 1 if the row satisfies them, else 0. The leaf's contribution to the slot is ``value * (o - z)``
times the integral over t in [0, 1] of the product of ``z * (1 - t) + o * t`` over the path's other slots.
The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points. Its logarithm is linear
in the indicators ``o``, so a whole batch of rows can be explained with matrix multiplications.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rolescout.models.encoder import Slots
from rolescout.models.trees import Trees

# Small enough for the intermediate arrays to fit in the CPU cache.
_LEAVES_PER_GROUP = 16
_ROWS_PER_CHUNK = 128


class _LeafGroup(NamedTuple):
    """A batch of leaves whose paths have the same number of distinct slots.

    ``checks`` holds, per leaf, the node that follows each slot's last split, plus a root whose indicator
    is always 1. ``log_terms`` maps indicators to the log of the product, ``credit_terms`` maps the product
    to contributions, and ``posting`` sums those into the output rows indexed by ``accounts``.
    """

    checks: np.ndarray
    log_terms: np.ndarray
    credit_terms: np.ndarray
    posting: np.ndarray
    accounts: np.ndarray


class LeafPaths:
    """TreeSHAP explainer for trees of any depth, costing O(leaves * depth) per row.

    ``output_index`` maps each split to the output that accumulates its contribution. It defaults to the
    index of the split's slot in ``used_slots``.
    """

    def __init__(self, trees: Trees, output_index: np.ndarray | None = None):
        self.trees = trees
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._share = np.ones(len(trees.tree))
        self._account = np.zeros(len(trees.tree), np.intp)

        # For each node and slot, the deepest node on its path whose parent splits on that slot.
        # Node 0 is the sentinel for none: it is a root, so every row reaches it and its cover fraction is 1.
        last_child = np.zeros((len(trees.tree), len(trees.used_slots)), np.int32)
        nodes = trees.roots
        while len(splits := nodes[trees.is_split[nodes]]):
            nodes = np.concatenate([trees.left[splits], trees.right[splits]])
            parents = np.tile(splits, 2)
            prev_nodes = last_child[parents, trees.column[parents]]
            last_child[nodes] = last_child[parents]
            last_child[nodes, trees.column[parents]] = nodes
            self._share[nodes] = (
                self._share[prev_nodes] * trees.cover[nodes] / trees.cover[parents]
            )
            self._account[nodes] = (
                trees.column if output_index is None else output_index
            )[parents]
            self._levels.append((splits, nodes, prev_nodes))

        leaves = np.flatnonzero(~trees.is_split & (trees.value != 0))
        path_lengths = np.count_nonzero(last_child[leaves], axis=1)
        self._groups: list[_LeafGroup] = []
        for length in np.unique(path_lengths[path_lengths > 0]):
            matching_leaves = leaves[path_lengths == length]
            paths = last_child[matching_leaves]
            self._groups += self._grouped(
                paths[paths > 0].reshape(-1, length), trees.value[matching_leaves]
            )

    def _grouped(
        self, path_nodes: np.ndarray, leaf_values: np.ndarray
    ) -> Iterator[_LeafGroup]:
        def append_total(terms: np.ndarray, total: np.ndarray) -> np.ndarray:
            return np.concatenate([terms, total], axis=2)

        points, weights = np.polynomial.legendre.leggauss(
            math.ceil(path_nodes.shape[1] / 2)
        )
        t = (points[:, None] + 1) / 2
        z = self._share[path_nodes][:, None]
        zero_factor = z * (1 - t)
        one_factor = z * (1 - t) + t
        log_terms = append_total(
            np.log(one_factor / zero_factor),
            np.log(zero_factor).sum(axis=2, keepdims=True),
        )
        # Give every slot its contribution for o = 0, then add the difference where o = 1.
        base_term = leaf_values[:, None, None] * weights[:, None] / 2 / (1 - t)
        contrib_terms = (
            append_total(base_term / one_factor, base_term).transpose(0, 2, 1).copy()
        )

        padded_nodes = np.pad(path_nodes, ((0, 0), (0, 1)))
        for start in range(0, len(path_nodes), _LEAVES_PER_GROUP):
            group = slice(start, start + _LEAVES_PER_GROUP)
            output_indices = np.unique(self._account[path_nodes[group]])
            mask = self._account[path_nodes[group]] == output_indices[:, None, None]
            agg_matrix = append_total(
                mask, -1.0 * mask.any(axis=2, keepdims=True)
            ).reshape(len(output_indices), -1)
            yield _LeafGroup(
                padded_nodes[group],
                log_terms[group],
                contrib_terms[group],
                agg_matrix,
                output_indices,
            )

    def credits(self, goes_right: np.ndarray, num_outputs: int) -> np.ndarray:
        """Compute contributions of shape (outputs, rows) from split decisions of shape (nodes, rows)."""
        satisfied = np.ones(goes_right.shape, bool)
        for splits, nodes, prev_nodes in self._levels:
            decisions = goes_right[splits]
            satisfied[nodes] = satisfied[prev_nodes] & np.concatenate(
                [~decisions, decisions]
            )

        totals = np.zeros((num_outputs, goes_right.shape[1]))
        for group in self._groups:
            indicators = satisfied[group.checks].astype(np.float64)
            indicators *= group.credit_terms @ np.exp(group.log_terms @ indicators)
            totals[group.accounts] += group.posting @ indicators.reshape(
                -1, totals.shape[1]
            )
        return totals

    def attributions(self, slots: Slots) -> np.ndarray:
        """Return Shapley values summed over all trees, with shape (rows, ``used_slots``)."""
        trees = self.trees
        if not self._levels:
            return np.zeros((len(slots), 0))
        chunk_results = []
        for chunk in slots.chunks(_ROWS_PER_CHUNK):
            goes_right = (
                chunk.columns(trees.used_slots)[trees.column] > trees.threshold[:, None]
            )
            chunk_results.append(self.credits(goes_right, len(trees.used_slots)).T)
        return np.concatenate(chunk_results)
