"""Lookup tables for scoring and explaining small trees (Yang, 2021).

In a tree with up to eight splits, a row's split decisions fit in one byte. The leaf value and Shapley values
are precomputed for every bit pattern, so each row needs only a few comparisons and one lookup per tree.
"""

from functools import cached_property

import numpy as np

from rolescout.models.encoder import Slots
from rolescout.models.tree_shapley import LeafPaths
from rolescout.models.trees import LEAF, Trees

MAX_SPLITS = 8

_MAX_TABLE_VALUES = 10_000_000
_MAX_NODES_TO_DECOMPOSE = 10_000


class PatternTables:
    """Lookup tables for trees that pass the ``suit`` size check. Each kind of table is built lazily."""

    def __init__(self, trees: Trees):
        self.trees = trees
        self._splits = np.flatnonzero(trees.is_split)
        self._owner = np.searchsorted(trees.roots, self._splits, side="right") - 1
        bit_index = np.arange(len(self._splits)) - np.searchsorted(
            self._owner, self._owner
        )
        num_bits = bit_index.max() + 1

        self._columns = np.zeros((num_bits, len(trees)), np.intp)
        self._columns[bit_index, self._owner] = trees.column[self._splits]
        self._thresholds = np.full((num_bits, len(trees), 1), np.inf)
        self._thresholds[bit_index, self._owner, 0] = trees.threshold[self._splits]

        patterns = np.arange(1 << num_bits)
        self._goes_right = np.zeros((len(trees.tree), len(patterns)), bool)
        self._goes_right[self._splits] = patterns >> bit_index[:, None] & 1

    @staticmethod
    def suit(trees: Trees) -> bool:
        """Return whether each tree's split count and the total table size are within the limits."""
        table_size = len(trees) * len(trees.used_slots) * 2**MAX_SPLITS
        splits_per_tree = np.add.reduceat(trees.is_split, trees.roots)
        return (
            0 < table_size <= _MAX_TABLE_VALUES and splits_per_tree.max() <= MAX_SPLITS
        )

    def totals(self, slots: Slots) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        return self._look_up(self._leaf_values, slots)

    def attributions(self, slots: Slots) -> np.ndarray:
        """Return Shapley values summed over all trees, with shape (rows, ``used_slots``)."""
        return self._look_up(self._credits, slots)

    @cached_property
    def _leaf_values(self) -> np.ndarray:
        trees = self.trees
        patterns = np.arange(self._goes_right.shape[1])
        nodes = np.repeat(trees.roots[:, None], len(patterns), axis=1)
        while (is_split := trees.is_split[nodes]).any():
            children = np.where(
                self._goes_right[nodes, patterns], trees.right[nodes], trees.left[nodes]
            )
            nodes = np.where(is_split, children, nodes)
        return trees.value[nodes]

    @cached_property
    def _credits(self) -> np.ndarray:
        trees = self.trees
        num_slots = len(self.trees.used_slots)
        output_index = trees.column.copy()
        output_index[self._splits] += self._owner * num_slots
        contributions = LeafPaths(trees, output_index).credits(
            self._goes_right, len(trees) * num_slots
        )
        return (
            contributions.reshape(len(trees), num_slots, -1).transpose(0, 2, 1).copy()
        )

    def _look_up(self, tables: np.ndarray, slots: Slots) -> np.ndarray:
        chunk_results = []
        for chunk in slots.chunks(self.trees.rows_per_chunk):
            total = np.zeros((len(chunk), *tables.shape[2:]))
            for table, patterns in zip(tables, self._patterns(chunk), strict=True):
                total += table.take(patterns, axis=0)
            chunk_results.append(total)
        return np.concatenate(chunk_results)

    def _patterns(self, slots: Slots) -> np.ndarray:
        values = slots.columns(self.trees.used_slots)
        patterns = np.zeros((len(self.trees), len(slots)), np.uint8)
        for columns, thresholds in zip(
            self._columns[::-1], self._thresholds[::-1], strict=True
        ):
            patterns += patterns
            patterns += values[columns] > thresholds
        return patterns


def decompose_trees(trees: Trees) -> Trees | None:
    """Decompose trees into an equivalent ensemble with at most ``MAX_SPLITS`` splits per tree.

    Each component is a subtree plus its path from the root, with a zero-valued leaf on every branch off
    that path. Cover is preserved, so the components' Shapley values also sum to the original values.
    Return ``None`` if the input is empty or too large to decompose.
    """
    if (
        not 0 < len(trees.tree) <= _MAX_NODES_TO_DECOMPOSE
        or trees.depth.max() > MAX_SPLITS
    ):
        return None
    children = np.column_stack([trees.left, trees.right])
    parts: list[dict[str, np.ndarray]] = []

    def get_subtree(node: int) -> list[int]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                if child != LEAF
                for descendant in get_subtree(child)
            ),
        ]

    def decompose_subtree(node: int, path: list[int], pruned: list[int]) -> None:
        retained = path + get_subtree(node)
        if trees.is_split[retained].sum() > MAX_SPLITS:
            for child, sibling in (children[node], children[node][::-1]):
                decompose_subtree(child, [*path, node], [*pruned, sibling])
            return
        nodes = np.array(retained + pruned)
        is_retained = np.arange(len(retained + pruned)) < len(retained)
        slot = np.where(is_retained, trees.slot[nodes], LEAF)
        value = np.where(is_retained, trees.value[nodes], 0)
        parts.append(
            {
                "tree": np.full(len(nodes), len(parts)),
                "node": nodes,
                "slot": slot,
                "leaf_value": value,
            }
        )

    for root in trees.roots:
        decompose_subtree(root, [], [])
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    unchanged = {
        "threshold": trees.threshold,
        "left_node": trees.left,
        "right_node": trees.right,
        "cover": trees.cover,
    }
    return Trees.from_nodes(
        **columns,
        **{name: values[columns["node"]] for name, values in unchanged.items()},
    )
