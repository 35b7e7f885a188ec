"""Decision trees stored as flat arrays for vectorized traversal across rows and trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa

from rolescout.models.encoder import NUM_FEATURES, Slots

LEAF = -1

NODES_COLUMN = (
    "nodes array<struct<tree: int, node: int, slot: int, threshold: double,"
    " left_node: int, right_node: int, leaf_value: double, cover: bigint>>"
)

# Number of (row, tree) pairs per chunk, small enough for the intermediate arrays to fit in the CPU cache.
PAIRS_PER_CHUNK = 100_000

# Filtering out finished pairs costs about as much as one traversal step.
_STEPS_PER_COMPACTION = 3

# Column scans are faster than traversal given this many rows per split, but leaf indices must fit in one byte.
_MIN_ROWS_PER_SCANNED_SPLIT = 40
_MAX_SCANNED_SPLITS = 255


@dataclass(frozen=True, eq=False)
class Trees:
    """Node arrays for a tree ensemble. Each tree is stored contiguously, root first.

    ``left`` and ``right`` are indices into these arrays. A row goes left if its value in ``slot`` is at
    most ``threshold``. ``cover`` is the number of training rows that reach a node.
    """

    tree: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def __len__(self) -> int:
        return len(self.roots)

    @cached_property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.tree, prepend=self.tree[:1] - 1))

    @cached_property
    def is_split(self) -> np.ndarray:
        return self.slot != LEAF

    @cached_property
    def used_slots(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.slot[self.is_split]))

    @cached_property
    def column(self) -> np.ndarray:
        """Each split's slot as an index into ``used_slots``."""
        return np.searchsorted(self.used_slots, self.slot).astype(np.int32)

    @cached_property
    def depth(self) -> np.ndarray:
        depth = np.zeros(len(self.tree), np.int16)
        level = self.roots
        while len(level := level[self.is_split[level]]):
            children = np.concatenate([self.left[level], self.right[level]])
            depth[children], level = depth[level[0]] + 1, children
        return depth

    @property
    def rows_per_chunk(self) -> int:
        return max(PAIRS_PER_CHUNK // max(len(self), 1), 256)

    def descend(
        self,
        slots: Slots,
        edges: np.ndarray | None = None,
        start: np.ndarray | None = None,
    ) -> np.ndarray:
        """Traverse all trees and return each row's final node, with shape (trees, rows).

        ``edges`` is a transition table from ``moves_through`` and defaults to following every split.
        Pass the result of an earlier call as ``start`` to resume from those nodes.
        """
        edges, (column, low, high) = (
            self._all_moves if edges is None else edges
        ), self._right_ranges
        values = np.empty((len(slots), NUM_FEATURES + 1))
        values[:, :NUM_FEATURES], values[:, NUM_FEATURES] = (
            slots.numeric,
            slots.champion,
        )
        curr = nodes = (
            np.repeat(self.roots, len(slots)) if start is None else start.flatten()
        )
        active = np.arange(len(nodes))
        offsets = np.tile(np.arange(0, values.size, NUM_FEATURES + 1), len(self))
        while len(unfinished := np.flatnonzero(edges.take(curr + curr) != curr)):
            if len(unfinished) < len(curr):
                active = active.take(unfinished)
                curr = curr.take(unfinished)
                offsets = offsets.take(unfinished)
            for _ in range(_STEPS_PER_COMPACTION):
                value = values.take(column.take(curr) + offsets)
                curr = edges.take(
                    ((value > low.take(curr)) & (value <= high.take(curr))).astype(
                        np.intp
                    )
                    + curr
                    + curr
                )
            nodes[active] = curr
        return nodes.reshape(len(self), len(slots))

    def leaf_totals(
        self, slots: Slots, base_scores: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Add the leaf values of the first n trees to ``base_scores``, for each n in ``tree_counts``.

        Values are summed in tree order. The result has shape (tree counts, rows).
        """
        totals = np.empty((len(tree_counts), len(slots)))
        num_splits = np.add.reduceat(self.is_split, self.roots)
        if (
            num_splits.max() <= _MAX_SCANNED_SPLITS
            and num_splits.mean() * _MIN_ROWS_PER_SCANNED_SPLIT <= len(slots)
        ):
            chunks = [(np.s_[:], self._scanned_values(slots))]
        else:
            slices = (
                slice(start, start + self.rows_per_chunk)
                for start in range(0, len(slots), self.rows_per_chunk)
            )
            chunks = (
                (rows, self.value.take(self.descend(slots[rows]))) for rows in slices
            )
        for rows, values in chunks:
            for num_trees, total in enumerate(
                accumulate(values, initial=base_scores[rows])
            ):
                if num_trees in tree_counts:
                    totals[np.equal(tree_counts, num_trees), rows] = total
        return totals

    def _scanned_values(self, slots: Slots) -> Iterator[np.ndarray]:
        """Yield each tree's leaf value per row, using one column scan per split."""
        features = np.ascontiguousarray(slots.numeric.T, np.float64)
        for root in self.roots.tolist():
            leaves, leaf_index = self._leaves_below(features, slots.champion, root)
            yield self.value.take(leaves).take(leaf_index)

    def _leaves_below(
        self, features: np.ndarray, champions: np.ndarray, node: int
    ) -> tuple[list, np.ndarray | int]:
        """Return the subtree's leaves from left to right, and each row's index into that list."""
        slot = self.slot.item(node)
        threshold = self.threshold.item(node)
        if slot == LEAF:
            return [node], 0
        left_leaves, left_index = self._leaves_below(
            features, champions, self.left.item(node)
        )
        right_leaves, right_index = self._leaves_below(
            features, champions, self.right.item(node)
        )
        if slot < NUM_FEATURES:
            goes_right = features[slot] > threshold
        else:
            is_set = champions == slot - NUM_FEATURES
            goes_right = is_set if 0 <= threshold < 1 else is_set > threshold
        leaf_index = goes_right.view(np.uint8)
        if len(left_leaves) + len(right_leaves) > 2:
            leaf_index *= right_index + len(left_leaves) - left_index
            leaf_index += left_index
        return left_leaves + right_leaves, leaf_index

    def moves_through(self, split_mask: np.ndarray) -> np.ndarray:
        """Build a transition table of interleaved left and right children.

        Nodes not selected by ``split_mask`` point to themselves.
        """
        return np.where(
            split_mask, [self.left, self.right], np.arange(self.num_nodes)
        ).T.ravel()

    @cached_property
    def _all_moves(self) -> np.ndarray:
        return self.moves_through(self.is_split)

    @cached_property
    def _right_ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each split's column and the interval (low, high] of values that go right.

        All one-hot indicators share a single champion index column to keep rows narrow.
        """
        champion = self.slot - NUM_FEATURES
        is_numeric = self.slot < NUM_FEATURES
        always_right = self.threshold < 0
        right_if_set = self.threshold < 1
        low = np.select(
            [is_numeric, always_right, right_if_set],
            [self.threshold, -np.inf, champion - 1],
            np.inf,
        )
        high = np.where(is_numeric | always_right, np.inf, champion)
        return self.slot.clip(0, NUM_FEATURES).astype(np.intp), low, high

    @property
    def num_nodes(self) -> int:
        return len(self.tree)

    @cached_property
    def expectations(self) -> np.ndarray:
        """Each tree's mean leaf value, weighted by cover."""
        weighted_values = np.where(self.is_split, 0, self.value * self.cover)
        return np.add.reduceat(weighted_values, self.roots) / self.cover[self.roots]

    def parts(self, nodes_per_part: int) -> list[Self]:
        """Split the ensemble into groups of whole trees with roughly ``nodes_per_part`` nodes each."""
        starts = self.roots[
            np.flatnonzero(np.diff(self.roots // nodes_per_part, prepend=-1))
        ].tolist() or [0]
        return [
            self._between(*bounds)
            for bounds in zip(starts, [*starts[1:], len(self.tree)], strict=True)
        ]

    def _between(self, start: int, end: int) -> Self:
        arrays = {
            field.name: getattr(self, field.name)[start:end] for field in fields(self)
        }
        for side in ("left", "right"):
            arrays[side] = np.maximum(arrays[side] - start, LEAF)
        return Trees(**arrays)

    @classmethod
    def from_nodes(
        cls, *, tree, node, slot, threshold, left_node, right_node, leaf_value, cover
    ) -> Self:
        """Build trees from unordered node arrays. Node IDs are per tree, and the root must have the lowest."""

        def pack_keys(node_ids: np.ndarray) -> np.ndarray:
            return (tree.astype(np.int64) << 32) + node_ids

        order = np.argsort(pack_keys(node), kind="stable")
        sorted_keys = pack_keys(node)[order]

        def find_child_indices(children: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(sorted_keys, pack_keys(children)[order])
            return np.where(slot[order] == LEAF, LEAF, indices).astype(np.int32)

        return cls(
            tree[order].astype(np.int32),
            slot[order].astype(np.int32),
            threshold[order].astype(np.float64),
            find_child_indices(left_node),
            find_child_indices(right_node),
            leaf_value[order].astype(np.float64),
            cover[order].astype(np.int64),
        )

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> Self:
        nodes = column.combine_chunks().flatten()
        return cls.from_nodes(
            **{
                field.name: np.asarray(nodes.field(field.name).fill_null(0))
                for field in nodes.type
            }
        )

    def to_arrow(self) -> pa.ListArray:
        """Serialize to a single ``nodes`` value, with node IDs starting at 0 in each tree."""
        root_offsets = np.repeat(
            self.roots, np.diff(self.roots, append=len(self.tree))
        ).astype(np.int32)
        columns = {
            "tree": self.tree,
            "node": np.arange(len(self.tree), dtype=np.int32) - root_offsets,
            "slot": self.slot,
            "threshold": self.threshold,
            "left_node": np.maximum(self.left - root_offsets, LEAF),
            "right_node": np.maximum(self.right - root_offsets, LEAF),
            "leaf_value": self.value,
            "cover": self.cover,
        }
        nodes = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays([0, len(nodes)], nodes)
