"""Random forests and boosted trees."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from rolescout.models.base import WinModel, sigmoid
from rolescout.models.encoder import Encoder, Slots
from rolescout.models.packed_trees import NODES_PER_PACK, PackedTrees, unpack_trees
from rolescout.models.tree_shapley import LeafPaths
from rolescout.models.tree_tables import PatternTables, decompose_trees
from rolescout.models.trees import NODES_COLUMN, Trees

_NODES_PER_PART = 1_000
_MIN_ROWS_FOR_TABLES = 1_000
# Precomputed leaf paths for this many nodes take about 50 MB.
_MAX_PREPARED_NODES = 25_000
# Larger models are stored as multiple rows for the same role, each holding a subset of the trees.
NODES_PER_STORED_ROW = 50_000
# This many nodes take about 10 MB. Larger models are only unpacked on the executors, one group of trees at a time.
MAX_UNPACKED_NODES = 250_000


@dataclass(frozen=True, eq=False)
class TreeEnsemble(WinModel):
    nodes: Trees | PackedTrees

    @cached_property
    def trees(self) -> Trees:
        """All trees, fully unpacked. Use ``groups`` to reduce memory usage."""
        return (
            unpack_trees(self.nodes.packs)
            if isinstance(self.nodes, PackedTrees)
            else self.nodes
        )

    @property
    def stays_packed(self) -> bool:
        return (
            isinstance(self.nodes, PackedTrees)
            and self.num_parameters > MAX_UNPACKED_NODES
        )

    def groups(self) -> Iterable[Trees]:
        """Iterate over the trees in order, one group at a time."""
        return self.nodes.parts(NODES_PER_PACK)

    @cached_property
    def _tables(self) -> PatternTables | None:
        return (
            PatternTables(self.trees)
            if not self.stays_packed and PatternTables.suit(self.trees)
            else None
        )

    @cached_property
    def _piece_tables(self) -> PatternTables | None:
        decomposed_trees = None if self.stays_packed else decompose_trees(self.trees)
        return (
            PatternTables(decomposed_trees)
            if decomposed_trees and PatternTables.suit(decomposed_trees)
            else None
        )

    @cached_property
    def _kept_paths(self) -> list[LeafPaths]:
        return list(self._paths())

    @property
    def is_large(self) -> bool:
        """Whether the leaf paths are too large to cache on a worker, so ``attributions`` recomputes them on each call."""
        return self.num_parameters > _MAX_PREPARED_NODES

    def _paths(self) -> Iterator[LeafPaths]:
        return map(
            LeafPaths,
            (self.nodes if self.stays_packed else self.trees).parts(_NODES_PER_PART),
        )

    def _leaf_total(self, slots: Slots) -> np.ndarray:
        """Sum leaf values in tree order, so rows that reach the same leaves get bit-identical totals."""
        if self._tables:
            return self._tables.totals(slots)
        total = np.zeros(len(slots))
        for trees in self.groups() if self.stays_packed else [self.trees]:
            for start in range(0, len(slots), trees.rows_per_chunk):
                rows = slice(start, start + trees.rows_per_chunk)
                total[rows] = sum(trees.value[trees.descend(slots[rows])], total[rows])
        return total

    def _attribution_total(self, slots: Slots) -> np.ndarray:
        total = np.zeros((len(slots), slots.num_slots))
        tables = self._tables or (
            self._piece_tables if len(slots) >= _MIN_ROWS_FOR_TABLES else None
        )
        for explainer in (
            [tables] if tables else self._paths() if self.is_large else self._kept_paths
        ):
            total[:, explainer.trees.used_slots] += explainer.attributions(slots)
        return total

    @property
    def num_parameters(self) -> int:
        return self.nodes.num_nodes

    def to_columns(self) -> dict[str, pa.Array]:
        return {
            "nodes": pa.concat_arrays(
                [part.to_arrow() for part in self.trees.parts(NODES_PER_STORED_ROW)]
            )
        }


@dataclass(frozen=True, eq=False)
class ForestModel(TreeEnsemble):
    """Random forest that predicts the mean of its leaves' win rates. Attributions are in probability space."""

    family = "forest"
    stored_columns = NODES_COLUMN

    def output(self, slots: Slots) -> np.ndarray:
        return self._leaf_total(slots) / len(self.nodes)

    def probability(self, slots: Slots) -> np.ndarray:
        return self.output(slots)

    @property
    def base_value(self) -> float:
        return float(self.nodes.expectations.sum()) / len(self.nodes)

    def attributions(self, slots: Slots) -> np.ndarray:
        return self._attribution_total(slots) / len(self.nodes)

    @classmethod
    def from_rows(cls, encoder: Encoder, rows: pa.Table) -> Self:
        return cls(encoder, Trees.from_arrow(rows["nodes"]))


@dataclass(frozen=True, eq=False)
class BoostedModel(TreeEnsemble):
    """Boosted trees whose intercept and leaf values sum to the log-odds. Attributions are in log-odds space."""

    family = "boosted"
    stored_columns = f"intercept double, {NODES_COLUMN}"

    intercept: float

    def output(self, slots: Slots) -> np.ndarray:
        return self.intercept + self._leaf_total(slots)

    def probability(self, slots: Slots) -> np.ndarray:
        return sigmoid(self.output(slots))

    @property
    def base_value(self) -> float:
        return self.intercept + float(self.nodes.expectations.sum())

    def attributions(self, slots: Slots) -> np.ndarray:
        return self._attribution_total(slots)

    def to_columns(self) -> dict[str, pa.Array]:
        columns = super().to_columns()
        return {
            "intercept": pa.repeat(float(self.intercept), len(columns["nodes"])),
            **columns,
        }

    @classmethod
    def from_rows(cls, encoder: Encoder, rows: pa.Table) -> Self:
        return cls(
            encoder, Trees.from_arrow(rows["nodes"]), rows["intercept"][0].as_py()
        )
