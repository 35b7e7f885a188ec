"""Encode rows as model inputs: standardized numeric features followed by a one-hot encoding of known champions."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolescout.schema import CHAMPION_SLOT_PREFIX, FEATURES, NULL_CHAMPION_LABEL

NUM_FEATURES = len(FEATURES)


def feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the feature columns of a batch as a matrix of shape (rows, features)."""
    return np.array(
        [np.asarray(batch.column(name)) for name in FEATURES], dtype=np.float64
    ).T


@dataclass(frozen=True, eq=False)
class Slots:
    """Encoded rows. Each row's one-hot champion vector is stored as its active index, or -1 for an unknown champion."""

    numeric: np.ndarray
    champion: np.ndarray
    num_slots: int

    def __len__(self) -> int:
        return len(self.champion)

    def __getitem__(self, rows) -> Self:
        return Slots(self.numeric[rows], self.champion[rows], self.num_slots)

    def chunks(self, size: int) -> Iterator[Self]:
        return (self[start : start + size] for start in range(0, len(self), size))

    def dense(self, dtype: type = np.float64) -> np.ndarray:
        """Return a dense matrix of shape (rows, slots)."""
        values = np.zeros((len(self), self.num_slots), dtype)
        values[:, :NUM_FEATURES] = self.numeric
        known_rows = np.flatnonzero(self.champion >= 0)
        values[known_rows, NUM_FEATURES + self.champion[known_rows]] = 1
        return values

    def columns(self, slot_indices: np.ndarray) -> np.ndarray:
        """Return the selected slots as a matrix of shape (slots, rows). ``slot_indices`` must be in ascending order."""
        is_numeric = slot_indices < NUM_FEATURES
        indicators = (
            self.champion == (slot_indices[~is_numeric] - NUM_FEATURES)[:, None]
        )
        return np.concatenate([self.numeric.T[slot_indices[is_numeric]], indicators])


@dataclass(frozen=True, eq=False)
class Encoder:
    """Feature means, scales and champion categories fitted on a model's training data. ``None`` is a valid category."""

    means: np.ndarray
    scales: np.ndarray
    champions: tuple[str | None, ...]

    @property
    def num_slots(self) -> int:
        return NUM_FEATURES + len(self.champions)

    @property
    def slot_names(self) -> list[str]:
        labels = (
            NULL_CHAMPION_LABEL if name is None else name for name in self.champions
        )
        return [*FEATURES, *(CHAMPION_SLOT_PREFIX + label for label in labels)]

    def encode(self, features: np.ndarray, champions: pa.Array) -> Slots:
        champion_indices = pc.index_in(
            champions, pa.array(self.champions, champions.type)
        ).fill_null(-1)
        return Slots(
            (features - self.means) / self.scales,
            np.asarray(champion_indices),
            self.num_slots,
        )
