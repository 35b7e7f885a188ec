"""Logistic regression."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from rolescout.models.base import WinModel, sigmoid, apply_slot_weights
from rolescout.models.encoder import Encoder, Slots


@dataclass(frozen=True, eq=False)
class LogisticModel(WinModel):
    """Logistic regression with attributions in log-odds space.

    The baseline, ``average_row``, is computed from the rows being explained and is not persisted.
    """

    family = "logistic"
    stored_columns = "intercept double, weights array<double>"

    intercept: float
    weights: np.ndarray
    average_row: np.ndarray | None = None

    def output(self, slots: Slots) -> np.ndarray:
        return self.intercept + apply_slot_weights(slots, self.weights[None])[:, 0]

    def probability(self, slots: Slots) -> np.ndarray:
        return sigmoid(self.output(slots))

    @property
    def _background(self) -> np.ndarray:
        if self.average_row is None:
            raise ValueError(
                "A logistic model needs an average row to be explained against"
            )
        return self.average_row

    @property
    def base_value(self) -> float:
        return self.intercept + float(self.weights @ self._background)

    def attributions(self, slots: Slots) -> np.ndarray:
        return self.weights * (slots.dense() - self._background)

    @property
    def num_parameters(self) -> int:
        return len(self.weights)

    def to_columns(self) -> dict[str, pa.Array]:
        return {
            "intercept": pa.array([float(self.intercept)]),
            "weights": pa.array([self.weights]),
        }

    @classmethod
    def from_rows(cls, encoder: Encoder, rows: pa.Table) -> Self:
        return cls(
            encoder, rows["intercept"][0].as_py(), np.array(rows["weights"][0].as_py())
        )
