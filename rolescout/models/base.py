"""The scoring, explanation and serialization interface shared by all model families."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa

from rolescout.models.encoder import Encoder, Slots


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def relu_inplace(activations: np.ndarray) -> np.ndarray:
    """Apply ReLU in place. NumPy is several times faster when comparing against a row of zeros than a scalar."""
    return np.maximum(
        activations, np.zeros(activations.shape[-1], activations.dtype), out=activations
    )


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the log loss summed over all rows."""
    return float(
        np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(dtype=np.float64)
    )


def apply_slot_weights(slots: Slots, weights: np.ndarray) -> np.ndarray:
    """Multiply encoded rows by ``weights`` of shape (units, slots), returning shape (rows, units)."""
    champion_weights = np.pad(weights[:, slots.numeric.shape[1] :], ((0, 0), (0, 1)))
    return (
        apply_input_weights(slots.numeric, weights[:, : slots.numeric.shape[1]])
        + champion_weights.T[slots.champion]
    )


def apply_input_weights(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``inputs @ weights.T`` without BLAS, whose rounding depends on a row's position in the batch."""
    return np.einsum(
        "ri,ui->ru", np.ascontiguousarray(inputs), np.ascontiguousarray(weights)
    )


@dataclass(frozen=True, eq=False)
class WinModel(ABC):
    """The classifier for a single role, together with its encoder."""

    family: ClassVar[str]
    stored_columns: ClassVar[str]

    encoder: Encoder

    @abstractmethod
    def output(self, slots: Slots) -> np.ndarray:
        """Return the raw output that the attributions explain: log-odds or a probability, depending on the family."""

    @abstractmethod
    def probability(self, slots: Slots) -> np.ndarray:
        """Return the predicted win probability for each row."""

    @property
    @abstractmethod
    def base_value(self) -> float:
        """The expected output when no slot values are known."""

    @abstractmethod
    def attributions(self, slots: Slots) -> np.ndarray:
        """Return Shapley values of shape (rows, slots). Each row sums to its output minus the base value."""

    @property
    @abstractmethod
    def num_parameters(self) -> int:
        """The model size, as the number of weights or tree nodes."""

    @abstractmethod
    def to_columns(self) -> dict[str, pa.Array]:
        """Serialize the model to one or more rows with the ``stored_columns`` schema."""

    @classmethod
    @abstractmethod
    def from_rows(cls, encoder: Encoder, rows: pa.Table) -> Self:
        """Deserialize a model from the rows produced by ``to_columns``."""


type RoleModels = Mapping[str, WinModel]
