"""Multilayer perceptron with ReLU hidden layers."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from rolescout.models.base import (
    WinModel,
    relu_inplace,
    sigmoid,
    apply_input_weights,
    apply_slot_weights,
)
from rolescout.models.encoder import NUM_FEATURES, Encoder, Slots
from rolescout.models.network_shapley import PermutationWalks


class Layer(NamedTuple):
    """Dense layer parameters. ``weights`` has shape (units, inputs)."""

    weights: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True, eq=False)
class PerceptronModel(WinModel):
    """MLP classifier with attributions in probability space.

    Attributions are relative to ``background``, the slot values of a small sample of training rows.
    """

    family = "perceptron"
    stored_columns = "layers array<struct<weights: array<array<double>>, biases: array<double>>>, background array<array<double>>"

    layers: tuple[Layer, ...]
    background: np.ndarray

    def output(self, slots: Slots) -> np.ndarray:
        pre_activations = (
            apply_slot_weights(slots, self.layers[0].weights) + self.layers[0].biases
        )
        for weights, biases in self.layers[1:]:
            pre_activations = (
                apply_input_weights(relu_inplace(pre_activations), weights) + biases
            )
        return sigmoid(pre_activations[:, 0])

    def probability(self, slots: Slots) -> np.ndarray:
        return self.output(slots)

    @cached_property
    def _background_slots(self) -> Slots:
        indicators = np.pad(self.background[:, NUM_FEATURES:], ((0, 0), (1, 0)))
        return Slots(
            self.background[:, :NUM_FEATURES],
            indicators.argmax(axis=1) - 1,
            self.encoder.num_slots,
        )

    @property
    def base_value(self) -> float:
        return float(self.output(self._background_slots).mean())

    def attributions(self, slots: Slots) -> np.ndarray:
        return self._walks.attributions(slots, self.output(slots))

    @cached_property
    def _walks(self) -> PermutationWalks:
        return PermutationWalks(
            self.layers, self._background_slots, self.output(self._background_slots)
        )

    @property
    def num_parameters(self) -> int:
        return sum(layer.weights.size for layer in self.layers) + self.background.size

    def to_columns(self) -> dict[str, pa.Array]:
        layers = [
            {"weights": weights.tolist(), "biases": biases.tolist()}
            for weights, biases in self.layers
        ]
        return {
            "layers": pa.array([layers]),
            "background": pa.array([self.background.tolist()]),
        }

    @classmethod
    def from_rows(cls, encoder: Encoder, rows: pa.Table) -> Self:
        layers = (
            Layer(np.array(layer["weights"]), np.array(layer["biases"]))
            for layer in rows["layers"][0].as_py()
        )
        return cls(encoder, tuple(layers), np.array(rows["background"][0].as_py()))
