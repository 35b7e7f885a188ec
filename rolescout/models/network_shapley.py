"""Estimate Shapley values for a perceptron by permutation sampling (Mitchell et al., 2022).

Each permutation transforms a background row into the explained row one slot at a time. A slot's marginal
contribution is the change in probability at its step, so contributions sum exactly to the total change.
The permutations are fixed, so a row's result is deterministic and independent of the other rows.
"""

from collections.abc import Sequence

import numpy as np

from rolescout.models.base import sigmoid, apply_slot_weights
from rolescout.models.encoder import NUM_FEATURES, Slots
from rolescout.schema import SEED

# Random permutations per background row. Each is also evaluated in reverse (antithetic sampling).
ORDERS_PER_START = 2

# Two rows differ only in their features and at most two indicators, so only these steps are needed:
# one per feature, one to set the row's champion and one to clear the background row's.
_SET_CHAMPION = NUM_FEATURES
_CLEAR_CHAMPION = NUM_FEATURES + 1
_STEPS = NUM_FEATURES + 2

# Number of (row, first-layer unit) pairs per chunk, small enough for the working arrays to fit in the CPU cache.
_PAIRS_PER_CHUNK = 6144


class PermutationWalks:
    """Permutation-based Shapley explainer for one network and its ``background`` rows."""

    def __init__(
        self,
        layers: Sequence[tuple[np.ndarray, np.ndarray]],
        background: Slots,
        background_outputs: np.ndarray,
    ):
        (weights, biases), *later_layers = layers
        self._starts = background
        self._start_outputs = background_outputs
        self._later = [
            (layer_weights, layer_biases[:, None])
            for layer_weights, layer_biases in later_layers
        ]
        self._slopes = weights.T[:NUM_FEATURES, :, None]
        self._champion_weights = np.pad(weights[:, NUM_FEATURES:], ((0, 0), (0, 1)))
        self._start_units = (apply_slot_weights(background, weights) + biases)[
            :, :, None
        ]

        unshuffled = np.tile(np.arange(_STEPS), (len(background), ORDERS_PER_START, 1))
        ranks = np.random.default_rng(SEED).permuted(unshuffled, axis=2)
        self._turns = np.concatenate([ranks, _STEPS - 1 - ranks], axis=1)
        # Skip the last step of each permutation: it yields the explained row, whose output is already known.
        self._orders = (
            self._turns.argsort(axis=2)[:, :, :-1].transpose(0, 2, 1).tolist()
        )

    def attributions(self, slots: Slots, outputs: np.ndarray) -> np.ndarray:
        """Return Shapley values of shape (rows, slots), given the model's output for each row."""
        chunk_size = max(_PAIRS_PER_CHUNK // len(self._champion_weights), 1)
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(slots), chunk_size)
        )
        return np.concatenate(
            [self._walk(slots[rows], outputs[rows]) for rows in chunks]
        )

    def _walk(self, slots: Slots, outputs: np.ndarray) -> np.ndarray:
        num_background, num_perms, _ = self._turns.shape
        deltas = np.empty((_STEPS, len(self._champion_weights), len(slots)))
        features = np.ascontiguousarray(slots.numeric.T)
        champion_weights = self._champion_weights.take(slots.champion, axis=1)
        step_outputs = np.empty((num_perms, _STEPS + 1, len(slots)))
        step_outputs[:, -1] = outputs

        # For an unknown champion (index -1) the step is a no-op, and its zero contribution goes to the last feature.
        contributions = np.zeros((slots.num_slots, len(slots)))
        perm_indices = np.arange(num_perms)[:, None]
        rows = np.arange(len(slots))
        for bg_idx, bg_champion in enumerate(self._starts.champion):
            diffs = features - self._starts.numeric[bg_idx, :, None]
            champion_differs = slots.champion != bg_champion
            np.multiply(self._slopes, diffs[:, None], out=deltas[:NUM_FEATURES])
            deltas[_SET_CHAMPION] = champion_weights * champion_differs
            deltas[_CLEAR_CHAMPION] = (
                -self._champion_weights[:, bg_champion, None] * champion_differs
            )
            step_outputs[:, 0] = self._start_outputs[bg_idx]
            step_outputs[:, 1:-1] = self._outputs_on_the_way(bg_idx, deltas)
            marginals = np.diff(step_outputs, axis=1)[
                perm_indices, self._turns[bg_idx]
            ].sum(axis=0)
            contributions[:NUM_FEATURES] += marginals[:NUM_FEATURES]
            contributions[NUM_FEATURES + slots.champion, rows] += marginals[
                _SET_CHAMPION
            ]
            contributions[NUM_FEATURES + bg_champion] += marginals[_CLEAR_CHAMPION]
        return contributions.T / (num_background * num_perms)

    def _outputs_on_the_way(self, bg_idx: int, deltas: np.ndarray) -> np.ndarray:
        """Return the intermediate outputs with shape (permutations, steps, rows).

        Each step updates the first layer incrementally by adding one slot's ``deltas``, without recomputing the others.
        """
        # Without a hidden layer, the first layer's single unit is the output and is passed through without ReLU.
        (weights, biases), *later_layers = self._later or [
            (np.ones((1, 1)), np.zeros((1, 1)))
        ]
        first_layer, rectified = np.empty((2, self._turns.shape[1], *deltas.shape[1:]))
        first_layer[:], floor = self._start_units[bg_idx], np.full(
            deltas.shape[1:], 0.0 if self._later else -np.inf
        )
        preacts = np.empty(
            (_STEPS - 1, len(first_layer), len(weights), deltas.shape[2])
        )
        for steps, second_layer in zip(self._orders[bg_idx], preacts, strict=True):
            for step, perm_preacts in zip(steps, first_layer, strict=True):
                perm_preacts += deltas[step]
            np.matmul(
                weights, np.maximum(first_layer, floor, out=rectified), out=second_layer
            )
        for next_weights, next_biases in later_layers:
            # max(x + biases, 0) == max(x, -biases) + biases, so the addition can be folded into the next layer's biases.
            floor = np.repeat(-biases, preacts.shape[3], axis=1)
            preacts = next_weights @ np.maximum(preacts, floor, out=preacts)
            biases = next_weights @ biases + next_biases
        return sigmoid(preacts[:, :, 0] + biases[0, 0]).transpose(1, 0, 2)
