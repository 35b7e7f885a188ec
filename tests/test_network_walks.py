"""Test that perceptron attributions are computed without allocating a matrix per step."""

import tracemalloc

import numpy as np

from rolescout.models import Encoder, PerceptronModel, Slots
from rolescout.models.perceptron import Layer


def test_wide_network_attributions_use_bounded_memory():
    rng = np.random.default_rng(0)
    encoder = Encoder(np.zeros(16), np.ones(16), ("a", "b"))
    shapes = (100, 18), (6, 100), (4, 6), (1, 4)
    layers = tuple(
        Layer(rng.normal(0, 0.3, shape), rng.normal(size=shape[0])) for shape in shapes
    )
    slots = Slots(rng.normal(size=(55, 16)), rng.integers(-1, 2, 55), 18)
    slots.numeric[:, 0] = 1
    model = PerceptronModel(encoder, layers, slots[:50].dense())
    inputs = slots[50:]
    tracemalloc.start()
    try:
        attributions = model.attributions(inputs)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 << 20
    np.testing.assert_allclose(
        model.base_value + attributions.sum(axis=1), model.output(inputs), atol=1e-12
    )
    np.testing.assert_allclose(attributions[:, 0], 0, atol=1e-12)
