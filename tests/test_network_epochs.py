"""Check that an epoch on compact synthetic rows matches Adam without densifying a whole block."""

import tracemalloc

import numpy as np

from foldsafe.models.layout import Layout
from foldsafe.models.network import BATCH_ROWS, NetworkModel
from foldsafe.models.recipes import MLPConfig


def test_epoch_matches_reference_adam_with_lower_peak_memory():
    rng = np.random.default_rng(0)
    n_rows = 8050
    config = MLPConfig()
    features = np.column_stack([rng.normal(size=n_rows), rng.integers(0, 301, n_rows)])
    labels = (features[:, 0] > 0).astype(np.float32)
    train_indices = np.arange(30, n_rows)
    model = NetworkModel.untrained(
        Layout(["a"], {"b": list(map(str, range(300)))}), 8, 1
    )
    inputs = model.inputs(features)
    compact_rows = model.compact(features)

    tracemalloc.start()
    weight_delta = model.epoch_change(
        compact_rows, labels, train_indices, config, [1, 2]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    reference, moment1, moment2 = model, 0, 0
    order = np.random.default_rng([1, 2]).permutation(train_indices)
    for step, start in enumerate(range(0, len(order), BATCH_ROWS), 1):
        batch = order[start : start + BATCH_ROWS]
        grad = (
            reference.slope(inputs[batch], labels[batch])
            + config.weight_penalty * reference.weights
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        denom = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        reference = reference.moved(
            -config.learning_rate / (1 - 0.9**step) * moment1 / denom
        )
    np.testing.assert_allclose(
        weight_delta, reference.weights - model.weights, atol=1e-6
    )
    assert peak_bytes < inputs.nbytes / 4
