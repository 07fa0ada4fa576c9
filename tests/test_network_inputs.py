"""Tests for one-hot encoding category codes as neural network inputs."""

import numpy as np

from foldsafe.models.layout import Layout
from foldsafe.models.network import NetworkModel


def test_known_codes_are_one_hot_encoded_and_unknown_codes_are_all_zeros():
    model = NetworkModel.untrained(Layout(["a"], {"b": ["x", "y"], "c": ["z"]}), 4, 1)

    encoded = model.inputs(np.array([[0, 1, 0], [0, 2, 1], [0, 0, 0]], np.float32))

    assert encoded.tolist() == [[0, 1, 0, 0, 1], [0, 0, 1, 1, 1], [0, 0, 0, 0, 1]]
