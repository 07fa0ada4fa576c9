"""Tests for boosting learning curves and neural network early stopping."""

import numpy as np
import pytest
from foldsafe.models.early_stopping import record_epoch
from tests.brute_force import auc, table


def mean_log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_early_stopping_counter_resets_only_on_improvement_over_best_epoch():
    epochs = []
    for accuracy in (0.7, 0.7001, 0.70015, 0.7002, 0.6, 0.65, 0.7003):
        epochs.append(record_epoch(epochs, 0.5, accuracy))

    assert [epoch.n_stalled for epoch in epochs] == [0, 0, 1, 2, 3, 4, 0]
