"""Train a network until its accuracy on a split's held-out rows stops improving.

Each pass evaluates the current weights on all rows and computes the next from the training rows.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from foldsafe.errors import InputError
from foldsafe.models.blocks import Block
from foldsafe.models.matrix import Matrix
from foldsafe.models.network import NetworkModel, build_compact_blocks
from foldsafe.models.recipes import MLPConfig
from foldsafe.models.trees import log_losses

# Minimum accuracy gain that counts as improvement. Gains are rounded to drop floating-point noise.
LEAST_GAIN, GAIN_DECIMALS = 1e-4, 12
_FIXED_POINT_SCALE = 2.0**20


class EpochMetrics(NamedTuple):
    """Metrics after an epoch, and the number of consecutive epochs without improvement."""

    fit_loss: float
    valid_accuracy: float
    n_stalled: int


def record_epoch(
    history: list[EpochMetrics], fit_loss: float, valid_accuracy: float
) -> EpochMetrics:
    """Return an epoch's metrics. It is stalled unless it beats the best so far by `LEAST_GAIN`."""
    best_accuracy = max((epoch.valid_accuracy for epoch in history), default=-1.0)
    has_improved = round(valid_accuracy - best_accuracy, GAIN_DECIMALS) >= LEAST_GAIN
    return EpochMetrics(
        fit_loss, valid_accuracy, 0 if has_improved else history[-1].n_stalled + 1
    )


class EarlyStoppingResult(NamedTuple):
    """Epoch history, plus the 1-based number and model of the first epoch with the best accuracy."""

    epochs: list[EpochMetrics]
    kept_epoch: int
    model: NetworkModel


@dataclass(frozen=True)
class _TrainingPass:
    """A step that evaluates `model` and trains it for one more epoch."""

    model: NetworkModel
    recipe: MLPConfig
    seeds: list[int]
    n_fit: int
    n_valid: int

    def measure(self, block: Block) -> list[np.ndarray]:
        model = self.model
        loss = 0.0
        n_correct = 0
        weight_delta = np.zeros(len(self.model.weights))
        if block.is_fit:
            labels = block.target.astype(np.float32)
            indices = np.arange(len(block.target))
            loss = log_losses(model.log_odds(block.rows, indices), block.target).sum()
            weight_delta = model.epoch_change(
                block.rows, labels, indices, self.recipe, self.seeds
            )
            weight_delta *= len(labels)
        else:
            n_correct = ((model.chances(block.rows) >= 0.5) == block.target).sum()
        sums = [loss * _FIXED_POINT_SCALE, n_correct], weight_delta * _FIXED_POINT_SCALE
        return [np.rint(values).astype(np.int64) for values in sums]

    def conclude(self, sums: list[np.ndarray]) -> tuple[float, float, NetworkModel]:
        """Return the current training loss and held-out accuracy, and the next epoch's model."""
        (loss, n_correct), normalizer = (
            sums[0].tolist(),
            self.n_fit * _FIXED_POINT_SCALE,
        )
        return (
            loss / normalizer,
            n_correct / self.n_valid,
            self.model.moved(sums[1] / normalizer),
        )


def train_with_early_stopping(
    matrix: Matrix, split: int, config: MLPConfig, seed: int
) -> EarlyStoppingResult:
    """Train on all training rows until more than `patience` consecutive epochs fail to improve."""
    if split not in matrix.n_held_out:
        raise InputError("Early stopping needs held-out rows")
    blocks = build_compact_blocks(matrix, [split])
    fit = (split, "network")
    row_counts = matrix.n_fitting[split], matrix.n_held_out[split]
    model = NetworkModel.untrained(matrix.layouts[split], config.hidden_units, seed)
    history = []
    best = 0, model
    for epoch in count():
        step = _TrainingPass(model, config, [seed, epoch], *row_counts)
        loss, accuracy, next_model = blocks.take_small({fit: step}, of_held_out=True)[
            fit
        ]
        # The first pass evaluates the untrained weights, so it does not count as an epoch.
        if epoch:
            if all(accuracy > metrics.valid_accuracy for metrics in history):
                best = epoch, model
            history.append(record_epoch(history, loss, accuracy))
            if history[-1].n_stalled > config.patience or epoch >= config.max_epochs:
                break
        model = next_model
    return EarlyStoppingResult(history, *best)
