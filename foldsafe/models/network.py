"""Multilayer perceptrons with one hidden layer, trained for many splits in shared passes.

In each pass, every block runs one epoch of Adam from the same weights, and the results are averaged
(local SGD). A tenth of the training rows is held out as a validation set for early stopping.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from foldsafe.models.blocks import Block, Blocks, FitKey, require_training_rows
from foldsafe.models.layout import Layout
from foldsafe.models.matrix import Matrix
from foldsafe.models.recipes import MLPConfig
from foldsafe.models.trees import log_losses, sigmoid

BATCH_ROWS = 100
VALIDATE_EVERY = 10
# Minimum decrease in validation loss that counts as an improvement.
TOLERANCE = 1e-4
_FIXED_POINT_SCALE = 2.0**20
# Number of rows densified at once, small enough for the inputs to stay in the CPU cache.
_SPREAD_ROWS = 5 * BATCH_ROWS

# Sparse rows: the transformed numeric features, and the indices of the one-hot inputs that are 1.
CompactRows = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NetworkModel:
    """An MLP with flattened `weights`. Categoricals, of cardinality `n_codes`, are one-hot encoded."""

    n_numbers: int
    n_codes: np.ndarray
    n_hidden: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, layout: Layout, n_hidden: int, seed: int) -> "NetworkModel":
        """Create a model with Glorot uniform initialization."""
        n_inputs = len(layout.indicator_names) + 1
        limit = np.sqrt(6 / (n_inputs + n_hidden))
        weights = np.random.default_rng(seed).uniform(
            -limit, limit, (n_inputs + 1) * n_hidden + 1
        )
        cardinalities = np.array(
            [len(values) for values in layout.categories.values()], int
        )
        return cls(
            len(layout.numbers), cardinalities, n_hidden, weights.astype(np.float32)
        )

    def compact(self, features: np.ndarray) -> CompactRows:
        """Return the numeric features, arcsinh-scaled to damp outliers, and the one-hot indices."""
        offsets = self.n_numbers + np.append(0, np.cumsum(self.n_codes))
        numeric = np.arcsinh(np.nan_to_num(features[:, : self.n_numbers]))
        codes = features[:, self.n_numbers :].astype(np.intp)
        # An unseen category has no one-hot input, so it points at the bias input, which is always 1.
        indices = np.where(codes, codes + (offsets[:-1] - 1), offsets[-1])
        return numeric.astype(np.float32), indices.astype(
            np.min_scalar_type(offsets[-1])
        )

    def spread(self, numeric: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Densify compact rows into numeric features, one-hot features and a bias input of 1."""
        inputs = np.zeros(
            (len(numeric), (len(self.weights) - 1) // self.n_hidden - 1), np.float32
        )
        inputs[:, : self.n_numbers] = numeric
        flat_idx = indices + np.arange(0, inputs.size, inputs.shape[1])[:, None]
        inputs.ravel()[flat_idx.ravel()] = inputs[:, -1] = 1
        return inputs

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the dense inputs: arcsinh-scaled numeric features, one-hot features and bias."""
        return self.spread(*self.compact(features))

    def _in_parts(self, rows: CompactRows, row_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the dense inputs of the selected rows in chunks of `_SPREAD_ROWS`."""
        for start in range(0, len(row_idx), _SPREAD_ROWS):
            chunk_idx = row_idx[start : start + _SPREAD_ROWS]
            yield self.spread(*(arr.take(chunk_idx, axis=0) for arr in rows))

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits."""
        hidden_weights = self.weights[: -self.n_hidden - 1].reshape(-1, self.n_hidden)
        hidden = np.maximum(inputs @ hidden_weights, 0)
        return hidden, hidden @ self.weights[-self.n_hidden - 1 : -1] + self.weights[-1]

    def log_odds(self, rows: CompactRows, row_idx: np.ndarray) -> np.ndarray:
        """Return the logits of the selected rows, in single precision as during training."""
        return np.concatenate(
            [self.forward(inputs)[1] for inputs in self._in_parts(rows, row_idx)]
        )

    def slope(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log loss."""
        hidden, logits = self.forward(inputs)
        error = sigmoid(logits) - labels
        hidden_delta = np.dot(
            error[:, None], self.weights[None, -self.n_hidden - 1 : -1]
        )
        hidden_delta *= hidden > 0
        hidden_grad = inputs.T @ hidden_delta
        return np.concatenate(
            [hidden_grad.ravel(), error @ hidden, error.sum(keepdims=True)]
        )

    def epoch_change(
        self,
        rows: CompactRows,
        labels: np.ndarray,
        train_idx: np.ndarray,
        config: MLPConfig,
        seeds: list,
    ) -> np.ndarray:
        """Return the weight update from one epoch of Adam over the rows in `train_idx`.

        The rows are shuffled using `seeds`.
        """
        weights = self.weights.copy()
        model = replace(self, weights=weights)
        exp_avg, exp_avg_sq, buffer = np.zeros((3, len(weights)), weights.dtype)
        order = train_idx[np.random.default_rng(seeds).permutation(len(train_idx))]
        inputs = (
            batch
            for chunk in self._in_parts(rows, order)
            for batch in _iter_minibatches(chunk)
        )
        for step, batch in enumerate(
            zip(inputs, _iter_minibatches(labels[order]), strict=True), 1
        ):
            grad = model.slope(*batch)
            grad += np.multiply(weights, config.weight_penalty, buffer)
            exp_avg *= 0.9
            exp_avg += np.multiply(grad, 0.1, buffer)
            exp_avg_sq *= 0.99
            exp_avg_sq += np.multiply(np.square(grad, grad), 0.01, buffer)
            denom = np.sqrt(np.divide(exp_avg_sq, 1 - 0.99**step, grad), grad)
            denom += 1e-8
            np.multiply(exp_avg, config.learning_rate / (1 - 0.9**step), buffer)
            weights -= np.divide(buffer, denom, buffer)
        return weights - self.weights

    def moved(self, update: np.ndarray) -> "NetworkModel":
        """Return a copy of the model with `update` added to its weights."""
        return replace(self, weights=(self.weights + update).astype(np.float32))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row."""
        return self.chances(self.compact(features))

    def chances(self, rows: CompactRows) -> np.ndarray:
        """Like `predict`, for compact rows."""
        chunks = self._in_parts(rows, np.arange(len(rows[0])))
        return sigmoid(
            np.concatenate([[], *(self.forward(x.astype(float))[1] for x in chunks)])
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Return the model state in the form that `from_arrays` expects."""
        return vars(self)

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "NetworkModel":
        """Restore a model from its saved arrays."""
        return cls(
            **{name: arr if arr.ndim else arr.item() for name, arr in arrays.items()}
        )


def _iter_minibatches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + BATCH_ROWS] for start in range(0, len(rows), BATCH_ROWS)
    )


def build_compact_blocks(matrix: Matrix, splits: Collection[int]) -> Blocks:
    """Store the given splits as blocks with compact features in `rows`, for reuse across epochs."""
    require_training_rows(matrix, splits)
    encoders = {
        split: NetworkModel.untrained(matrix.layouts[split], 1, 0) for split in splits
    }

    def compact_block(split: int, block: Block) -> Block:
        block.rows = encoders[split].compact(block.features)
        del block.features, block.weight
        return block

    return Blocks.of(matrix, splits, compact_block)


@dataclass(frozen=True)
class _Descent:
    """Training state of one fit between epochs, including the `best` model by validation loss."""

    recipe: MLPConfig
    seed: int
    model: NetworkModel
    best: NetworkModel
    best_loss: float = np.inf
    epoch: int = 0
    n_stalled: int = 0

    @property
    def is_over(self) -> bool:
        return (
            self.epoch > self.recipe.max_epochs
            or self.n_stalled >= self.recipe.patience
        )

    def measure(self, block: Block) -> list[np.ndarray]:
        model = self.model
        labels = block.target.astype(np.float32)
        seeds = [self.seed, self.epoch]
        is_val = (block.keys + np.uint64(self.seed)) % VALIDATE_EVERY == 0
        # The training loss is used only if no block has a validation row.
        eval_idx = np.flatnonzero(is_val == is_val.any())
        train_idx = np.flatnonzero(~is_val)
        losses = log_losses(model.log_odds(block.rows, eval_idx), labels[eval_idx])
        update = model.epoch_change(block.rows, labels, train_idx, self.recipe, seeds)
        sums = (
            np.bincount(is_val, minlength=2),
            np.bincount(is_val[eval_idx], losses, 2) * _FIXED_POINT_SCALE,
        )
        return [
            np.rint(arr).astype(np.int64)
            for arr in (*sums, update * sums[0][0] * _FIXED_POINT_SCALE)
        ]

    def conclude(self, sums: list[np.ndarray]) -> tuple[float, np.ndarray]:
        """Return the loss before the epoch and the mean weight update."""
        counts, losses, update = sums
        # Fall back to the training loss if the dataset is too small to have a validation row.
        subset = int(counts[1] > 0)
        return (
            losses[subset] / counts[subset] / _FIXED_POINT_SCALE,
            update / max(counts[0], 1) / _FIXED_POINT_SCALE,
        )

    def advanced(self, loss: float, update: np.ndarray) -> "_Descent":
        return replace(
            self,
            model=self.model.moved(update),
            best=self.model if loss < self.best_loss else self.best,
            best_loss=min(loss, self.best_loss),
            epoch=self.epoch + 1,
            n_stalled=0 if loss < self.best_loss - TOLERANCE else self.n_stalled + 1,
        )


def train_networks(
    matrix: Matrix,
    fits: Mapping[FitKey, tuple[MLPConfig, int]],
    keep: Collection[int] = (),
    of_fitting: bool = False,
) -> tuple[DataFrame, dict[FitKey, NetworkModel]]:
    """Train each config with its seed; return `Blocks.scores` and the models of the `keep` splits."""
    blocks = build_compact_blocks(matrix, sorted({split for split, _ in fits}))
    states = {}
    for key, (config, seed) in fits.items():
        model = NetworkModel.untrained(
            matrix.layouts[key[0]], config.hidden_units, seed
        )
        states[key] = _Descent(config, seed, model, model)
    while active := {key: state for key, state in states.items() if not state.is_over}:
        states |= {
            key: active[key].advanced(*result)
            for key, result in blocks.take(active).items()
        }
    models = {key: state.best for key, state in states.items()}

    def score_block(split: int, block: Block) -> dict[str, np.ndarray]:
        return {
            key[1]: models[key].chances(block.rows) for key in models if key[0] == split
        }

    return blocks.scores(score_block, of_fitting), {
        key: models[key] for key in models if key[0] in keep
    }
