"""Classifier hyperparameters and training budgets."""

import math
from dataclasses import dataclass, replace

from foldsafe.settings import SEEDS

MAX_TREES_PER_PASS = 16
# Caps on open nodes, and therefore histogram size; fewer trees are grown at once to stay within
# them. A boosted tree node evaluates several times as many columns as a forest node.
MAX_BOOSTED_NODES = 1 << 11
MAX_FOREST_NODES = 1 << 14


@dataclass(frozen=True)
class BoostingConfig:
    """Settings for gradient-boosted trees with log loss, Newton steps and an L2 `leaf_penalty`.

    Boosting rounds that finish in the same pass start from the same gradients. `step_per_pass` is
    the approximate cap on their combined learning rate; 0 runs one round per pass.
    """

    n_trees: int = 500
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_gain: float = 0.0
    leaf_penalty: float = 50.0
    step_per_pass: float = 0.4

    @property
    def tree_weight(self) -> float:
        """The scale factor applied to each tree's leaf values."""
        return self.learning_rate

    @property
    def draw_chances(self) -> list[float]:
        """The probabilities that a tree samples a row zero times and once."""
        return [1 - self.row_share, self.row_share]

    @property
    def takes_all_rows(self) -> bool:
        """Whether every tree uses every row exactly once."""
        return self.row_share == 1

    def columns_per_node(self, n_columns: int) -> int:
        """Return the number of columns sampled as split candidates at each node."""
        return math.ceil(self.feature_share * n_columns)

    def trees_per_pass(self, n_rows: int) -> int:
        """Return the number of trees started, and completed, in each pass."""
        target_trees = math.ceil(self.step_per_pass / self.learning_rate)
        return max(
            min(
                target_trees,
                2 * MAX_BOOSTED_NODES // 2**self.max_depth,
                MAX_TREES_PER_PASS,
            ),
            1,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest settings. Without a `feature_share`, a node samples sqrt(n_columns) columns."""

    n_trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    feature_share: float | None = None
    min_gain: float = 0.0
    leaf_penalty: float = 0.0

    @property
    def tree_weight(self) -> float:
        """The scale factor applied to each tree's leaf values."""
        return 1 / self.n_trees

    @property
    def draw_chances(self) -> list[float]:
        """The Poisson probabilities that a bootstrap samples a row zero times, once, and so on."""
        return [math.exp(-1) / math.factorial(k) for k in range(8)]

    @property
    def takes_all_rows(self) -> bool:
        """Whether every tree uses every row exactly once."""
        return False

    def columns_per_node(self, n_columns: int) -> int:
        """Return the number of columns sampled as split candidates at each node."""
        fraction = self.feature_share
        return math.ceil(fraction * n_columns if fraction else math.sqrt(n_columns))

    def trees_per_pass(self, n_rows: int) -> int:
        """Return the number of trees started, and completed, in each pass."""
        max_width = max(min(2**self.max_depth, n_rows // self.min_leaf_rows) // 2, 1)
        return min(max(MAX_FOREST_NODES // max_width, 1), MAX_TREES_PER_PASS)


@dataclass(frozen=True)
class MLPConfig:
    """Settings for a one-hidden-layer MLP that stops after `patience` epochs without improving."""

    hidden_units: int = 32
    max_epochs: int = 500
    patience: int = 10
    weight_penalty: float = 0.1
    learning_rate: float = 0.003


ModelConfig = BoostingConfig | Forest | MLPConfig

BASE_MODELS: dict[str, ModelConfig] = {
    "boost_a": BoostingConfig(),
    "boost_b": BoostingConfig(feature_share=0.7, min_leaf_rows=4),
    "boost_c": BoostingConfig(feature_share=0.7, min_leaf_rows=20),
    "forest": Forest(),
    "neural": MLPConfig(),
}


@dataclass(frozen=True)
class TrainingBudget:
    """How many seeds, repeats, trials and trees a run uses. Every budget trains on all rows."""

    seeds: tuple[int, ...] = SEEDS
    cv_repeats: int = 3
    ensemble_repeats: int = 10
    n_trials: int = 30
    max_trees: int | None = None

    def sized(self, config: ModelConfig) -> ModelConfig:
        """Return the config with its number of trees capped at `max_trees`."""
        if self.max_trees is None or isinstance(config, MLPConfig):
            return config
        return replace(config, n_trees=min(config.n_trees, self.max_trees))

    def all_sized(self, configs: dict[str, ModelConfig]) -> dict[str, ModelConfig]:
        """Apply the tree cap to each named config."""
        return {name: self.sized(config) for name, config in configs.items()}


# The default for every job, and a smoke-test budget that runs all steps with small models.
FULL_BUDGET = TrainingBudget()
QUICK_BUDGET = TrainingBudget(
    seeds=SEEDS[:2], cv_repeats=1, ensemble_repeats=2, n_trials=2, max_trees=20
)
