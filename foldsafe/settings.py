"""Column names and constants shared across jobs."""

from fractions import Fraction

ID = "passenger_id"
LABEL = "survived"

# Names of the five classifiers, also used as column names in the score tables.
MODELS = ("boost_a", "boost_b", "boost_c", "forest", "neural")
TREE_MODELS = ("boost_a", "boost_b", "boost_c", "forest")
MAIN_MODEL = "boost_a"

# Random seeds for repeated training runs. The first is the default when only one is needed.
SEEDS = (42, 101, 202, 303, 404, 505, 606, 707, 808, 909)
SEED = SEEDS[0]
N_FOLDS = 5

# Survival rates: the historical rate, the target rate for the final prediction file, and the
# inclusive bounds for the prediction file release check and the model drift check.
HISTORICAL_SURVIVAL_RATE = 0.3838
TARGET_POSITIVE_RATE = Fraction(157, 418)
RELEASE_RATE_BOUNDS = (152 / 418, 165 / 418)
DRIFT_RATE_BOUNDS = (0.328, 0.428)

# Baseline accuracy that a run must reach until a higher one has been recorded.
DEFAULT_BASELINE = 0.818
# Decision threshold used when no tuned threshold has been saved.
DEFAULT_THRESHOLD = 0.5

# Narrow tables with a known row count are broadcast up to this limit and shuffled above it.
MAX_BROADCAST_ROWS = 100_000
