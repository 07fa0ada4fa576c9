"""Feature engineering without data leakage from held-out rows."""

from foldsafe.plans.features.encoding import (
    apply_saved_scales,
    one_hot_encode,
    standardize_numeric_features,
)
from foldsafe.plans.features.groups import (
    cohort_outcome_encoding,
    fold_local_cohort_encoding,
    fold_local_group_features,
    frozen_group_features,
    leakage_gap_report,
    pooled_passenger_features,
    pooled_ticket_context,
)
from foldsafe.plans.features.sampling import (
    propensity_weights,
    seeded_sample,
    stratified_folds,
)

__all__ = [
    "apply_saved_scales",
    "cohort_outcome_encoding",
    "fold_local_cohort_encoding",
    "fold_local_group_features",
    "frozen_group_features",
    "leakage_gap_report",
    "one_hot_encode",
    "pooled_passenger_features",
    "pooled_ticket_context",
    "propensity_weights",
    "seeded_sample",
    "standardize_numeric_features",
    "stratified_folds",
]
