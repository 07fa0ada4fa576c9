"""Label propagation within ticket and family cohorts."""

from foldsafe.plans.cohorts.overrides import (
    cohort_override,
    cohort_override_backtest,
    cohort_override_rates,
    forced_label_blend,
    pure_ticket_pseudo_labels,
)
from foldsafe.plans.cohorts.tiers import (
    cohort_consensus_registry,
    cohort_tier_backtest,
    predict_by_cohort_tiers,
)

__all__ = [
    "cohort_consensus_registry",
    "cohort_override",
    "cohort_override_backtest",
    "cohort_override_rates",
    "cohort_tier_backtest",
    "forced_label_blend",
    "predict_by_cohort_tiers",
    "pure_ticket_pseudo_labels",
]
