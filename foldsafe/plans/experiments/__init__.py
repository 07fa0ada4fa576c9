"""Analysis of reports, the model catalogue and tuning logs across experiments."""

from foldsafe.plans.experiments.catalogue import (
    importance_sanity_checks,
    resolve_model_files,
    top_feature_importances,
)
from foldsafe.plans.experiments.reports import (
    baseline_history,
    extract_report_scores,
    merge_run_summaries,
)
from foldsafe.plans.experiments.trials import best_trial_per_study, replay_trial_pruning

__all__ = [
    "baseline_history",
    "best_trial_per_study",
    "extract_report_scores",
    "importance_sanity_checks",
    "merge_run_summaries",
    "replay_trial_pruning",
    "resolve_model_files",
    "top_feature_importances",
]
