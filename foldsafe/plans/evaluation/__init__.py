"""Model evaluation on out-of-fold scores."""

from foldsafe.plans.evaluation.errors import (
    error_rates_by_segment,
    misclassified_passengers,
)
from foldsafe.plans.evaluation.figures import validation_figure_data
from foldsafe.plans.evaluation.scores import (
    approx_model_auc,
    fold_metrics,
    model_leaderboard,
    probability_losses,
    residual_covariance,
    roc_curve_points,
)
from foldsafe.plans.evaluation.thresholds import (
    guarded_threshold_sweep,
    threshold_rule_backtest,
)

__all__ = [
    "approx_model_auc",
    "error_rates_by_segment",
    "fold_metrics",
    "guarded_threshold_sweep",
    "misclassified_passengers",
    "model_leaderboard",
    "probability_losses",
    "residual_covariance",
    "roc_curve_points",
    "threshold_rule_backtest",
    "validation_figure_data",
]
