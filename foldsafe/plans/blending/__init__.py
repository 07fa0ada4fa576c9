"""Model ensembling and threshold selection."""

from foldsafe.plans.blending.learned import (
    apply_saved_meta_model,
    constrained_blend_predictions,
    fit_constrained_blend,
    stack_meta_model,
)
from foldsafe.plans.blending.validation import cross_validate_final_blend

__all__ = [
    "apply_saved_meta_model",
    "constrained_blend_predictions",
    "cross_validate_final_blend",
    "fit_constrained_blend",
    "stack_meta_model",
]
