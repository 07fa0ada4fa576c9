"""Jobs that score deliveries and validate, publish and audit prediction files."""

from foldsafe.plans.release.scoring import apply_saved_scorer, score_delivered_manifests

__all__ = [
    "apply_saved_scorer",
    "score_delivered_manifests",
]
