"""Model explainability and feature attribution."""

from foldsafe.plans.explanation.attribution import (
    contribution_dependence,
    explain_saved_model,
    interpret_model,
    passenger_contributions,
)

__all__ = [
    "contribution_dependence",
    "explain_saved_model",
    "interpret_model",
    "passenger_contributions",
]
