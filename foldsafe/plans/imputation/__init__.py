"""Imputation of missing ages, ports and fares."""

from foldsafe.plans.imputation.fills import (
    apply_saved_age_ridge,
    impute_age_bayesian_ridge,
    impute_age_by_title_median,
    impute_age_pooled_ridge,
    impute_fare_by_median,
    impute_port_nearest_fare,
)

__all__ = [
    "apply_saved_age_ridge",
    "impute_age_bayesian_ridge",
    "impute_age_by_title_median",
    "impute_age_pooled_ridge",
    "impute_fare_by_median",
    "impute_port_nearest_fare",
]
