"""Exploratory data profiling of the passenger manifests."""

from foldsafe.plans.profiling.categories import (
    compare_category_shares,
    repeated_key_report,
    survival_by_segment,
    text_column_summary,
    top_values,
)
from foldsafe.plans.profiling.distributions import (
    box_plot_stats,
    compare_numeric_distributions,
    density_curves,
    density_histograms,
    overview_figure_data,
)
from foldsafe.plans.profiling.report import profile_report
from foldsafe.plans.profiling.sketches import (
    approx_distinct_counts,
    approx_frequent_cohorts,
    approx_quantile_profile,
)

__all__ = [
    "approx_distinct_counts",
    "approx_frequent_cohorts",
    "approx_quantile_profile",
    "box_plot_stats",
    "compare_category_shares",
    "compare_numeric_distributions",
    "density_curves",
    "density_histograms",
    "overview_figure_data",
    "profile_report",
    "repeated_key_report",
    "survival_by_segment",
    "text_column_summary",
    "top_values",
]
