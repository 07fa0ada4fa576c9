"""Expressions for validating, blending and thresholding model probabilities."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, ln, when, zeroifnull

from foldsafe.functions.numbers import all_of, total

# Round means and blends before thresholding so that Spark's nondeterministic floating-point
# summation order cannot flip a label.
DECIMALS = 9

# Lower bound on probabilities in the log loss, to avoid log(0).
PROBABILITY_FLOOR = 1e-15


def is_probability(score: Column) -> Column:
    """Return whether a score is in [0, 1], which excludes NaN and infinite values."""
    return score.between(0.0, 1.0)


def all_probabilities(columns: Iterable[str]) -> Column:
    """Return whether all the given columns contain valid probabilities."""
    return all_of(is_probability(col(column)) for column in columns)


def probability_or_null(score: Column) -> Column:
    """Return the score if it is a valid probability, else null."""
    return when(is_probability(score), score)


def round_score(score: Column) -> Column:
    """Round a computed score for comparison with thresholds and with other scores."""
    return F.round(score, DECIMALS)


def apply_threshold(score: Column, threshold: float | Column = 0.5) -> Column:
    """Return 1 if the score is at or above the threshold, else 0, preserving nulls."""
    return (score >= threshold).cast("int")


def blend_scores(weights: Mapping[str, float]) -> Column:
    """Return the rounded weighted sum of the named score columns, treating nulls as zero."""
    return round_score(
        total(weight * zeroifnull(name) for name, weight in weights.items())
    )


def log_loss(score: Column, label: Column) -> Column:
    """Return the per-row log loss, clipped to stay finite for scores of exactly 0 or 1."""
    likelihood = when(label == 1, score).otherwise(1 - score)
    return -ln(greatest(likelihood, lit(PROBABILITY_FLOOR)))
