"""Indicators, binning and other numeric column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    get,
    greatest,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from foldsafe.functions.text import first_match


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return null_to_false(condition).cast("int")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Sum expressions from left to right."""
    return reduce(operator.add, terms)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high], preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def bin_by_bounds(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first bin whose upper bound is at least the value."""
    return first_match(
        [(value <= bound, label) for label, bound in upper_bounds.items()]
    )


def bin_by_edges(value: Column, edges: Column, labels: Sequence[str]) -> Column:
    """Return a value's bin label given an array of ascending edges; null if out of range.

    Bins are closed on the right, and the first also includes the lowest edge.
    """
    cases = [
        (value <= get(edges, index), label) for index, label in enumerate(labels, 1)
    ]
    return when(value >= get(edges, 0), first_match(cases))


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    denominator = sqrt(regr_sxx(left, right)) * sqrt(regr_syy(left, right))
    return try_divide(regr_sxy(left, right), denominator)
