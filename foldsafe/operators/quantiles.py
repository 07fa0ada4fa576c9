"""Exact quantiles that, unlike Spark's `percentile`, never load a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from foldsafe.functions.numbers import any_of
from foldsafe.operators.ordering import with_running_totals, value_band, with_buckets

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (`n`) of each non-null value per group."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, value_col).agg(count("*").alias("n"))


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return `n_known` and the named quantiles per group, from values and their counts `n`.

    Quantile q is interpolated linearly at position q * (n_known - 1) of the sorted values. Bucket
    offsets identify the few buckets that contain those positions, and only those are sorted.
    """
    positions = {name: q * (col("n_total") - 1) for name, q in quantiles.items()}
    start = col("n_before")
    end = col("n_before") + col("n_band")
    has_quantile = any_of(
        (ceil(pos) >= start) & (floor(pos) < end) for pos in positions.values()
    )
    bucketed_df = with_buckets(counts, keys, [value_col], value_band(col(value_col)))
    ranked_df = with_running_totals(
        bucketed_df, keys, [value_col], ["n"], only_bands=has_quantile
    )

    def value_at(pos: Column) -> Column:
        return F.min(when(col("n_through") > pos, col(value_col).cast("double")))

    def interpolate(pos: Column) -> Column:
        lower = value_at(floor(pos))
        upper = value_at(ceil(pos))
        return lower + (upper - lower) * F.max(pos - floor(pos))

    return ranked_df.groupBy(*keys).agg(
        F.max("n_total").alias("n_known"),
        *[interpolate(pos).alias(name) for name, pos in positions.items()],
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `n_known` and the named quantiles for each group with non-null keys and values."""
    return quantiles_from_counts(
        value_counts(df, keys, value_col), keys, value_col, quantiles
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_known` and `median` for each group with non-null keys and values."""
    return exact_quantiles(df, keys, value_col, MEDIAN)
