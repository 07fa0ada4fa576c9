"""Summary statistics for numeric distributions. Inputs are in long format, with a `value` column."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regr_count,
    sequence,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from foldsafe.functions.literals import typed_literal
from foldsafe.functions.numbers import correlation
from foldsafe.functions.reshape import explode_records
from foldsafe.operators.joins import lookup_join
from foldsafe.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from foldsafe.sources.scratch import materialize

FIVE_NUMBER_LEVELS = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Values are binned into cells of 1/256 bandwidth, and the kernel is truncated at 9 bandwidths.
# Binning changes a value's contribution to the density by at most 0.02%, and truncation only
# drops contributions below 3e-18 of their peak.
_CELLS_PER_BANDWIDTH = 256
_KERNEL_CUTOFF = 9


def outlier_bounds() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds, computed from `q25` and `q75`."""
    margin = IQR_MULTIPLIER * (col("q75") - col("q25"))
    return col("q25") - margin, col("q75") + margin


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null and null counts, mean, sample stddev and five-number summary per group."""
    moments = df.groupBy(*keys).agg(
        count("value").alias("n_known"),
        count_if(isnull("value")).alias("n_null"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    quantiles = exact_quantiles(df, keys, "value", FIVE_NUMBER_LEVELS).drop("n_known")
    return moments.join(quantiles, list(keys), "left")


def compute_box_plots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the quartiles, whiskers and outlier count per group, using Tukey's fences."""
    counts = materialize(value_counts(df, keys, "value"))
    quartiles = materialize(quantiles_from_counts(counts, keys, "value", QUARTILES))
    is_inlier = col("value").between(*outlier_bounds())
    return (
        lookup_join(counts, quartiles, keys, "n_known", spread_by="value")
        .groupBy(*keys, col("n_known").alias("n_rows"), *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def compute_histograms(df: DataFrame, measure_col: str, series_col: str) -> DataFrame:
    """Compute a unit-area histogram per measure and series, sharing bin edges within a measure.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates. `measure_col` and
    `series_col` must be low-cardinality columns, such as column and table names.
    """
    counts = materialize(value_counts(df, [measure_col, series_col], "value"))
    n, minimum = col("n_known"), col("minimum")
    span = col("maximum") - minimum
    iqr = col("q75") - col("q25")
    # The bit length of n - 1 is log2(n) rounded up, without floating-point error.
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(try_divide(span * F.pow(n, 1 / 3), 2 * iqr))
    bin_specs = quantiles_from_counts(
        counts, [measure_col], "value", FIVE_NUMBER_LEVELS
    ).select(
        measure_col,
        when(span > 0, minimum).otherwise(minimum - 0.5).alias("start"),
        when(span > 0, span).otherwise(1.0).alias("span"),
        when(span > 0, greatest(sturges, freedman_diaconis))
        .otherwise(1)
        .alias("n_bins"),
    )
    totals = counts.groupBy(measure_col, series_col).agg(F.sum("n").alias("n_values"))

    start = col("start")
    span = col("span")
    n_bins = col("n_bins")
    bin_index = least(floor((col("value") - start) * n_bins / span), n_bins - 1)
    width = span / n_bins
    return (
        counts.join(
            broadcast(totals.join(bin_specs, measure_col)), [measure_col, series_col]
        )
        .groupBy(
            series_col,
            measure_col,
            bin_index.alias("bin_no"),
            (start + bin_index * width).alias("bin_start"),
            width.alias("bin_width"),
            "n_values",
        )
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("density", col("n_rows") / (col("n_values") * col("bin_width")))
        .drop("n_values")
    )


def estimate_kernel_densities(
    df: DataFrame, measure_col: str, n_points: int = 200
) -> DataFrame:
    """Evaluate each measure's Gaussian KDE on an evenly spaced grid, using Scott's bandwidth.

    `measure_col` must be a low-cardinality column. Constant measures are omitted.
    """
    non_null_df = df.dropna(subset="value")
    value = col("value")
    grids = materialize(
        non_null_df.groupBy(measure_col)
        .agg(
            count("*").alias("n_values"),
            F.min(value).alias("start"),
            ((F.max(value) - F.min(value)) / (n_points - 1)).alias("step"),
            (stddev_samp(value) * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(col("step") > 0)
    )
    start = col("start")
    step = col("step")
    bandwidth = col("bandwidth")
    cells = (
        non_null_df.join(broadcast(grids), measure_col)
        .groupBy(measure_col, floor((value - start) / bandwidth * _CELLS_PER_BANDWIDTH))
        .agg(count("*").alias("n"), avg(value).alias("value"))
        .join(broadcast(grids), measure_col)
    )
    radius = _KERNEL_CUTOFF * bandwidth
    first_point = greatest(floor((value - radius - start) / step), lit(0)).cast("int")
    last_point = least(ceil((value + radius - start) / step), lit(n_points - 1)).cast(
        "int"
    )
    x = start + col("point_no") * step
    distance = (x - value) / bandwidth
    kernel_sums = (
        cells.withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy(measure_col, "point_no")
        .agg(F.sum(col("n") * exp(-distance * distance / 2)).alias("mass"))
    )
    points = grids.withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
    density = zeroifnull("mass") / (
        col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    return points.join(kernel_sums, [measure_col, "point_no"], "left").select(
        measure_col, "point_no", x.alias("x"), density.alias("density")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each column pair (`left`, `right`) over the `n_rows` where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    # An all-null row affects no statistic, but ensures a result per pair even for empty input.
    padded = numeric_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), True
    )
    pair_values = explode_records(
        {"pair": i, "x": col(a), "y": col(b)} for i, (a, b) in enumerate(pairs)
    )
    pair_stats = (
        padded.select(pair_values)
        .groupBy("pair")
        .agg(
            regr_count("x", "y").alias("n_rows"),
            correlation(col("x"), col("y")).alias("correlation"),
        )
    )
    cells = [
        [{"left": a, "right": b} for a, b in sorted({pair, pair[::-1]})]
        for pair in pairs
    ]
    symmetric_cells = typed_literal(
        cells, "array<array<struct<left: string, right: string>>>"
    )
    return pair_stats.select(
        inline(symmetric_cells[col("pair")]), "n_rows", "correlation"
    )
