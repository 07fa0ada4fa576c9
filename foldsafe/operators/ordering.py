"""Running totals and ranks over groups that are too large for one task.

A window partitioned by group shuffles each group to a single task. This module splits the sort
order into contiguous buckets instead. Windows run within each bucket, and a second window over one
row per bucket computes the offsets between buckets. Any bucket expression that is non-decreasing
in the sort order gives the same exact result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    ln,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from foldsafe.session import get_parallelism
from foldsafe.sources.scratch import materialize

BUCKET = "_band"

# Buckets per factor of e, so a bucket spans about 0.1% of its values' magnitude.
BUCKETS_PER_LOG_UNIT = 1024

# Buckets with up to this many rows are never treated as skewed.
MAX_BUCKET_ROWS = 20_000

# Exceeds the absolute natural logarithm of any finite positive double.
_LOG_LIMIT = 750.0


def _log_bucket(magnitude: Column) -> Column:
    logarithm = least(coalesce(ln(magnitude), lit(-_LOG_LIMIT)), lit(_LOG_LIMIT))
    return floor((logarithm + _LOG_LIMIT) * BUCKETS_PER_LOG_UNIT)


def value_band(value: Column) -> Column:
    """Bucket values by sign and magnitude. Aggregate duplicates first, as they share a bucket."""
    return coalesce(signum(value).cast("long") * _log_bucket(F.abs(value)), lit(0))


def score_band(score: Column) -> Column:
    """Bucket probabilities by log-odds, which spreads out scores clustered near 0 and 1."""
    odds = coalesce(try_divide(score, 1 - score), lit(float("inf")))
    return coalesce(_log_bucket(odds), lit(0))


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign evenly sized buckets by range-partitioning on `order_by`.

    The sampled range boundaries are non-deterministic, so the result is checkpointed.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BUCKET, spark_partition_id())
    )


def with_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_expr: Column,
) -> DataFrame:
    """Bucket rows by `bucket_expr`, falling back to range partitioning if any bucket is skewed.

    A bucket is skewed if it exceeds both `MAX_BUCKET_ROWS` and the average row count per task.
    """
    bucketed_df = df.withColumn(BUCKET, bucket_expr)
    bucket_sizes = bucketed_df.groupBy(*keys, BUCKET).count()
    max_size, n_rows = bucket_sizes.agg(F.max("count"), F.sum("count")).collect()[0]
    if not n_rows or max_size <= max(
        MAX_BUCKET_ROWS, n_rows / get_parallelism(df.sparkSession)
    ):
        return bucketed_df
    return with_range_buckets(df, [*keys, *order_by])


def compute_bucket_offsets(
    bucketed_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure m over the bucket (`m_band`), prior buckets (`m_before`) and group (`m_total`)."""
    bucket_sums = bucketed_df.groupBy(*keys, BUCKET).agg(
        *[F.sum(m).alias(f"{m}_band") for m in measures]
    )
    window = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding_buckets = window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_sums.select(
        "*",
        *[
            zeroifnull(F.sum(f"{m}_band").over(preceding_buckets)).alias(f"{m}_before")
            for m in measures
        ],
        *[F.sum(f"{m}_band").over(all_buckets).alias(f"{m}_total") for m in measures],
    )


def with_running_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    only_bands: Column | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total (`m_through`) and group total (`m_total`).

    Groups are defined by `keys`, which must not be null. `only_bands` is a predicate on the output
    of `compute_bucket_offsets`; rows in other buckets still contribute to the totals, but are
    neither sorted nor returned.
    """
    offsets = compute_bucket_offsets(bucketed_df, keys, measures)
    if only_bands is not None:
        offsets = offsets.filter(only_bands)
    window = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.join(offsets, [*keys, BUCKET]).select(
        *[column for column in bucketed_df.columns if column != BUCKET],
        *[
            (col(f"{m}_before") + F.sum(m).over(window)).alias(f"{m}_through")
            for m in measures
        ],
        *[f"{m}_total" for m in measures],
    )


def _number_bucketed_rows(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    numbered_df = with_running_totals(
        bucketed_df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_through", output_col).drop(
        "_row", "_row_total"
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 in the given order, like `row_number`."""
    return _number_bucketed_rows(
        with_range_buckets(df, [*keys, *order_by]), keys, order_by, output_col
    )


def with_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: Column,
    output_col: str,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, ordered by stratum and then by a seeded hash of their IDs.

    The result depends only on the data and the seed, not on partitioning or input order.
    """
    bucket_bits = (8 * get_parallelism(df.sparkSession)).bit_length()
    row_hash = xxhash64(seed, *keys, *id_cols)
    bucketed_df = df.withColumn(
        BUCKET, struct(*strata, shiftright(row_hash, 64 - bucket_bits))
    )
    return _number_bucketed_rows(bucketed_df, keys, [row_hash, *id_cols], output_col)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum non-null `value` over the group's preceding rows, or null if there is none."""
    bucketed_df = with_range_buckets(df, [*keys, *order_by])
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*keys, BUCKET).orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    prefix_max_df = (
        bucketed_df.groupBy(*keys, BUCKET)
        .agg(F.max(value).alias("_greatest"))
        .select(
            *keys, BUCKET, F.max("_greatest").over(preceding_buckets).alias("_carried")
        )
    )
    preceding_max = greatest("_carried", F.max(value).over(preceding_rows))
    return bucketed_df.join(prefix_max_df, [*keys, BUCKET]).select(
        *df.columns, preceding_max.alias(output_col)
    )
