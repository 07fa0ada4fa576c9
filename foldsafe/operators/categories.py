"""Aggregations for category rates, top-N rows per group and duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, zeroifnull

from foldsafe.functions.reshape import melt
from foldsafe.functions.text import to_category
from foldsafe.sources.small import create_local_df


def rates_by_segment(
    df: DataFrame, segments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Return `n_rows`, `n_hits` and the hit `rate` per `segment` and `category`, in one pass.

    A hit is a row that satisfies `condition`.
    """
    categories = {name: to_category(value) for name, value in segments.items()}
    return (
        df.select(condition.alias("hit"), melt(categories, "segment", "category"))
        .groupBy("segment", "category")
        .agg(count("*").alias("n_rows"), count_if("hit").alias("n_hits"))
        .withColumn("rate", col("n_hits") / col("n_rows"))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first `n` rows of each group and number them in `rank_no`.

    Spark also applies the limit before the shuffle, so each task sends at most `n` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate rows and duplicate keys; nulls compare as equal.

    Duplicate rows imply duplicate keys, so when the keys are unique no other column is read or
    shuffled.
    """
    key_counts_df = df.groupBy(*keys).agg(
        count("*").alias("_rows"), lit(1).alias("_variants")
    )
    summary_df = _summarise_duplicates(key_counts_df)
    if (summary_rows := summary_df.collect())[0].keys_unique:
        return create_local_df(df.sparkSession, summary_rows, summary_df.schema.toDDL())
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return _summarise_duplicates(
        row_counts_df.groupBy(*keys).agg(
            F.sum("_copies").alias("_rows"), count("*").alias("_variants")
        )
    )


def _summarise_duplicates(key_counts_df: DataFrame) -> DataFrame:
    n_rows = col("_rows")
    n_distinct = col("_variants")
    return key_counts_df.agg(
        zeroifnull(F.sum(n_rows)).alias("n_rows"),
        zeroifnull(F.sum(n_rows - n_distinct)).alias("duplicate_rows"),
        count_if(n_rows > 1).alias("repeated_keys"),
        count_if(n_distinct > 1).alias("conflicting_keys"),
        zeroifnull(F.max(n_rows)).alias("max_rows_per_key"),
        (count_if(n_rows > 1) == 0).alias("keys_unique"),
    )
