"""Approximate profiles based on fixed-size sketches, cheap enough to run on every load.

A single task merges the partial sketches, so the input is coalesced to a bounded number of
partitions regardless of its file count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from foldsafe.functions import passengers as P
from foldsafe.functions.reshape import melt, explode_records, explode_with_total
from foldsafe.operators.group_features import with_unit_fare
from foldsafe.session import get_parallelism
from foldsafe.sources.schemas import DATASETS
from foldsafe.sources.tables import read_pooled, read_train

PERCENTILES = [20, 25, 40, 50, 60, 75, 80]

# An approximate quantile has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# HyperLogLog with 2**15 registers estimates distinct counts with a standard error of 0.6%.
HLL_REGISTER_BITS = 15
# Tracking this many values bounds the count error at 0.05% of the rows. A 0.15% reporting threshold
# therefore includes every value with a frequency of at least 0.2% and none below 0.1%.
MAX_TRACKED_VALUES = 10_000
MIN_REPORTED_FREQUENCY = 0.0015


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and quintile edges of age, fare and unit fare, by class and overall."""
    train_df = read_train(spark, data_dir)
    melted_df = with_unit_fare(train_df, train_df).select(
        explode_with_total(F.col("pclass"), "all").alias("class_group"),
        melt(["age", "fare", "unit_fare"], "column_name", "value"),
    )
    quantile_levels = [percent / 100 for percent in PERCENTILES]
    quantiles_df = (
        melted_df.dropna()
        .coalesce(get_parallelism(spark))
        .groupBy("class_group", "column_name")
        .agg(
            count("*").alias("n_known"),
            percentile_approx("value", quantile_levels, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent_level", lit(PERCENTILES))
    )
    return quantiles_df.select(
        "class_group",
        "column_name",
        "n_known",
        inline(arrays_zip("percent_level", "estimate")),
    ).select("class_group", "column_name", "percent_level", "n_known", "estimate")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket, cabin and surname counts for each manifest and both combined."""
    subjects = ("ticket", "cabin", "surname")
    pooled_df = read_pooled(spark, data_dir).withColumn(
        "surname", P.extract_surname(F.col("full_name"))
    )
    agg_exprs, results = [], []
    for subject in subjects:
        for dataset in DATASETS:
            # Hash first so that empty strings, which the HLL sketch ignores, are counted.
            condition = (F.col("dataset") == dataset) & isnotnull(subject)
            sketch = hll_sketch_agg(
                when(condition, xxhash64(subject)), HLL_REGISTER_BITS
            )
            summary = struct(count_if(condition).alias("n"), sketch.alias("sketch"))
            agg_exprs.append(summary.alias(f"{dataset}_{subject}"))
        train = F.col(f"train_{subject}")
        test = F.col(f"test_{subject}")
        results += [
            ("train", subject, train["n"], train["sketch"]),
            ("test", subject, test["n"], test["sketch"]),
            (
                "both",
                subject,
                train["n"] + test["n"],
                hll_union(train["sketch"], test["sketch"]),
            ),
        ]
    sketches_df = pooled_df.coalesce(get_parallelism(spark)).agg(*agg_exprs)
    return sketches_df.select(
        explode_records(
            {
                "dataset": d,
                "subject": s,
                "n_known": n,
                "estimate": hll_sketch_estimate(sketch),
            }
            for d, s, n, sketch in results
        )
    )


def approx_frequent_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickets and surnames that are frequent enough to skew cohort statistics."""
    subjects = {
        "ticket": F.col("ticket"),
        "surname": P.extract_surname(F.col("full_name")),
    }
    top_k_args = (lit(int(2 / MIN_REPORTED_FREQUENCY)), lit(MAX_TRACKED_VALUES))
    pooled_df = read_pooled(spark, data_dir).coalesce(get_parallelism(spark))
    top_k_df = pooled_df.agg(
        count("*").alias("n_total"),
        *[
            call_function("approx_top_k", col, *top_k_args).alias(name)
            for name, col in subjects.items()
        ],
    )
    return (
        top_k_df.select("n_total", melt(list(subjects), "subject", "top"))
        .select("subject", "n_total", inline("top").alias("category", "estimate"))
        .filter(F.col("estimate") >= MIN_REPORTED_FREQUENCY * F.col("n_total"))
        .select("subject", "category", "n_total", "estimate")
    )
