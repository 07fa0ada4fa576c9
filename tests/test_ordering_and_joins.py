"""Tests for join and ordering operators that distribute skewed groups across tasks."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    transform,
    when,
)

from foldsafe.operators import joins, ordering
from foldsafe.operators.metrics import classification_metrics
from foldsafe.operators.quantiles import exact_quantiles
from foldsafe.operators.sampling import with_permuted_column
from foldsafe.sources.batches import Batch

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_lookup_join_matches_left_join_for_hot_cold_null_and_unmatched_keys(spark):
    keys = ["a", "b", "c", None, "unknown"] * 20
    df = spark.createDataFrame(list(enumerate(keys)), "passenger_id long, key string")
    lookup_rows = [("a", 5000, None), ("b", 4000, 2.0), ("c", 3000, 3.0)]
    lookup_rows += [(None, 1, 4.0), ("unused", 1, 5.0)]
    lookup_df = spark.createDataFrame(
        lookup_rows, "key string, size long, value double"
    )
    values_by_key = {key: value for key, _, value in lookup_rows}

    joined_rows = joins.lookup_join(df, lookup_df, ["key"], "size").collect()

    assert sorted((row.passenger_id, row.value) for row in joined_rows) == [
        (passenger_id, values_by_key.get(key)) for passenger_id, key in enumerate(keys)
    ]


def test_lookup_join_balances_skewed_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(60_000).select(col("id").alias("passenger_id"), key.alias("key"))
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"], "count")

    partitions = (
        joined_df.groupBy(spark_partition_id()).agg(count("count").alias("n")).collect()
    )

    assert sum(partition.n for partition in partitions) == 60_000
    assert max(partition.n for partition in partitions) < 1.1 * 60_000 / 8


def test_batch_lookup_balances_skewed_key_missing_from_lookup_table(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    batch = Batch.of(spark.range(60_000).withColumn("key", key))
    lookup_df = spark.range(90_000).select(
        col("id").alias("key"), lit(1).alias("value")
    )
    joined_df = joins.make_batch_lookup(batch, spread_by="id")(
        batch.rows, lookup_df, ["key"]
    )

    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("value"))
        .collect()
    )

    assert sum(n_matched for _, _, n_matched in partitions) == 40_000
    assert max(n_rows for _, n_rows, _ in partitions) < 1.1 * 60_000 / 8


def test_tightly_clustered_scores_give_balanced_buckets_and_exact_metrics(spark):
    id_col = col("id")
    scores_df = spark.range(40_000).select(lit("m"), 0.5 + id_col * 1e-12, id_col % 2)
    scores_df = scores_df.toDF("model", "score", "survived")

    bucketed_df = ordering.with_buckets(
        scores_df, ["model"], ["score"], ordering.score_band(col("score"))
    )

    assert (
        max(n for _, n in bucketed_df.groupBy(ordering.BUCKET).count().collect())
        < 2 * 40_000 / 8
    )
    assert (
        classification_metrics(scores_df, ["model"]).first().roc_auc == 20_001 / 40_000
    )
    median = exact_quantiles(scores_df, ["model"], "score", {"half": 0.5}).first().half
    assert median == pytest.approx(0.5 + 19_999.5e-12, abs=1e-15)


def test_band_functions_are_non_decreasing(spark):
    tiny, huge = 5e-324, 1.7e308
    cases = {
        ordering.value_band: [
            -huge,
            -2.0,
            -1.0,
            -tiny,
            -0.0,
            0.0,
            tiny,
            1.0,
            1 + 1e-15,
            3.0,
            huge,
        ],
        ordering.score_band: [
            0.0,
            tiny,
            1e-9,
            0.5,
            0.5 + 1e-15,
            1 - 1e-9,
            1 - 1e-16,
            1.0,
        ],
    }
    for band_fn, values in cases.items():
        bands = spark.range(1).select(transform(lit(values), band_fn)).first()[0]
        assert bands == sorted(bands)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [4.0],
        "tied": [0.1] * 500 + [-3.0, 9.0],
        "narrow": 1e9 + rng.random(300),
        "wide": rng.standard_cauchy(2001) ** 3,
        "zeros": [-0.0, 0.0, -1.0, 1.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("wide", None), ("none", None)], "name string, x double"
    )
    levels = {"low": 0.0, "fifth": 0.2, "half": 0.5, "odd": 0.777, "high": 1.0}

    actual = {
        row.name: row for row in exact_quantiles(df, ["name"], "x", levels).collect()
    }

    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n_known == len(values)
        expected = np.quantile(values, list(levels.values()))
        assert actual[name][2:] == pytest.approx(expected, rel=1e-12)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(0)
    rows = [
        (rng.choice("aaabc"), n, rng.choice([None, rng.random()])) for n in range(900)
    ]
    return pd.DataFrame(rows, columns=["group", "turn", "value"])


def test_with_row_number_is_sequential_within_each_group(spark, events):
    numbered_df = ordering.with_row_number(
        spark.createDataFrame(events), ["group"], [desc("turn")], "n"
    )

    actual = numbered_df.toPandas().sort_values("turn")

    assert list(actual.n) == list(events.groupby("group").turn.rank(ascending=False))


def test_with_preceding_max_propagates_across_buckets(spark, events):
    df = spark.createDataFrame(events).replace(float("nan"), None)

    actual = ordering.with_preceding_max(
        df, ["group"], ["turn"], "value", "best"
    ).toPandas()

    expected = events.groupby("group").value.transform(
        lambda s: s.cummax().ffill().shift()
    )
    np.testing.assert_array_equal(actual.sort_values("turn").best, expected)


def test_with_permuted_column_reorders_values_within_each_group(spark):
    df = spark.range(600).select(
        col("id").alias("passenger_id"), (col("id") % 2).alias("g")
    )

    permuted = with_permuted_column(
        df, ["g"], "passenger_id", "other", seed=1
    ).toPandas()

    for _, group in permuted.groupby("g"):
        assert sorted(group.other) == sorted(group.passenger_id)
    assert len(permuted) == 600
    assert (permuted.other == permuted.passenger_id).sum() < 10
