"""Tests for sparse indices, assigned for all splits in one sort without shuffling dense features."""

from pyspark.sql.functions import col

from foldsafe.operators.encoding import fit_vocabulary


def test_fit_vocabulary_indexes_each_subset_independently(spark):
    df = spark.createDataFrame(
        [(0, "a"), (0, "c"), (1, "b"), (1, "c"), (1, "c")], ["fold", "x"]
    )

    vocabulary_df = fit_vocabulary(
        df, ["x"], subsets=[col("fold") != fold for fold in (0, 1)]
    )

    assert sorted(vocabulary_df.collect()) == [
        ("x", "a", [None, 0], [0, 1]),
        ("x", "b", [0, None], [1, 0]),
        ("x", "c", [1, 1], [2, 1]),
    ]
