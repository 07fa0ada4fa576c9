"""Dropping features from a matrix runs through Spark codegen. All data is synthetic."""

from foldsafe.models.layout import Layout
from foldsafe.models.matrix import Matrix


def test_drops_feature_indices_per_split_without_interpreted_functions(spark, capsys):
    rows = [("train", 1, True, 1, [1.0, 2.0, 3.0], split) for split in range(3)]
    columns = ["dataset", "passenger_id", "is_fit", "survived", "features", "split"]
    layouts = dict(enumerate(map(Layout, ["abc", "bac", "abc"])))

    result = (
        Matrix.store(spark.createDataFrame(rows, columns), layouts).without(["b"]).rows
    )

    assert dict(result.select("split", "features").collect()) == {
        0: [1, 3],
        1: [2, 3],
        2: [1, 3],
    }
    result.explain()
    assert "lambdafunction" not in capsys.readouterr().out
