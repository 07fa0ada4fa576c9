"""Tests for cross-validation split assignment and feature vector layout."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from foldsafe.errors import InputError
from foldsafe.models import training
from foldsafe.models.layout import Layout
from foldsafe.models.matrix import Matrix
from foldsafe.models.recipes import BoostingConfig
from foldsafe.operators import splits
from foldsafe.operators.encoding import encode_categories, fit_categories
from foldsafe.operators.engineering import engineer
from foldsafe.operators.group_features import GroupFeatures
from foldsafe.operators.splits import Packed, SplitPlan, replicate_to_splits
from foldsafe.sources.tables import read_test, read_train
from tests.comparison import assert_same_rows

LAYOUT = Layout(["age"], {"port": ["S", "C", "Q"], "surname": [], "sex": ["male"]})


def make_matrix(spark, labelled_features):
    rows = [("train", i, True, *row, 0) for i, row in enumerate(labelled_features)]
    columns = ["dataset", "passenger_id", "is_fit", "survived", "features", "split"]
    return Matrix.store(spark.createDataFrame(rows, columns), LAYOUT)


def test_each_cv_repeat_holds_out_every_train_row_once_and_excludes_test_rows(spark):
    train_df = spark.createDataFrame(
        [(n, n % 2) for n in range(10)], ["passenger_id", "survived"]
    )
    test_df = spark.createDataFrame([(0,), (10,)], ["passenger_id"])

    rows = SplitPlan([42, 42], [42]).pack(train_df, test_df).unpack().collect()

    sizes = Counter((row.split, row.dataset, row.is_fit) for row in rows)
    cv_sizes = {
        (s, "train", is_fit): n
        for s in range(10)
        for is_fit, n in [(True, 8), (False, 2)]
    }
    assert sizes == cv_sizes | {(10, "train", True): 10, (10, "test", False): 2}
    held_out = {(row.split // 5, row.passenger_id) for row in rows if not row.is_fit}
    assert held_out >= {
        (repeat, passenger_id) for repeat in (0, 1) for passenger_id in range(10)
    }


def test_group_features_match_for_packed_and_replicated_rows(spark, odd_dir):
    plan = SplitPlan([42, 101], [42], n_folds=3)
    packed = plan.pack(
        engineer(read_train(spark, odd_dir)), engineer(read_test(spark, odd_dir))
    )

    transformer, actual_df = GroupFeatures.fit_transform(packed)
    _, expected_df = GroupFeatures.fit_transform(
        Packed.singly(packed.unpack(), plan.seeds)
    )

    expected = expected_df.toArrow()
    assert_same_rows(actual_df.toArrow(), expected)
    assert_same_rows(
        transformer.transform(packed.unpack()).select(*expected_df.columns).toArrow(),
        expected,
    )


def test_by_fold_rejects_too_many_folds(spark):
    df = spark.range(splits.MAX_FOLDS + 1).toDF("fold")

    with pytest.raises(InputError, match="more than"):
        Packed.by_fold(df)


def test_fitted_categories_get_unique_codes_and_unseen_categories_map_to_zero(spark):
    values = (
        ["b"] * 9 + [None] * 4 + ["a"] * 4 + ["rare"] * 2 + ["once"] + ["held out"] * 9
    )
    df = spark.createDataFrame([(value,) for value in values], "name string")
    split_df = replicate_to_splits(df, [0], ~col("name").eqNullSafe("held out"))

    categories = fit_categories(split_df, ["name"])

    codes = dict(
        split_df.select("name", encode_categories(categories, ["name"])[0]).collect()
    )
    assert codes == {"b": 1, None: 2, "a": 3, "rare": 4, "once": 5, "held out": 0}


def test_known_codes_are_one_hot_encoded_and_unknown_codes_are_all_zeros(spark):
    matrix = make_matrix(spark, [(0, [0.5, 2.0, 0.0, 1.0]), (1, [-1.0, 0.0, 0.0, 0.0])])

    encoded = dict(matrix.rows.select("passenger_id", LAYOUT.indicators()).collect())

    assert LAYOUT.indicator_names == ["age", "port=S", "port=C", "port=Q", "sex=male"]
    assert encoded == {0: [0.5, 0, 1, 0, 1], 1: [-1, 0, 0, 0, 0]}


def test_dropping_features_keeps_names_and_values_aligned(spark):
    reduced = make_matrix(spark, [(0, [0.5, 2.0, 0.0, 1.0])]).without(
        ["age", "surname"]
    )

    assert reduced.layouts[0].names == ["port", "sex"]
    assert reduced.rows.first().features == [2.0, 1.0]


def test_trees_treat_category_codes_as_unordered(spark):
    matrix = make_matrix(
        spark, [(n % 2, [0.0, float(n % 4), 0.0, 0.0]) for n in range(40)]
    )
    stump = BoostingConfig(n_trees=1, max_depth=1, row_share=1.0, min_leaf_rows=1)

    model = training.train_models(matrix, {"stump": stump}, {0: 1}, keep=[0]).models[0][
        "stump"
    ]

    scored_rows = training.score_rows(matrix.rows, model).collect()
    assert all(round(row.score) == row.survived for row in scored_rows)
