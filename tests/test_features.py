"""Test features, folds and weights for correctness and for leakage from held-out rows."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldsafe.errors import InputError
from foldsafe.functions.formulas import as_column, as_text, count_nodes, evaluate
from foldsafe.operators.group_features import GroupFeatures
from foldsafe.operators.splits import make_train_test_split
from foldsafe.plans import features
from foldsafe.plans.features.groups import GROUP_STATE_PATH
from foldsafe.sources.tables import read_pooled
from tests import brute_force
from tests.brute_force import table
from tests.comparison import assert_same_rows
from tests.made_up import (
    make_edge_case_tables,
    make_passenger,
    read_rows,
    write_table,
    write_tables,
)


def test_group_features_are_fitted_on_train_rows_only(spark, tmp_path):
    train = [
        make_passenger(1, ticket="pair", fare=10.0, cabin="C85"),
        make_passenger(2, ticket="pair", fare=10.0),
        make_passenger(3, ticket="single", fare=20.0),
        make_passenger(4, fare=40.0),
    ]
    test = [
        make_passenger(10, ticket="pair", fare=10.0),
        make_passenger(11, ticket="unseen", fare=9999.0),
        make_passenger(12, ticket="unseen", fare=20.0, cabin="E1"),
    ]
    data_dir = write_tables(tmp_path, train_passengers=train, test_passengers=test)

    result = features.frozen_group_features(spark, data_dir).where("dataset = 'test'")

    columns = [
        "passenger_id",
        "ticket_frequency",
        "is_group",
        "unit_fare",
        "fare_bin",
        "deck",
    ]
    assert sorted(result.select(*columns).collect()) == [
        (10, 2, 1, 5.0, "Very Low", "C"),
        (11, 1, 0, 9999.0, None, "U"),
        (12, 1, 0, 20.0, "Medium", "E"),
    ]


def test_group_features_save_load_round_trip(spark, odd_dir, workspace):
    fitted = features.frozen_group_features(spark, odd_dir, workspace.root)

    loaded = GroupFeatures.load(workspace, GROUP_STATE_PATH)

    transformed = loaded.transform(make_train_test_split(read_pooled(spark, odd_dir)))
    assert_same_rows(transformed.select(*fitted.columns).toArrow(), fitted.toArrow())


def test_cohort_encoding_rejects_duplicate_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_passengers=[make_passenger(0), make_passenger(0), make_passenger(1)],
    )

    with pytest.raises(InputError, match="must be unique"):
        features.cohort_outcome_encoding(spark, data_dir)


def test_folds_are_balanced_and_independent_between_repeats(spark, medium_dir):
    folds = features.stratified_folds(spark, medium_dir).toPandas()

    for _, repeat in folds.groupby("repeat_no"):
        counts = pd.crosstab(repeat.fold, repeat.survived, margins=True).drop("All")
        assert (
            list(counts.index) == [0, 1, 2, 3, 4]
            and (counts.max() - counts.min() <= 1).all()
        )
    by_id = folds.pivot(index="passenger_id", columns="repeat_no", values="fold")
    assert len(by_id.dropna()) == len(table(medium_dir, "train_passengers"))
    assert (by_id[0] == by_id[1]).mean() == pytest.approx(0.2, abs=0.02)
    assert (by_id[0] == by_id[0].shift()).mean() == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize("job", [features.stratified_folds, features.seeded_sample])
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, small_dir, tmp_path, job
):
    rows = read_rows(small_dir, "train_passengers")[::-1]
    for part in range(3):
        path = Path(tmp_path, "train_passengers.parquet", f"{part}.parquet")
        write_table(path, "train_passengers", rows[part::3])

    assert_same_rows(
        job(spark, str(tmp_path)).toArrow(), job(spark, small_dir).toArrow()
    )


def test_sample_has_exact_size_and_spans_whole_table(spark, medium_dir, bare_dir):
    sample = features.seeded_sample(spark, medium_dir).toPandas()

    train = table(medium_dir, "train_passengers")
    assert (
        sorted(sample.draw_no) == list(range(1, 501)) and sample.passenger_id.is_unique
    )
    assert len(sample.merge(train)) == 500
    in_upper_half = sample.passenger_id > train.passenger_id.median()
    assert in_upper_half.mean() == pytest.approx(0.5, abs=0.08)
    assert features.seeded_sample(spark, bare_dir).count() == 2


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_propensities_match_regularised_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights = features.propensity_weights(spark, data_dir).toPandas()
    rows = weights.merge(table(data_dir, "train_passengers"))

    port = rows.embarked.map({"C": 1, "Q": 2}).fillna(0)
    age = rows.age.fillna(rows.age.median())
    x = np.column_stack([rows.sex == "female", age, port, rows.sibsp + rows.parch + 1])
    propensity = brute_force.fit_logistic(x, rows.pclass < 3, 1.0)(x).clip(0.05, 0.95)
    np.testing.assert_allclose(rows.propensity, propensity, atol=1e-9)
    np.testing.assert_allclose(
        rows.weight, 1 / np.where(rows.pclass < 3, propensity, 1 - propensity)
    )


def test_weights_are_one_for_single_class_group(spark, bare_dir):
    weights = features.propensity_weights(spark, bare_dir).drop("passenger_id")

    assert weights.collect() == [(0, None, 1.0)] * 2


def test_formula_evaluates_identically_in_spark_and_python(spark):
    formula = (
        "sub",
        ("div", ("tanh", "a"), ("sqrt", "b")),
        ("mul", -0.5, ("add", "a", "b")),
    )
    rows = pd.DataFrame({"a": [1.0, -2.0, 0.5, 3.0], "b": [-4.0, 0.0, 1e-7, 9.0]})

    spark_values = [
        row[0]
        for row in spark.createDataFrame(rows).select(as_column(formula)).collect()
    ]

    assert as_text(formula) == "sub(div(tanh(a),sqrt(b)),mul(-0.5,add(a,b)))"
    assert count_nodes(formula) == 11 and spark_values[1] == 0.0
    assert spark_values == pytest.approx(list(evaluate(formula, rows)))
