"""Tests for feature contributions, permutation importance and ablation."""

import math

import numpy as np
import pytest

from foldsafe.models import training
from foldsafe.models.recipes import QUICK_BUDGET, TrainingBudget
from foldsafe.plans import explanation
from foldsafe.plans.explanation.attribution import (
    INTERPRETATION_PATH,
    MISCLASSIFIED_PATH,
)
from tests.brute_force import auc, table
from tests.made_up import read_rows, write_tables

MINIMAL_EFFORT = TrainingBudget(max_trees=4)


def write_tables_with_train(data_dir, output_dir, train):
    oof_scores = read_rows(data_dir, "oof_scores")
    return write_tables(output_dir, train_passengers=train, oof_scores=oof_scores)


def expected_output(model, node, bins, known_features):
    """Return a tree's expected output, weighting branches on unknown features by training count."""
    trees = model.trees
    if trees.child[node] == node:
        return float(trees.value[node])
    column = trees.column[node]
    children = (trees.child[node], trees.child[node] + 1)
    if model.binning.source[column] in known_features:
        return expected_output(
            model, children[trees.mask[node] >> bins[column] & 1], bins, known_features
        )
    outputs = [
        trees.count[c] * expected_output(model, c, bins, known_features)
        for c in children
    ]
    return sum(outputs) / trees.count[node]


@pytest.mark.parametrize("folder", ["odd_dir", "bare_dir"])
def test_contributions_sum_to_model_output(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = explanation.passenger_contributions(
        spark, data_dir, effort=MINIMAL_EFFORT
    ).toPandas()

    assert len(result) == 8 * len(table(data_dir, "test_passengers"))
    totals = result.groupby("passenger_id").contribution.transform("sum")
    np.testing.assert_allclose(totals + result.base_value, result.log_odds, atol=1e-9)


def test_model_interpretation_passes_sanity_checks(spark, small_dir, workspace):
    result = explanation.interpret_model(
        spark, small_dir, workspace.root, QUICK_BUDGET
    ).toPandas()

    top, sanity, errors = (
        result[result.section == s] for s in ("top_feature", "sanity", "errors")
    )
    misclassified = spark.read.csv(
        workspace.require(MISCLASSIFIED_PATH), header=True, escape='"'
    )
    assert (len(top), len(sanity)) == (10, 5) and top.amount.is_monotonic_decreasing
    assert sanity.passed.all()
    assert errors.amount.item() == misclassified.where("prediction != survived").count()
    assert errors.amount.item() < table(small_dir, "train_passengers").survived.sum()
    rates = workspace.read_json(INTERPRETATION_PATH)["errors"]["rates"]["rows"]
    assert {rate["segment"] for rate in rates} == {
        "pclass",
        "sex",
        "age_band",
        "embarked",
    }


def test_dependence_covers_every_passenger_and_favours_women(spark, small_dir):
    result = explanation.contribution_dependence(
        spark, small_dir, effort=QUICK_BUDGET
    ).toPandas()

    by_sex = result[result.feature == "sex"].set_index("value").mean_contribution
    assert set(result.groupby("feature").n_rows.sum()) == {
        len(table(small_dir, "train_passengers"))
    }
    assert by_sex[0.0] < 0 < by_sex[1.0]
