"""Fitted forest trees are evaluated only on the rows being scored. All data is synthetic."""

import pickle

import numpy as np
import pytest

from foldsafe.models.blocks import Blocks
from foldsafe.models.ensembles import grow_ensembles
from foldsafe.models.layout import Layout
from foldsafe.models.recipes import BoostingConfig, Forest
from tests.test_learners import make_matrix


@pytest.mark.parametrize("of_fitting", [False, True])
def test_training_rows_store_forest_output_only_when_scored(
    spark, monkeypatch, of_fitting
):
    x = np.arange(200)[:, None] % 10
    matrix = make_matrix(spark, x, x[:, 0] > 5, Layout("a"), 150)
    fit_specs = {
        (0, "forest"): (Forest(3, 2), 1),
        (0, "boost"): (BoostingConfig(3, 2), 1),
    }
    stored_blocks, original_scores = [], Blocks.scores

    def spy_scores(blocks, *args):
        stored_blocks.extend(pickle.loads(row.block) for row in blocks.frame.collect())
        return original_scores(blocks, *args)

    monkeypatch.setattr(Blocks, "scores", spy_scores)
    scores, models = grow_ensembles(matrix, fit_specs, keep=[0], of_fitting=of_fitting)

    assert {"forest" in block.outputs for block in stored_blocks if block.is_fit} == {
        of_fitting
    }
    for name, rows in scores.toPandas().groupby("model_name"):
        assert len(rows) == (200 if of_fitting else 50)
        np.testing.assert_allclose(
            rows.score, models[0, name].predict(x[rows.passenger_id])
        )
