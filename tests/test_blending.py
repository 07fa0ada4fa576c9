"""Test learned blends, soft labels and thresholds against reference implementations."""

from itertools import permutations

import numpy as np
import pytest

from foldsafe.errors import InputError
from foldsafe.operators.constrained_blend import fit_blend
from foldsafe.operators.metrics import estimate_auc
from foldsafe.plans import blending, evaluation
from foldsafe.settings import MODELS
from tests import brute_force
from tests.brute_force import table


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def objective(loss, scores, labels, weights):
    blended = (scores @ weights).clip(1e-15, 1 - 1e-15)
    errors = {
        "logloss": -np.log(np.where(labels, blended, 1 - blended)),
        "mse": (blended - labels) ** 2,
    }
    residual_variance = weights @ np.cov((scores - labels[:, None]).T) @ weights
    return errors[loss].mean() + 0.01 * weights @ weights + 0.05 * residual_variance


def assert_optimal(loss, scores, labels, weights):
    """Assert that no small weight transfer lowers the objective; convexity makes this sufficient."""
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    for source, target in permutations(np.eye(len(weights)), 2):
        perturbed = weights + min(1e-5, weights @ source) * (target - source)
        gain = objective(loss, scores, labels, weights) - objective(
            loss, scores, labels, perturbed
        )
        assert gain < 1e-14


def test_blend_weights_are_optimal(spark, data_dir):
    result = (
        blending.fit_constrained_blend(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )

    rows = brute_force.read_train_scores(data_dir, MODELS)
    scores = rows[list(MODELS)].to_numpy()
    labels = rows.survived.to_numpy()
    assert len(result) == 10 and set(result.n_rows) == {len(rows)}
    for loss, blend in result.groupby("loss_name"):
        weights = blend.weight[list(MODELS)].to_numpy()
        assert_optimal(loss, scores, labels, weights)
        np.testing.assert_allclose(
            blend.objective, objective(loss, scores, labels, weights)
        )
        uniform = objective(loss, scores, labels, np.full(5, 0.2))
        np.testing.assert_allclose(blend.uniform_objective, uniform)


def test_weak_model_gets_small_weight_when_strong_model_is_confidently_wrong(spark):
    labels = np.arange(2000) % 2
    scores = np.column_stack(
        [0.05 + 0.9 * labels, np.full(2000, 0.5), 0.9 - 0.8 * labels]
    )
    scores[1, 0] = 0.0
    df = spark.createDataFrame(
        np.column_stack([scores, labels]).tolist(), [*"abc", "survived"]
    )

    blend = fit_blend(df.cache(), list("abc"), "logloss")

    assert 0 < blend.weights["b"] < 0.01 and blend.weights["c"] == 0
    assert_optimal("logloss", scores, labels, np.array(list(blend.weights.values())))
    assert blend.transform(df).where("prediction != survived").count() == 1


def test_blend_rejects_unknown_loss_and_falls_back_if_not_converged(
    spark, bare_dir, caplog
):
    df = spark.createDataFrame([(0.9, 0.4, 1), (0.2, 0.5, 0)], ["a", "b", "survived"])

    with pytest.raises(InputError, match="Unknown loss"):
        fit_blend(df, ["a", "b"], "hinge")
    assert fit_blend(df, ["a", "b"], "logloss", max_passes=1).weights == {
        "a": 0.5,
        "b": 0.5,
    }
    assert "equal weights" in caplog.text
    assert blending.fit_constrained_blend(spark, bare_dir).isEmpty()


def test_estimated_auc_is_within_tolerance(spark, data_dir):
    estimates = evaluation.approx_model_auc(spark, data_dir).collect()

    assert len(estimates) == 20
    for row in estimates:
        rows = brute_force.read_train_scores(data_dir, [row.model_name])
        rows = (
            rows
            if row.class_group == "all"
            else rows[rows.pclass == int(row.class_group)]
        )
        assert (row.n_positive, row.n_negative) == (
            rows.survived.sum(),
            (1 - rows.survived).sum(),
        )
        exact = brute_force.auc(rows.survived, rows[row.model_name])
        assert row.roc_auc == pytest.approx(exact, abs=0.002)


def test_falls_back_to_exact_auc_when_scores_are_too_close_to_bin(spark):
    rows = [("m", 0.3 + n * 1e-12, int(n >= 50)) for n in range(100)]
    scores = spark.createDataFrame(rows, ["model", "score", "survived"])

    assert estimate_auc(scores, ["model"], 0.002).collect() == [("m", 50, 50, 1.0)]


def test_learned_blend_is_applied_to_mean_test_scores(spark, odd_dir):
    result = blending.constrained_blend_predictions(spark, odd_dir).toPandas()

    weights = blending.fit_constrained_blend(spark, odd_dir, ["logloss"]).toPandas()
    scores = (
        table(odd_dir, "test_scores")
        .drop_duplicates()
        .set_index("passenger_id")[list(MODELS)]
    )
    means = scores.where((scores >= 0) & (scores <= 1)).groupby("passenger_id").mean()
    expected = (
        means.reindex(result.passenger_id) @ weights.set_index("model_name").weight
    )
    assert len(result) == len(table(odd_dir, "test_passengers"))
    np.testing.assert_allclose(result.probability, expected)
