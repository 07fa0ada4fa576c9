"""Correctness and invariance tests for tree and neural models on small synthetic matrices."""

import numpy as np
import pytest

from foldsafe.models import blocks, training
from foldsafe.models.layout import Layout
from foldsafe.models.matrix import Matrix
from foldsafe.models.preprocessing import ENGINEERED_FEATURE_SET, Preprocessor
from foldsafe.models.recipes import BoostingConfig, Forest, MLPConfig
from foldsafe.operators.engineering import engineer
from foldsafe.operators.splits import SplitPlan
from foldsafe.sources.tables import read_test, read_train
from tests.brute_force import auc
from tests.made_up import make_passenger, write_tables


def make_matrix(spark, features, labels, layout, n_fit_rows):
    rows = [
        ("train", i, i < n_fit_rows, int(label), list(map(float, values)), 0)
        for i, (values, label) in enumerate(zip(features, labels, strict=True))
    ]
    columns = ["dataset", "passenger_id", "is_fit", "survived", "features", "split"]
    return Matrix.store(spark.createDataFrame(rows, columns), layout)


def fit_and_score(matrix, **configs):
    scores = training.train_models(matrix, configs, {0: 1}).scores.toPandas()
    return scores.pivot(index="passenger_id", columns="model_name", values="score")


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (900, 3))
    return x, rng.random(900) < 0.1 + 0.8 * ((x[:, 0] > 2) & (x[:, 1] < 6))


def fit_reference_tree(x, neg_grad, hess, mask, depth):
    """Fit a tree by exact greedy splitting and return each row's leaf Newton step (L2 penalty 1)."""

    def leaf_score(leaf_mask):
        return neg_grad[leaf_mask].sum() ** 2 / (hess[leaf_mask].sum() + 1)

    candidate_splits = [
        mask & (column <= threshold) for column in x.T for threshold in range(7)
    ]
    left = max(
        candidate_splits,
        key=lambda split: leaf_score(split) + leaf_score(mask & ~split),
    )
    if depth == 0 or leaf_score(left) + leaf_score(mask & ~left) <= leaf_score(mask):
        return mask * neg_grad[mask].sum() / (hess[mask].sum() + 1)
    return sum(
        fit_reference_tree(x, neg_grad, hess, child, depth - 1)
        for child in (left, mask & ~left)
    )


@pytest.mark.parametrize(("n_trees", "depth"), [(1, 3), (6, 1)])
def test_boosting_matches_reference_implementation(spark, noisy, n_trees, depth):
    (x, y), is_fit = noisy, np.arange(900) < 600
    config = BoostingConfig(
        n_trees, depth, 0.5, row_share=1.0, leaf_penalty=1.0, step_per_pass=0
    )

    scores = fit_and_score(
        make_matrix(spark, x, y, Layout("abc"), 600), boost=config
    ).boost

    log_odds = np.full(900, np.log((y[:600].sum() + 0.5) / ((~y[:600]).sum() + 0.5)))
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-log_odds))
        log_odds += 0.5 * fit_reference_tree(
            x, (y - p) * is_fit, p * (1 - p) * is_fit, x[:, 0] >= 0, depth
        )
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-log_odds[600:])), atol=1e-3)


def test_tree_scores_are_independent_of_partitioning(spark, noisy, monkeypatch):
    matrix = make_matrix(spark, *noisy, Layout("ab", {"c": "1234567"}), 600)
    configs = {"boost": BoostingConfig(20, leaf_penalty=1.0), "forest": Forest(20, 5)}
    two_block_scores = fit_and_score(matrix, **configs)

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(blocks, "FAN_IN", 3)

    assert fit_and_score(matrix, **configs).equals(two_block_scores)


def test_boosting_distinguishes_high_cardinality_categories(spark):
    codes = np.arange(1650) % 150 + 1
    layout = Layout([], {"prefix": [str(code) for code in range(150)]})
    matrix = make_matrix(spark, codes[:, None], codes % 2, layout, 1500)

    scores = fit_and_score(matrix, boost=BoostingConfig(8, leaf_penalty=1.0)).boost

    assert list(scores.round()) == list(codes[1500:] % 2)


def test_network_stops_early_when_validation_loss_plateaus(spark, noisy, monkeypatch):
    (x, y), calls, original_take = noisy, [], blocks.Blocks.take
    matrix = make_matrix(spark, (x - 3.5) / 2, y, Layout("abc"), 600)
    monkeypatch.setattr(
        blocks.Blocks, "take", lambda *args: calls.append(1) or original_take(*args)
    )

    scores = fit_and_score(
        matrix, neural=MLPConfig(patience=3, learning_rate=0.05)
    ).neural

    assert 4 < len(calls) < 50 and auc(y[600:], scores.to_numpy()) > 0.85


def test_rare_predictive_surname_affects_score(spark, tmp_path):
    def make_family_member(passenger_id, family_id):
        return make_passenger(
            passenger_id, full_name=f"Kin{family_id}, Mr. A", survived=family_id % 2
        )

    train_rows = [make_family_member(i, i % 400) for i in range(1600)]
    test_rows = [
        make_family_member(2000 + family_id, family_id) for family_id in range(20)
    ]
    data_dir = write_tables(
        tmp_path, train_passengers=train_rows, test_passengers=test_rows
    )
    plan = SplitPlan(full_seeds=[1])
    packed = plan.pack(
        *(engineer(read(spark, data_dir)) for read in (read_train, read_test))
    )
    _, matrix = Preprocessor.fit_transform(packed, ENGINEERED_FEATURE_SET, plan.seeds)

    assert (
        list(fit_and_score(matrix, boost=BoostingConfig(8)).boost.round())
        == [0, 1] * 10
    )
