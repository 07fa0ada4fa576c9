"""Test cross-validation of the full ensemble against a row-by-row reference implementation."""

import re

import numpy as np
import pytest

from foldsafe.operators.blending import BLEND_CONFIGS
from foldsafe.plans import blending
from foldsafe.settings import MODELS
from tests.brute_force import table
from tests.made_up import make_passenger, write_tables


def fit_reference_weights(scores, labels):
    """Minimise the penalised log loss over the simplex by exponentiated gradient descent."""
    weights = np.full(5, 0.2)
    covariance = np.cov((scores - labels[:, None]).T)
    for _ in range(10_000):
        blended = (scores @ weights).clip(1e-15, 1 - 1e-15)
        gradient = (
            scores.T @ ((blended - labels) / (blended * (1 - blended))) / len(labels)
        )
        weights = weights * np.exp(
            -gradient - 0.02 * weights - 0.1 * covariance @ weights
        )
        weights /= weights.sum()
    return weights


def compute_expected_overrides(rows, age_limit):
    def is_master(row):
        return re.findall(r" ([A-Za-z]+)\.", row.full_name)[:1] == ["Master"]

    def is_woman_or_child(row):
        return row.sex == "female" or row.age < age_limit or is_master(row)

    def get_cohort_keys(row):
        return row.ticket, (
            row.full_name.split(",")[0].strip(),
            row.pclass,
            row.embarked,
        )

    def get_override(row):
        if not is_woman_or_child(row) or (
            row.sex == "male" and row.age >= 15 and not is_master(row)
        ):
            return np.nan
        for key in get_cohort_keys(row):
            out_of_fold = [other for other in members[key] if other.fold != row.fold]
            outcomes = {
                other.survived
                for other in list(filter(is_woman_or_child, out_of_fold)) or out_of_fold
            }
            if len(outcomes) == 1:
                return outcomes.pop()
        return np.nan

    members = {}
    passengers = list(rows.fillna({"embarked": "S"}).itertuples())
    for row in passengers:
        for key in get_cohort_keys(row):
            members.setdefault(key, []).append(row)
    return np.array([get_override(row) for row in passengers])


def test_each_passenger_is_scored_out_of_fold(spark, small_dir):
    result = blending.cross_validate_final_blend(spark, small_dir, (5, 17)).collect()

    rows = table(small_dir, "train_passengers").merge(table(small_dir, "oof_scores"))
    rows = rows[np.all([rows[model].between(0, 1) for model in MODELS], axis=0)]
    scores = rows[list(MODELS)].to_numpy()
    labels = rows.survived.to_numpy()
    blends = {
        c: scores @ [weights.get(m, 0) for m in MODELS]
        for c, weights in BLEND_CONFIGS.items()
    }
    blends["learned"] = np.zeros(len(rows))
    for in_fold in (rows.fold == fold for fold in rows.fold.unique()):
        blends["learned"][in_fold] = scores[in_fold] @ fit_reference_weights(
            scores[~in_fold], labels[~in_fold]
        )
    assert sorted(row[:2] for row in result) == [
        (c, age_limit) for c in blends for age_limit in (5, 17)
    ]
    for config, age_limit, *metrics in result:
        before, overrides = blends[config].round(9), compute_expected_overrides(
            rows, age_limit
        )
        after = np.where(np.isnan(overrides), before, overrides)
        accuracies = [np.mean((values >= 0.5) == labels) for values in (before, after)]
        expected = *accuracies, np.mean(after >= 0.5), np.mean((after - labels) ** 2)
        assert metrics == pytest.approx(
            [len(rows), np.isfinite(overrides).sum(), *expected], abs=1e-6
        )


def test_single_fold_uses_equal_weights_and_no_cohort_overrides(spark, tmp_path):
    train = [
        make_passenger(passenger_id, sex="female", ticket="T", survived=1)
        for passenger_id in (1, 2)
    ]
    scores = dict(zip(MODELS, (0.1, 0.2, 0.3, 0.4, 1.0), strict=True))
    oof_scores = [
        {"passenger_id": passenger_id, "fold": 3} | scores for passenger_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path, train_passengers=train, oof_scores=oof_scores)

    result = blending.cross_validate_final_blend(spark, data_dir, [15]).filter(
        "config = 'learned'"
    )

    assert result.collect()[0][1:] == pytest.approx((15, 2, 0, 0.0, 0.0, 0.0, 0.36))


def test_metrics_are_null_for_empty_input(spark, empty_dir):
    result = blending.cross_validate_final_blend(spark, empty_dir).collect()

    assert [row[2:] for row in result] == [(0, 0, None, None, None, None)] * 12
