"""Tests for model-based imputation and the cleaned tables."""

import numpy as np
import pandas as pd
import pytest
from foldsafe.jobs import load_expected_sql
from foldsafe.operators.linear import fit_bayesian_ridge
from foldsafe.operators.splits import replicate_to_splits
from foldsafe.plans import features, imputation
from tests.brute_force import bayesian_ridge, read_manifests, table
from tests.comparison import run_sql
from tests.made_up import write_tables

KEY_COLUMNS = ["dataset", "passenger_id"]


def with_features(job, data_dir):
    """Return the train and test manifests joined with the columns derived by the job's SQL."""
    manifests = read_manifests(data_dir)
    return manifests.merge(
        run_sql(load_expected_sql(job), data_dir).to_pandas(), on=KEY_COLUMNS
    ).set_index(KEY_COLUMNS)


def test_pooled_ridge_fits_on_train_and_test_rows(spark, small_dir):
    result = (
        imputation.impute_age_pooled_ridge(spark, small_dir)
        .toPandas()
        .set_index(KEY_COLUMNS)
    )

    rows = with_features(features.pooled_passenger_features, small_dir)
    rows = rows.assign(female=rows.sex == "female", alone=rows.family_size == 1)
    columns = [
        "pclass",
        "female",
        "sibsp",
        "parch",
        "alone",
        "title_code",
        "log_unit_fare",
    ]
    observed = rows.dropna(subset="age")
    estimates = bayesian_ridge(observed[columns], observed.age)(
        rows.loc[result.index, columns]
    )
    np.testing.assert_allclose(result.age, estimates, atol=1e-6)
    assert len(result) == len(rows) - len(observed) and set(result.n_fit) == {
        len(observed)
    }


def test_ridge_handles_zero_or_one_observed_age(spark, bare_dir):
    train_only = imputation.impute_age_bayesian_ridge(spark, bare_dir).collect()
    pooled = imputation.impute_age_pooled_ridge(spark, bare_dir).collect()

    assert {row.passenger_id: row.age for row in train_only} == {
        1: None,
        2: None,
        3: None,
        4: 30.0,
    }
    assert [(row.age, row.n_fit) for row in pooled] == [(30.0, 1)] * 3


def test_ridge_is_stable_with_large_mean_and_constant_predictor(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, 200).astype(float)
    y = 2 * x + rng.normal(size=200)
    rows = pd.DataFrame({"x": x + 1e9, "constant": 0.1, "y": y})

    split_df = replicate_to_splits(spark.createDataFrame(rows), [0], True)
    model = fit_bayesian_ridge(split_df, ["x", "constant"], "y")[0]

    at_zero, at_one = bayesian_ridge(x[:, None], y)([[0], [1]])
    assert model.coefficients == pytest.approx([at_one - at_zero, 0], abs=1e-6)
