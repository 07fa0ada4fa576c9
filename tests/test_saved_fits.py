"""Tests for saving fitted parameters in one job and applying them in another without train data."""

import pytest

from foldsafe.errors import InputError
from foldsafe.plans import blending, features, imputation
from tests.comparison import assert_same_rows
from tests.made_up import read_rows, write_table


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (features.standardize_numeric_features, features.apply_saved_scales),
        (imputation.impute_age_bayesian_ridge, imputation.apply_saved_age_ridge),
        (blending.stack_meta_model, blending.apply_saved_meta_model),
    ],
)
def test_saved_parameters_reproduce_fit_output(
    spark, small_dir, tmp_path, workspace, fit, apply
):
    for name in ("test_passengers", "test_scores"):
        write_table(tmp_path / f"{name}.parquet", name, read_rows(small_dir, name))
    with pytest.raises(InputError, match="no readable document"):
        apply(spark, str(tmp_path), workspace.root)
    expected_df = fit(spark, small_dir, workspace.root).filter("dataset = 'test'")

    actual = apply(spark, str(tmp_path), workspace.root).toArrow()

    assert len(actual) > 0
    assert_same_rows(actual, expected_df.select(*actual.column_names).toArrow())
