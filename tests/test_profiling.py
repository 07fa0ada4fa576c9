"""Tests for the error bounds of approximate statistics and the contents of the profile report."""

import numpy as np
import pytest

from foldsafe.errors import InputError
from foldsafe.plans import profiling
from foldsafe.plans.profiling.report import REPORT_PATH
from tests.brute_force import read_manifests, table, add_derived_features
from tests.made_up import make_passenger, write_tables


@pytest.fixture(params=["odd_dir", "medium_dir", "bare_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_manifests_with_surname(data_dir):
    passengers = read_manifests(data_dir)
    return passengers.assign(
        surname=passengers.full_name.str.split(",").str[0].str.strip()
    )


def check_density_curves(spark, data_dir):
    train = add_derived_features(table(data_dir, "train_passengers"))
    curves = (
        profiling.density_curves(spark, data_dir).toPandas().sort_values("point_no")
    )
    columns = ("age", "fare", "sibsp", "parch", "family_size")
    non_constant_columns = {name for name in columns if train[name].nunique() > 1}
    assert set(curves.column_name) == non_constant_columns
    for name, curve in curves.groupby("column_name"):
        values = train[name].dropna().to_numpy(float)
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, expected, atol=1e-4 * expected.max())


def test_density_curves_match_exact_kde(spark, data_dir):
    check_density_curves(spark, data_dir)


def test_density_curves_match_exact_kde_with_extreme_outliers(spark, tmp_path):
    fares = [-1e6, 1e6, *np.random.default_rng(0).normal(size=20_000).tolist()]
    rows = [
        make_passenger(passenger_id, fare=fare)
        for passenger_id, fare in enumerate(fares)
    ]
    check_density_curves(spark, write_tables(tmp_path, train_passengers=rows))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    train = add_derived_features(table(data_dir, "train_passengers"))
    groups = {str(pclass): group for pclass, group in train.groupby("pclass")} | {
        "all": train
    }
    estimates = profiling.approx_quantile_profile(spark, data_dir).collect()

    n_populated = sum(
        group[["age", "fare", "unit_fare"]].notna().any().sum()
        for group in groups.values()
    )
    assert len(estimates) == 7 * n_populated
    for row in estimates:
        values = groups[row.class_group][row.column_name].dropna()
        target_rank = len(values) * row.percent_level / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_known == len(values) and (values == row.estimate).any()
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    pdf = read_manifests_with_surname(data_dir)
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()

    assert len(estimates) == 9
    for row in estimates:
        values = (pdf if row.dataset == "both" else pdf[pdf.dataset == row.dataset])[
            row.subject
        ]
        assert row.n_known == values.count()
        assert row.estimate == pytest.approx(values.nunique(), rel=0.02)


@pytest.mark.parametrize("subject", ["ticket", "surname"])
def test_finds_frequent_cohorts_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, subject
):
    sizes = {"hot": 20_000, "just enough": 120, "too few": 59}
    names = [name for name, size in sizes.items() for _ in range(size)]
    singletons = [str(i) for i in range(60_000 - len(names))]
    names = np.random.default_rng(0).permutation(names + singletons)
    rows = [
        make_passenger(n, ticket=name, full_name=f"{name}, Mr.")
        for n, name in enumerate(names)
    ]
    data_dir = write_tables(
        tmp_path, train_passengers=rows[:40_000], test_passengers=rows[40_000:]
    )

    estimates = profiling.approx_frequent_cohorts(spark, data_dir).collect()
    cohorts = [row for row in estimates if row.subject == subject]

    assert {row.category for row in cohorts} == {"hot", "just enough"}
    for row in cohorts:
        assert row.n_total == 60_000 and row.estimate == pytest.approx(
            sizes[row.category], abs=60
        )


def test_sketches_accept_empty_tables(spark, empty_dir):
    assert profiling.approx_frequent_cohorts(spark, empty_dir).isEmpty()
    counts = profiling.approx_distinct_counts(spark, empty_dir).collect()
    assert {row.estimate for row in counts} == {0}


def test_report_rounds_statistics_and_embeds_tables(spark, odd_dir, workspace):
    profiling.profile_report(spark, odd_dir, workspace.root)

    report = workspace.read_json(REPORT_PATH)
    ages = table(odd_dir, "train_passengers").age
    assert report["numeric"]["age"]["mean"] == round(ages.mean(), 4)
    assert report["missing"]["age"]["percent"] == round(100 * ages.isna().mean(), 2)
    assert report["types"]["fare"] == "double"
    for name in (
        "top_values",
        "category_shares",
        "survival_by_segment",
        "train_test_comparison",
    ):
        assert isinstance(report[name]["rows"][0], dict)


def test_report_requires_both_manifests(spark, tmp_path):
    with pytest.raises(InputError, match="both"):
        profiling.profile_report(spark, str(tmp_path))
