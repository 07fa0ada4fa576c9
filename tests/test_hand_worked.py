"""Small synthetic test cases with hand-calculated expected results."""

import json

import pytest

from foldsafe.plans import cohorts, evaluation, experiments, features, profiling
from foldsafe.settings import MODELS
from tests.made_up import timestamp_at_hour, make_passenger, write_tables


def make_score_row(passenger_id, fold, score=0.5, **overrides):
    return (
        {"passenger_id": passenger_id, "fold": fold}
        | dict.fromkeys(MODELS, score)
        | overrides
    )


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark, tmp_path):
    train = [
        make_passenger(n, age=age)
        for n, age in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])
    ]

    stats = profiling.box_plot_stats(
        spark, write_tables(tmp_path, train_passengers=train)
    )

    assert stats.filter("plot = 'age'").first()[3:] == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_train_and_test_histograms_share_bin_edges_and_have_unit_area(spark, tmp_path):
    train = [make_passenger(n, age=age) for n, age in enumerate([0.0, 1.0, 6.0])]
    test = [make_passenger(9, age=3.0)]
    data_dir = write_tables(tmp_path, train_passengers=train, test_passengers=test)

    bins = profiling.density_histograms(spark, data_dir).filter("column_name = 'age'")

    # Four values give log2(4) + 1 = 3 bins, each 2 wide.
    assert sorted(bins.drop("column_name").collect()) == [
        ("test", 1, 2.0, 2.0, 1, 1 / 2),
        ("train", 0, 0.0, 2.0, 2, 1 / 3),
        ("train", 2, 4.0, 2.0, 1, 1 / 6),
    ]


def test_leakage_gap_for_ticket_shared_across_folds_and_datasets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        train_passengers=[make_passenger(n, ticket="A", fare=12.0) for n in range(3)]
        + [make_passenger(3)],
        test_passengers=[make_passenger(9, ticket="A")],
        oof_scores=[make_score_row(n, n // 2) for n in range(4)],
    )

    result = sorted(features.leakage_gap_report(spark, data_dir).collect())

    # Ticket A has 4 rows in total; 1 train row is outside fold 0, and 2 are outside fold 1.
    assert result == [(0, 2, 0, 2, 2, 3, 12 - 3), (1, 2, 1, 1, 0, 2, (6 - 3) / 2)]


def test_leaderboard_averages_folds_and_ranks_by_auc(spark, tmp_path):
    neural_scores = [0.1, 0.9, 0.1, 0.9]
    forest_scores = [0.1, 0.9, 0.9, 0.1]
    data_dir = write_tables(
        tmp_path,
        train_passengers=[make_passenger(n, survived=n % 2) for n in range(4)],
        oof_scores=[
            make_score_row(n, n // 2, neural=neural_scores[n], forest=forest_scores[n])
            for n in range(4)
        ],
    )

    leaderboard = evaluation.model_leaderboard(spark, data_dir)

    metrics = {row.model_name: row[1:] for row in leaderboard.collect()}
    assert metrics["neural"] == (2, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0, 1)
    assert metrics["forest"] == (2, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 2)
    assert metrics["boost_a"] == pytest.approx((2, 0.5, 0.0, 0.5, 0.0, 1 / 3, 0.0, 3))


def test_only_passing_runs_raise_baseline(spark, tmp_path):
    runs = [(0.85, 0.38), (0.99, 0.5), (0.84, 0.38), (0.85, 0.4)]
    payloads = [
        json.dumps(
            {"stacker": {"accuracy": accuracy}, "submission": {"survival_rate": rate}}
        )
        for accuracy, rate in runs
    ]
    metadata = {
        "experiment_id": 1,
        "report_name": "stacking_results",
        "written_at": timestamp_at_hour(0),
    }
    reports = [
        metadata | {"report_id": n, "report_json": p}
        for n, p in enumerate([*payloads, "[]"])
    ]

    history = experiments.baseline_history(
        spark, write_tables(tmp_path, run_reports=reports)
    )

    assert [row[4:] for row in sorted(history.collect())] == [
        (0.818, "passed", 0.85),
        *[
            (0.85, status, 0.85)
            for status in ("drift", "degraded", "passed", "unreadable")
        ],
    ]


def test_override_backtest_counts_corrected_and_introduced_errors(spark, tmp_path):
    outcomes = [("A", 1), ("A", 1), ("B", 0), ("B", 1)]
    women = [
        make_passenger(n, sex="female", ticket=t, survived=s)
        for n, (t, s) in enumerate(outcomes)
    ]
    data_dir = write_tables(
        tmp_path,
        train_passengers=[*women, make_passenger(4, ticket="A")],
        oof_scores=[make_score_row(n, n % 2, 0.2) for n in range(5)],
    )

    result = sorted(cohorts.cohort_override_backtest(spark, data_dir).collect())

    assert result == [
        (0, "model", 1, 0, 0, 1.0, 1.0),
        (0, "ticket", 2, 1, 1, 0.5, 0.5),
        (1, "ticket", 2, 1, 0, 0.0, 0.5),
    ]


def test_three_threshold_rules_on_one_fold(spark, tmp_path):
    scores = [0.1, 0.2, 0.25, 0.45, 0.9] * 2
    data_dir = write_tables(
        tmp_path,
        train_passengers=[
            make_passenger(n, survived=int(s > 0.4)) for n, s in enumerate(scores)
        ],
        oof_scores=[make_score_row(n, n // 5, score) for n, score in enumerate(scores)],
    )

    rules = evaluation.threshold_rule_backtest(spark, data_dir)

    assert sorted(row[2:] for row in rules.collect() if row[:2] == ("forest", 0)) == [
        ("fixed", 0.5, 5, 1, 0.8),
        ("guarded", 0.3, 5, 2, 1.0),
        ("quota", 0.45, 5, 2, 1.0),
    ]
