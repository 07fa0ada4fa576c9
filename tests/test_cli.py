"""Tests for the command-line interface."""

import pytest

from foldsafe import cli
from foldsafe.jobs import JOBS
from foldsafe.models.recipes import FULL_BUDGET, QUICK_BUDGET, TrainingBudget


@pytest.fixture
def run(spark, workspace, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master, options: spark)
    return lambda job, *options: cli.main(
        [job, "--output", workspace.root, "--input", *options]
    )


def test_job_writes_result_and_report(run, workspace, bare_dir):
    assert run("predict_by_cohort_tiers", f"{bare_dir}/nowhere", bare_dir) == 0

    report = workspace.read_json("reports/cohort_tiers")
    assert workspace.read_table("results/predict_by_cohort_tiers").count() == 2
    assert report["confidence"]["MEDIUM"] == {"rows": 1, "percent": 50.0}
    assert (report["predicted_survivors"], report["survival_rate"]) == (1, 0.5)


def test_runs_single_stage(run, workspace, bare_dir):
    assert run("run_stages", bare_dir, "--stages", "features") == 0

    assert workspace.names("stages") == ["features"]


def test_training_uses_full_budget_unless_overridden(run, spark, monkeypatch):
    budgets = []

    def job(spark, data_dir, effort=QUICK_BUDGET):
        """Record the training budget."""
        budgets.append(effort)
        return spark.range(1)

    monkeypatch.setitem(JOBS, "job", job)
    run("job", "anywhere")
    run("job", "anywhere", "--quick")
    run("job", "anywhere", "--max-trees", "50", "--seeds", "1", "2")

    assert budgets == [
        FULL_BUDGET,
        QUICK_BUDGET,
        TrainingBudget(seeds=(1, 2), max_trees=50),
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    assert set(JOBS) <= set(capsys.readouterr().out.split())
