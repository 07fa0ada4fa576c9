"""Tests for replaying tuning logs and merging reports."""

import json
from collections import defaultdict
from pathlib import Path
from statistics import fmean, median

import pytest
from foldsafe.plans import experiments
from foldsafe.plans.experiments.reports import MERGED_SUMMARIES_PATH
from foldsafe.plans.experiments.trials import BEST_SETTINGS_PATH
from foldsafe.sources.tables import read_table
from tests.made_up import timestamp_at_hour, read_rows, write_tables


def replay_trial(log, completed_curves):
    means = [round(fmean(curve), 12) for curve in completed_curves]
    if means and len(means) - 1 - means.index(max(means)) >= 20:
        return "not_run", None, None
    curve = []
    for step in range(15):
        train_accuracy, valid_accuracy = log.get(step, (None, None))
        if train_accuracy is None or valid_accuracy is None:
            return "failed", step, None
        if train_accuracy - valid_accuracy > 0.05:
            return "overfit", step, None
        curve.append(valid_accuracy)
        if step >= 10 and len(completed_curves) >= 5:
            best = max(fmean(curve[:end]) for end in range(1, step + 2))
            if (
                best
                < median(fmean(other[: step + 1]) for other in completed_curves) - 1e-9
            ):
                return "pruned", step, None
    completed_curves.append(curve)
    return "complete", 14, pytest.approx(fmean(curve))


def compute_expected_replay(data_dir):
    logs = defaultdict(dict)
    completed_curves = defaultdict(list)
    for row in read_rows(data_dir, "trial_steps"):
        accuracies = row["train_accuracy"], row["valid_accuracy"]
        logs[row["study_id"], row["trial_no"]][row["step_no"]] = accuracies
    return [
        (*key, *replay_trial(logs[key], completed_curves[key[0]]))
        for key in sorted(logs)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "bare_dir", "empty_dir"])
def test_replay_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    result = experiments.replay_trial_pruning(spark, data_dir).collect()

    assert sorted(result) == compute_expected_replay(data_dir)


def test_duplicate_json_key_keeps_last_value(spark, tmp_path):
    metadata = {
        "experiment_id": 1,
        "report_name": "submission_summary",
        "written_at": timestamp_at_hour(0),
    }
    report = metadata | {"report_id": 1, "report_json": '{"rows": 1, "rows": 418}'}

    merged = experiments.merge_run_summaries(
        spark, write_tables(tmp_path, run_reports=[report])
    )

    assert merged.select("n_rows", "n_unreadable").collect() == [(418, 0)]


def read_output_records(workspace, name):
    parts = Path(workspace.require(name)).glob("*.json")
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_summary_merge_preserves_unknown_keys_and_is_idempotent(
    spark, tmp_path, workspace
):
    # Synthetic reports; the last document is deliberately truncated.
    payloads = [
        '{"rows": 1, "note": {"a": [1, null]}}',
        '{"rows": null, "é \\"": 0.5}',
        '{"rows": 3',
    ]
    metadata = {
        "experiment_id": 1,
        "report_name": "submission_summary",
        "written_at": timestamp_at_hour(0),
    }
    reports = [
        metadata | {"report_id": n, "report_json": payload}
        for n, payload in enumerate(payloads)
    ]
    expected = {"rows": None, "note": {"a": [1, None]}, 'é "': 0.5}

    for copies in (1, 2):
        data_dir = write_tables(tmp_path / str(copies), run_reports=reports * copies)
        experiments.merge_run_summaries(spark, data_dir, workspace.root)
        written = read_output_records(workspace, MERGED_SUMMARIES_PATH)
        assert written == [{"experiment_id": 1, "summary": expected}]


def test_best_settings_are_written_for_every_study(spark, odd_dir, workspace):
    best_trials = experiments.best_trial_per_study(
        spark, odd_dir, workspace.root
    ).collect()

    records = read_output_records(workspace, BEST_SETTINGS_PATH)
    written = {record["study_id"]: record["max_depth"] for record in records}
    assert written == {row.study_id: row.max_depth for row in best_trials}
