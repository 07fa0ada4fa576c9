"""Check that score arrays and exploded rows give identical metrics. All scores are synthetic."""

import numpy as np
import pytest

from foldsafe.operators import score_lists
from foldsafe.operators.metrics import classification_metrics


@pytest.mark.parametrize("times", ["n", None])
def test_metrics_on_bucketed_score_lists_match_exploded_rows(spark, monkeypatch, times):
    rng = np.random.default_rng(0)
    rows = [("b", 1, [], []), ("one label", 1, [0.5], [2])]
    for model, label in zip("ab" * 9, [0, 1, None] * 6, strict=True):
        scores, counts = np.unique(rng.integers(0, 41, 60) / 40, return_counts=True)
        rows.append((model, label, scores.tolist(), counts.tolist()))
    schema = "model string, survived long, score array<double>, n array<int>"
    scores_df = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(score_lists, "SAMPLE_EVERY", 4)
    monkeypatch.setattr(score_lists, "SAMPLES_PER_BAND", 10)

    actual_df = classification_metrics(scores_df, ["model"], times=times)

    expected_df = classification_metrics(
        score_lists.explode_scores(scores_df, "n"), ["model"], times=times
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert (
        score_lists.bands_of_lists(scores_df, ["model"], "survived", times).count() > 12
    )
