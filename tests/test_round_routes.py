"""Tests for boosting without feature reads and log loss on unexploded scores (synthetic data)."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldsafe.functions.scores import log_loss
from foldsafe.models import trees
from foldsafe.models.blocks import Blocks
from foldsafe.operators import score_lists
from foldsafe.operators.metrics import classification_metrics


def test_log_loss_on_bucketed_score_lists_matches_exploded_rows(spark, monkeypatch):
    rows = [
        ("a", label, [0.0, 0.2, 0.5, 0.9, 1.0], [1, 2, 3, 4, 5])
        for label in (0, 1, None)
    ]
    schema = "model string, survived long, score array<double>, n array<int>"
    scores_df = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(score_lists, "SAMPLE_EVERY", 2)
    monkeypatch.setattr(score_lists, "SAMPLES_PER_BAND", 3)

    metrics = classification_metrics(
        scores_df, ["model"], times="n", with_loss=True
    ).first()

    mean_loss = F.sum(col("n") * log_loss(col("score"), col("survived"))) / F.sum("n")
    (expected,) = score_lists.explode_scores(scores_df, "n").agg(mean_loss).first()
    assert metrics.log_loss == pytest.approx(expected, rel=1e-12)
