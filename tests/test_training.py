"""Tests for the training jobs, covering holdout performance and output artifacts."""

import inspect
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldsafe.errors import QualityGateError
from foldsafe.jobs import JOBS
from foldsafe.models.recipes import TrainingBudget
from foldsafe.models.training import require_score_count
from foldsafe.plans import explanation, training
from tests.brute_force import auc, table
from tests.made_up import write_tables

# Boosting starts from the base rate, so it needs several rounds for a score to cross the 0.5 threshold.
MINIMAL_EFFORT = TrainingBudget(
    seeds=(42,), cv_repeats=1, ensemble_repeats=1, n_trials=1, max_trees=24
)


def compute_sex_baseline_auc(data_dir):
    train_pdf = table(data_dir, "train_passengers")
    return auc(train_pdf.survived, train_pdf.sex == "female")


def assert_women_score_higher(predictions_pdf, data_dir):
    joined_pdf = predictions_pdf.merge(
        table(data_dir, "test_passengers"), on="passenger_id"
    )
    mean_probability_by_sex = joined_pdf.groupby("sex").probability.mean()
    assert mean_probability_by_sex["female"] > mean_probability_by_sex["male"]


def test_missing_or_non_finite_probability_fails_quality_gate(spark):
    scores_df = spark.createDataFrame([(0.5,), (float("nan"),)], ["score"])

    with pytest.raises(
        QualityGateError, match="Expected 2 finite probabilities but found 1"
    ):
        require_score_count(scores_df, 2)
