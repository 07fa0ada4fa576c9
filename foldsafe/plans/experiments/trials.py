"""Analyze trial logs from hyperparameter tuning studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, min_by, struct, when

from foldsafe.functions.numbers import null_to_false
from foldsafe.operators.pruning import (
    ACCURACY_DECIMALS,
    MAX_OVERFIT,
    N_STEPS,
    replay_trials,
)
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_table
from foldsafe.sources.workspace import Workspace

BEST_SETTINGS_PATH = "reports/best_settings"


def replay_trial_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each logged trial stops under the overfit, median and patience pruning rules."""
    return replay_trials(read_table(spark, data_dir, "trial_steps"))


def best_trial_per_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each study's best trial among those that completed all steps without overfitting.

    The best hyperparameters are written as JSON, one object per study.
    """
    is_in_range = col("step_no").between(0, N_STEPS - 1)
    is_valid_step = is_in_range & null_to_false(
        col("train_accuracy") - col("valid_accuracy") <= MAX_OVERFIT
    )
    hyperparams = when(col("step_no") == 0, struct("model_name", "params.*"))
    trials = (
        read_table(spark, data_dir, "trial_steps")
        .distinct()
        .groupBy("study_id", "trial_no")
        .agg(
            (count_if(is_valid_step) == N_STEPS).alias("eligible"),
            avg(when(is_in_range, col("valid_accuracy"))).alias("best_accuracy"),
            first(hyperparams, ignorenulls=True).alias("settings"),
        )
    )
    sort_key = struct(-F.round("best_accuracy", ACCURACY_DECIMALS), "trial_no")
    trial = struct(
        col("trial_no").alias("best_trial_no"), "best_accuracy", "settings.*"
    )
    studies = trials.groupBy("study_id").agg(
        count("*").alias("n_trials"),
        count_if("eligible").alias("n_eligible"),
        min_by(trial, when(col("eligible"), sort_key)).alias("best"),
    )
    best_trials = materialize(
        studies.select("study_id", "n_trials", "n_eligible", "best.*")
    )
    workspace = Workspace(spark, output_dir)
    workspace.write_json_lines(
        BEST_SETTINGS_PATH, best_trials.drop("n_trials", "n_eligible")
    )
    return best_trials
