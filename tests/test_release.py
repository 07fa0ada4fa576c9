"""Tests for release checks, publishing, the baseline and the staged pipeline run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from foldsafe.errors import FoldsafeError, InputError
from foldsafe.models.recipes import TrainingBudget
from foldsafe.plans import evaluation
from foldsafe.plans.evaluation.figures import write_figures
from foldsafe.settings import MODELS
from tests.made_up import timestamp_at_hour, make_passenger, write_tables

MINIMAL_EFFORT = TrainingBudget(seeds=(42,), cv_repeats=1, max_trees=3)


def write_scored_passengers(data_dir, scores):
    """Write one test passenger per score, using that score for every model."""
    return write_tables(
        data_dir,
        test_passengers=[make_passenger(i) for i in range(len(scores))],
        test_scores=[
            {"passenger_id": i, "bag": 42, "scored_at": timestamp_at_hour(0)}
            | dict.fromkeys(MODELS, score)
            for i, score in enumerate(scores)
        ],
    )


def get_file_mtimes(root):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_failed_figure_leaves_no_output_and_does_not_block_others(spark, workspace):
    builders = {
        "good": lambda: spark.range(2),
        "bad": lambda: spark.range(2).select(
            raise_error("made up for the test").cast("int")
        ),
    }

    with pytest.raises(FoldsafeError, match="failed: bad$"):
        write_figures(workspace, builders)
    assert workspace.has("figures/validation_good") and not workspace.has(
        "figures/validation_bad"
    )


def test_figures_require_matching_train_and_test_feature_columns(spark, tmp_path):
    path = Path(write_tables(tmp_path), "test_passengers.parquet")
    table = pq.read_table(path)
    pq.write_table(table.select(table.column_names[::-1]), path)

    with pytest.raises(InputError, match="Feature columns differ"):
        evaluation.validation_figure_data(spark, str(tmp_path))
