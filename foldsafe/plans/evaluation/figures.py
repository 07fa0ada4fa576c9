"""Data for the main model's validation charts."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, zeroifnull

from foldsafe.errors import FoldsafeError
from foldsafe.functions.reshape import explode_records
from foldsafe.functions.scores import apply_threshold, round_score
from foldsafe.operators.blending import with_mean_scores
from foldsafe.operators.gates import require_same_features
from foldsafe.operators.metrics import (
    classification_metrics,
    roc_curve,
    unpivot_valid_scores,
)
from foldsafe.session import map_concurrently
from foldsafe.settings import LABEL, MAIN_MODEL
from foldsafe.sources.schemas import DATASETS
from foldsafe.sources.tables import (
    read_scored_train,
    read_table,
    read_test,
    read_train,
    get_stored_columns,
)
from foldsafe.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {
    "true_negative": (0, 0),
    "false_positive": (0, 1),
    "false_negative": (1, 0),
    "true_positive": (1, 1),
}


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_valid_scores(
        read_scored_train(spark, data_dir), [LABEL], [MAIN_MODEL]
    )


def _build_confusion_matrix(scores_df: DataFrame) -> DataFrame:
    counts_df = scores_df.agg(
        count("*").alias("n"),
        *[
            count_if(
                (col(LABEL) == label) & (apply_threshold(col("score")) == prediction)
            ).alias(cell)
            for cell, (label, prediction) in _CONFUSION_CELLS.items()
        ],
    )
    return counts_df.select(
        explode_records(
            {
                "item": cell,
                "n_rows": col(cell),
                "amount": try_divide(100 * col(cell), "n"),
            }
            for cell in _CONFUSION_CELLS
        )
    )


def _build_auc_summary(scores_df: DataFrame) -> DataFrame:
    return classification_metrics(scores_df, ["model_name"]).agg(
        lit("auc").alias("item"),
        zeroifnull(F.max("n_rows")).alias("n_rows"),
        F.max("roc_auc").alias("amount"),
    )


def _build_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    bag_scores_df = read_table(spark, data_dir, "test_scores")
    scored_df = with_mean_scores(
        read_test(spark, data_dir), bag_scores_df, [MAIN_MODEL]
    )
    labelled_dfs = {
        "train": read_train(spark, data_dir),
        "predicted_test": scored_df.withColumn(
            LABEL, apply_threshold(round_score(col(MAIN_MODEL)))
        ),
    }
    aggs = count(LABEL).alias("n_rows"), avg(LABEL).alias("amount")
    actual_df, predicted_df = (
        df.agg(lit(name).alias("item"), *aggs) for name, df in labelled_dfs.items()
    )
    return actual_df.unionByName(predicted_df)


def write_figures(
    workspace: Workspace, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Write each figure's data concurrently. If any fail, write the rest and then raise."""

    def try_write_figure(name: str) -> DataFrame | None:
        try:
            figure_df = builders[name]().select(lit(name).alias("figure"), "*")
            return workspace.write_table(f"figures/validation_{name}", figure_df)
        except Exception:
            logger.exception("The %s figure failed", name)
            return None

    results = dict(
        zip(
            builders,
            map_concurrently(workspace.spark, try_write_figure, builders),
            strict=True,
        )
    )
    if failed := [name for name, df in results.items() if df is None]:
        raise FoldsafeError(f"These validation figures failed: {', '.join(failed)}")
    return results


def validation_figure_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for the validation charts: confusion matrix, ROC, and survival rates.

    The ROC curve points are written but not returned, because there is one per distinct score.
    """
    require_same_features(
        *[get_stored_columns(spark, data_dir, dataset) for dataset in DATASETS]
    )
    figure_dfs = write_figures(
        Workspace(spark, output_dir),
        {
            "confusion": lambda: _build_confusion_matrix(
                _read_validation_scores(spark, data_dir)
            ),
            "roc": lambda: _build_auc_summary(_read_validation_scores(spark, data_dir)),
            "roc_points": lambda: roc_curve(
                _read_validation_scores(spark, data_dir), ["model_name"]
            ),
            "survival": lambda: _build_survival_summary(spark, data_dir),
        },
    )
    del figure_dfs["roc_points"]
    return reduce(DataFrame.unionByName, figure_dfs.values())
