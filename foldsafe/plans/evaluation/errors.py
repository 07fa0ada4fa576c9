"""Error analysis of the main model's out-of-fold predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldsafe.functions.scores import is_probability, apply_threshold
from foldsafe.operators.error_analysis import compute_error_rates, is_error
from foldsafe.settings import MAIN_MODEL
from foldsafe.sources.schemas import MANIFEST_COLUMNS
from foldsafe.sources.tables import read_scored_train
from foldsafe.sources.workspace import Workspace

MISCLASSIFIED_PATH = "reports/misclassified_out_of_fold"


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    score = col(MAIN_MODEL)
    scored_df = read_scored_train(spark, data_dir).filter(is_probability(score))
    return scored_df.select(
        *MANIFEST_COLUMNS,
        score.alias("probability"),
        apply_threshold(score).alias("prediction")
    )


def error_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's error rate by class, sex, age band and port."""
    return compute_error_rates(_read_predictions(spark, data_dir))


def misclassified_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train passengers misclassified by the main model to CSV and read them back."""
    workspace = Workspace(spark, output_dir)
    misclassified_df = _read_predictions(spark, data_dir).filter(is_error())
    workspace.write_csv(MISCLASSIFIED_PATH, misclassified_df)
    return workspace.read_csv(MISCLASSIFIED_PATH, misclassified_df.schema)
