"""Queries over the catalogue of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from foldsafe.functions.reshape import melt
from foldsafe.functions.text import first_match
from foldsafe.operators.importances import check_importances, top_importances
from foldsafe.settings import MODELS, SEEDS
from foldsafe.sources.tables import read_table


def resolve_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the files to load per experiment and model: per-seed files if any, else the default."""
    is_loadable = col("model_name").isin(*MODELS) & (
        isnull("bag") | col("bag").isin(*SEEDS)
    )
    # Unloadable files share one null grouping key, which bounds the number of groups per experiment.
    group_cols = [
        when(is_loadable, col(name)).alias(name) for name in ("model_name", "bag")
    ]
    latest_files_df = (
        read_table(spark, data_dir, "model_files")
        .groupBy("experiment_id", *group_cols)
        .agg(F.max(struct("saved_at", "file_id")).alias("file"))
    )
    file_struct = struct("bag", "file.saved_at", "file.file_id")
    files_by_model_df = latest_files_df.groupBy("experiment_id").agg(
        *[
            collect_list(when(col("model_name") == m, file_struct)).alias(m)
            for m in MODELS
        ]
    )
    files = col("files")
    seed_files = sort_array(F.filter(files, lambda file: file["bag"].isNotNull()))
    has_seed_files = size(seed_files) > 0
    resolved_files = when(has_seed_files, seed_files).otherwise(files)
    resolved_by = first_match(
        [(has_seed_files, "bags"), (size(files) > 0, "default")], "missing"
    )
    return files_by_model_df.select(
        "experiment_id", melt(MODELS, "model_name", "files")
    ).select(
        "experiment_id",
        "model_name",
        resolved_by.alias("resolved_by"),
        resolved_files["file_id"].alias("file_ids"),
        array_max(resolved_files["saved_at"]).alias("newest_saved_at"),
    )


def top_feature_importances(
    spark: SparkSession, data_dir: str, n_top: int = 15
) -> DataFrame:
    """Return each saved model's most important features with human-readable names."""
    return top_importances(
        read_table(spark, data_dir, "model_files"), ["file_id"], n_top
    )


def importance_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag saved models whose top features are implausible or include the passenger ID."""
    files_df = read_table(spark, data_dir, "model_files")
    return check_importances(files_df, ["file_id", "experiment_id", "model_name"])
