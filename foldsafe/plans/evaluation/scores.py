"""Evaluation metrics for each model's out-of-fold probabilities."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    inline,
    lit,
    struct,
    when,
)

from foldsafe.functions.reshape import explode_records, explode_with_total
from foldsafe.functions.scores import all_probabilities, log_loss, probability_or_null
from foldsafe.operators import metrics
from foldsafe.settings import LABEL, MODELS
from foldsafe.sources.tables import read_scored_train


def _read_fully_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read passengers scored by every model, so that all models are evaluated on the same rows."""
    return read_scored_train(spark, data_dir).filter(all_probabilities(MODELS))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion counts, accuracy, macro F1 and exact ROC AUC per model and fold."""
    scores_df = metrics.unpivot_valid_scores(
        _read_fully_scored(spark, data_dir), ["fold", LABEL]
    )
    return metrics.classification_metrics(scores_df, ["model_name", "fold"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their mean fold metrics and report the spread across folds."""
    return metrics.build_leaderboard(fold_metrics(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    scores_df = metrics.unpivot_valid_scores(
        read_scored_train(spark, data_dir), [LABEL]
    )
    return metrics.roc_curve(scores_df, ["model_name"])


def approx_model_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each model's ROC AUC overall and by passenger class, for very large datasets."""
    exploded_df = read_scored_train(spark, data_dir).withColumn(
        "class_group", explode_with_total(col("pclass"), "all")
    )
    scores_df = metrics.unpivot_valid_scores(exploded_df, ["class_group", LABEL])
    return metrics.estimate_auc(scores_df, ["model_name", "class_group"], tolerance)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss, squared error and explained variance of each model's probabilities."""
    label, loss_structs = col(LABEL), []
    for model in MODELS:
        score = probability_or_null(col(model))
        loss_structs.append(
            struct(
                lit(model).alias("model_name"),
                count(score).alias("n_rows"),
                avg(when(score.isNotNull(), log_loss(score, label))).alias("log_loss"),
                *metrics.squared_error_metrics(score, label),
            )
        )
    summary_df = read_scored_train(spark, data_dir).agg(
        array(*loss_structs).alias("losses")
    )
    return summary_df.select(inline("losses"))


def residual_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance matrix of model residuals to show which models have correlated errors."""
    residuals_df = _read_fully_scored(spark, data_dir).select(
        *[(col(model) - col(LABEL)).alias(model) for model in MODELS]
    )
    cov_cols = {pair: "_with_".join(sorted(pair)) for pair in product(MODELS, MODELS)}
    summary_df = residuals_df.agg(
        count("*").alias("n_rows"),
        *[
            covar_samp(a, b).alias(col_name)
            for (a, b), col_name in cov_cols.items()
            if a <= b
        ],
    )
    return summary_df.select(
        explode_records(
            {
                "model_a": a,
                "model_b": b,
                "n_rows": col("n_rows"),
                "covariance": col(col_name),
            }
            for (a, b), col_name in cov_cols.items()
        )
    )
