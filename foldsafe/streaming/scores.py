"""Streaming jobs that process model test scores from new training runs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnotnull,
    try_divide,
    unix_seconds,
)

from foldsafe.functions.numbers import all_of
from foldsafe.functions.reshape import melt
from foldsafe.functions.scores import blend_scores, apply_threshold, probability_or_null
from foldsafe.operators.blending import BLEND_CONFIGS
from foldsafe.operators.gates import has_drifted
from foldsafe.settings import ID, LABEL, MODELS
from foldsafe.sources.workspace import Workspace
from foldsafe.streaming.feeds import (
    upsert_stream_to_table,
    deduplicate_stream,
    read_feed,
)

_SECONDS_PER_DAY = 86_400


def _read_distinct_scores(
    data_dir: str, workspace: Workspace, models: Iterable[str]
) -> DataFrame:
    scores_df = read_feed(data_dir, "test_scores", workspace)
    return deduplicate_stream(
        scores_df.select(ID, "bag", "scored_at", *models), [ID, "bag"]
    )


def _to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily predicted survival rate and flag days with drift."""
    workspace = Workspace(spark, output_dir)
    score = probability_or_null(col("score"))
    daily_stats_df = (
        _read_distinct_scores(data_dir, workspace, MODELS)
        .select("scored_at", melt(MODELS, "model_name", "score"))
        .groupBy(_to_utc_date(col("scored_at")).alias("score_day"), "model_name")
        .agg(
            count(score).alias("n_valid"),
            count_if(score.isNull()).alias("n_invalid"),
            count_if(score >= 0.5).alias("n_positive"),
        )
        .withColumn("survival_rate", try_divide("n_positive", "n_valid"))
        .withColumn("drifted", has_drifted(col("survival_rate")))
    )
    return upsert_stream_to_table(
        daily_stats_df, ["score_day", "model_name"], workspace, "drift_monitor"
    )


def stream_blend_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, config: str = "A"
) -> DataFrame:
    """Update each passenger's blended probability as scores from new training runs arrive."""
    workspace = Workspace(spark, output_dir)
    weights = BLEND_CONFIGS[config]
    mean_scores_df = (
        _read_distinct_scores(data_dir, workspace, weights)
        .groupBy(ID)
        .agg(
            *[avg(probability_or_null(col(model))).alias(model) for model in weights],
            count("*").cast("int").alias("n_bags"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
    blended_df = mean_scores_df.withColumn("probability", blend_scores(weights)).select(
        ID,
        "probability",
        apply_threshold(col("probability")).alias(LABEL),
        "n_bags",
        all_of(map(isnotnull, weights)).alias("all_models_present"),
        "last_scored_at",
    )
    return upsert_stream_to_table(blended_df, [ID], workspace, "blend_scores")
