"""The rule-based predictor, its cohort statistics, and its backtest."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from foldsafe.functions.reshape import melt
from foldsafe.operators import cohort_tiers as tiers
from foldsafe.settings import ID, LABEL
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_folded_train, read_test, read_train
from foldsafe.sources.workspace import Workspace

logger = logging.getLogger(__name__)

TIER_REPORT_PATH = "reports/cohort_tiers"


def _summarise(predictions_df: DataFrame) -> dict:
    level_counts = (
        predictions_df.groupBy("confidence")
        .agg(count("*"), F.sum("prediction"))
        .collect()
    )
    n_rows = sum(n for _, n, _ in level_counts)
    n_survivors = sum(positives for _, _, positives in level_counts)
    return {
        "rows": n_rows,
        "confidence": {
            level: {"rows": n, "percent": 100 * n / n_rows}
            for level, n, _ in level_counts
        },
        "predicted_survivors": n_survivors,
        "survival_rate": n_survivors / n_rows if n_rows else None,
    }


def predict_by_cohort_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict and explain test outcomes by ticket, falling back to family and then demographics.

    Also writes a report with the row count per confidence level and the predicted survival rate.
    """
    decisions_df = tiers.predict_from_cohorts(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    predictions_df = materialize(
        decisions_df.select(ID, "prediction", "rule_name", "confidence", "explanation")
    )
    summary = _summarise(predictions_df)
    logger.info("Cohort tiers: %s", summary)
    Workspace(spark, output_dir).write_json(TIER_REPORT_PATH, summary)
    return predictions_df


def cohort_consensus_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes per ticket and family, both overall and for women and children."""
    members_df = tiers.with_cohort_keys(read_train(spark, data_dir))
    group_cols = ["cohort_kind", "cohort_key"]
    cohorts_df = tiers.tally(
        members_df.select(LABEL, "protected", melt(tiers.KINDS, *group_cols)),
        group_cols,
    )
    overall_counts = col("n_survived"), col("n_members")
    protected_counts = col("n_protected_survived"), col("n_protected")
    return cohorts_df.select(
        *group_cols,
        "n_members",
        "n_protected",
        try_divide(*overall_counts).alias("survival_rate"),
        try_divide(*protected_counts).alias("protected_rate"),
        tiers.consensus(*overall_counts).alias("consensus"),
        tiers.consensus(*protected_counts).alias("protected_consensus"),
    )


def cohort_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold coverage and accuracy of each cohort rule."""
    keyed_df = tiers.with_cohort_keys(read_folded_train(spark, data_dir))
    members_df = materialize(keyed_df.select(ID, LABEL, "fold", *tiers.RULE_INPUTS))
    counts_by_kind = {
        kind: tiers.tally_of_other_folds(members_df, kind) for kind in tiers.KINDS
    }
    decisions_df = tiers.decide(tiers.with_cohort_counts(members_df, counts_by_kind))
    n_rows = count("*")
    n_correct = count_if(col("prediction") == col(LABEL))
    return decisions_df.groupBy("fold", "rule_name", "confidence").agg(
        n_rows.alias("n_rows"),
        (100 * n_rows / F.sum(n_rows).over(Window.partitionBy("fold"))).alias(
            "percent_of_fold"
        ),
        F.sum("prediction").alias("n_predicted_ones"),
        n_correct.alias("n_correct"),
        (n_correct / n_rows).alias("accuracy"),
    )
