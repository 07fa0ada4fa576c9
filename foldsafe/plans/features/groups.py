"""Ticket and family group features, computed on pooled data, on train only, or per fold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, try_divide, when

from foldsafe.operators.cohort_outcomes import compute_peer_outcomes
from foldsafe.operators.gates import require_unique
from foldsafe.operators.group_features import GROUP_INPUT_COLUMNS, GroupFeatures
from foldsafe.operators.pooled_features import (
    with_passenger_features,
    with_ticket_context,
)
from foldsafe.operators.splits import IS_FIT, SPLIT, Packed, make_train_test_split
from foldsafe.settings import ID, LABEL
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import (
    filter_dataset,
    union_datasets,
    read_folded_train,
    read_pooled,
    read_table,
    read_test,
    read_train,
)
from foldsafe.sources.workspace import Workspace

GROUP_STATE_PATH = "state/group_features"


def pooled_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fare, title, family and segment features from the union of train and test."""
    return with_passenger_features(read_pooled(spark, data_dir)).select(
        "dataset",
        ID,
        "port",
        "fare_filled",
        "is_zero_fare",
        "is_rev",
        "title_code",
        "ticket_frequency",
        "unit_fare",
        "log_unit_fare",
        "family_size",
        "is_companion",
        "sex_class",
        "priority_score",
        "third_class_female_edge",
        "third_class_large_family",
    )


def pooled_ticket_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's ticket group composition and impute their deck from the group."""
    return with_ticket_context(read_pooled(spark, data_dir)).select(
        "dataset",
        ID,
        "group_size",
        "female_ratio",
        "child_ratio",
        "deck",
        "deck_code",
        "first_class_solo_male",
    )


def frozen_group_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ticket counts, fare quintiles and deck imputation on train; transform train and test.

    The fitted state is saved and can be restored with `GroupFeatures.load` for later scoring.
    """
    split_df = make_train_test_split(
        read_pooled(spark, data_dir).select("dataset", *GROUP_INPUT_COLUMNS)
    )
    transformer, features_df = GroupFeatures.fit_transform(Packed.singly(split_df))
    transformer.save(Workspace(spark, output_dir), GROUP_STATE_PATH)
    return features_df.select(
        "dataset",
        ID,
        "ticket_frequency",
        "is_group",
        "unit_fare",
        "fare_bin",
        "deck",
        "deck_code",
        "deck_group",
        "log_fare_per_class",
        "family_vulnerability",
        "fare_class_synergy",
    )


def fold_local_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket, fare and deck features per split, fitted only on its training rows."""
    train_df = materialize(
        read_folded_train(spark, data_dir).select("fold", *GROUP_INPUT_COLUMNS)
    )
    _, features_df = GroupFeatures.fit_transform(Packed.by_fold(train_df))
    return features_df.select(
        col(SPLIT).alias("held_out_fold"),
        ID,
        (~col(IS_FIT)).alias("is_validation"),
        "ticket_frequency",
        "unit_fare",
        "fare_bin",
        "deck",
    )


def leakage_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-fold gap between pooled ticket counts and leak-free, out-of-fold counts.

    Passengers with the same ticket and fold share both counts, so they are pre-aggregated.
    """
    folds = read_table(spark, data_dir, "oof_scores").select(ID, "fold")
    pooled_df = union_datasets(
        read_train(spark, data_dir).join(folds, ID, "left"), read_test(spark, data_dir)
    )
    ticket_fold_stats = pooled_df.groupBy("ticket", "fold").agg(
        count("*").alias("n"),
        count("fare").alias("n_fares"),
        F.sum(F.abs("fare")).alias("fares"),
    )
    n = col("n")
    ticket_window = Window.partitionBy("ticket")
    counts_df = ticket_fold_stats.withColumns(
        {
            "pooled": F.sum(n).over(ticket_window),
            "others": F.sum(when(isnotnull("fold"), n)).over(ticket_window) - n,
        }
    )
    pooled_count = col("pooled")
    oof_count = greatest("others", lit(1))
    conditions = {
        "n_unseen": col("others") == 0,
        "n_changed": oof_count != pooled_count,
        "n_group_flips": (oof_count == 1) & (pooled_count > 1),
    }
    total_fare_gap = F.sum(col("fares") / oof_count - col("fares") / pooled_count)
    return (
        counts_df.filter(isnotnull("fold"))
        .groupBy("fold")
        .agg(
            F.sum(n).alias("n_rows"),
            *[
                F.sum(when(condition, n).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            F.max(pooled_count - oof_count).alias("max_gap"),
            try_divide(total_fare_gap, F.sum("n_fares")).alias("mean_fare_gap"),
        )
    )


def cohort_outcome_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leave-one-out target encoding of each passenger's family or ticket group."""
    pooled_df = read_pooled(spark, data_dir)
    require_unique(filter_dataset(pooled_df, "train"))
    return compute_peer_outcomes(
        Packed.singly(make_train_test_split(pooled_df)), ["dataset", ID]
    )


def fold_local_cohort_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold target encoding of family and ticket groups for held-out rows."""
    input_cols = [ID, "fold", LABEL, "full_name", "ticket", "fare"]
    train_df = materialize(read_folded_train(spark, data_dir).select(*input_cols))
    return compute_peer_outcomes(Packed.by_fold(train_df), [ID, "fold"])
