"""Prediction overrides and pseudo-labels from cohorts whose members share the same outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from foldsafe.functions.scores import blend_scores, is_probability, apply_threshold
from foldsafe.operators.blending import with_mean_scores
from foldsafe.operators.cohort_overrides import (
    OVERRIDE_CHILD_AGE,
    override_rates,
    with_override,
    with_override_out_of_fold,
    with_pure_ticket_label,
)
from foldsafe.settings import ID, LABEL, MAIN_MODEL
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import (
    read_pooled,
    read_scored_train,
    read_table,
    read_test,
    read_train,
)

# The fixed weights of the five-model blend.
FIXED_BLEND_WEIGHTS = {
    "boost_a": 0.35,
    "boost_c": 0.30,
    "boost_b": 0.20,
    "forest": 0.10,
    "neural": 0.05,
}


def cohort_override_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate of each shared ticket and family, preferring women and children."""
    return override_rates(read_pooled(spark, data_dir))


def cohort_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override the main model's score for women and children whose cohort has a unanimous outcome."""
    overrides_df = with_override(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    scored_df = with_mean_scores(
        overrides_df, read_table(spark, data_dir, "test_scores"), [MAIN_MODEL]
    )
    baseline = zeroifnull(MAIN_MODEL)
    probability = coalesce("override", baseline)
    return scored_df.select(
        ID, baseline.alias("baseline"), probability.alias("probability"), "decided_by"
    )


def cohort_override_backtest(
    spark: SparkSession, data_dir: str, child_age_limit: float = OVERRIDE_CHILD_AGE
) -> DataFrame:
    """Count the model errors that cohort overrides fix and introduce, out of fold.

    Cohorts include all passengers with a fold; only those scored by the main model are evaluated.
    """
    required_cols = [
        ID,
        "fold",
        LABEL,
        "full_name",
        "sex",
        "age",
        "pclass",
        "ticket",
        "embarked",
    ]
    train_df = materialize(
        read_scored_train(spark, data_dir).select(*required_cols, MAIN_MODEL)
    )
    score = col(MAIN_MODEL)
    correct_before = apply_threshold(score) == col(LABEL)
    correct_after = apply_threshold(coalesce("override", score)) == col(LABEL)
    overrides_df = with_override_out_of_fold(train_df, child_age_limit).filter(
        is_probability(score)
    )
    return overrides_df.groupBy("fold", "decided_by").agg(
        count("*").alias("n_rows"),
        count_if(correct_after & ~correct_before).alias("n_mended"),
        count_if(correct_before & ~correct_after).alias("n_spoiled"),
        avg(correct_before.cast("int")).alias("accuracy_before"),
        avg(correct_after.cast("int")).alias("accuracy_after"),
    )


def pure_ticket_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the training set with pseudo-labelled test women and children on unanimous tickets."""
    train_df = read_train(spark, data_dir)
    labelled_df = with_pure_ticket_label(read_test(spark, data_dir), train_df)
    pseudo_labels_df = labelled_df.filter(isnotnull("pseudo_label")).select(
        lit("pseudo").alias("origin"),
        ID,
        "ticket",
        col("pseudo_label").alias(LABEL),
        "n_supporters",
    )
    train_labels_df = train_df.select(lit("train").alias("origin"), ID, "ticket", LABEL)
    return train_labels_df.unionByName(pseudo_labels_df, allowMissingColumns=True)


def forced_label_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend five models, then override the label for women and children on unanimous tickets."""
    labelled_df = with_pure_ticket_label(
        read_test(spark, data_dir), read_train(spark, data_dir)
    )
    scored_df = with_mean_scores(
        labelled_df, read_table(spark, data_dir, "test_scores")
    )
    model_label = apply_threshold(col("probability"))
    return scored_df.withColumn(
        "probability", blend_scores(FIXED_BLEND_WEIGHTS)
    ).select(
        ID,
        "probability",
        model_label.alias("model_label"),
        col("pseudo_label").alias("forced_label"),
        coalesce("pseudo_label", model_label).alias(LABEL),
    )
