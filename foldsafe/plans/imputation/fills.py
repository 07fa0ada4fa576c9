"""Single-column imputation using nearest neighbors, medians or a linear model."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from foldsafe.functions.passengers import extract_common_title
from foldsafe.operators.engineering import engineer
from foldsafe.operators.imputation import (
    AGE_RIDGE_PREDICTORS,
    impute_median,
    impute_fares,
    impute_ports,
)
from foldsafe.operators.linear import LinearModel, fit_bayesian_ridge, predict_linear
from foldsafe.operators.pooled_features import (
    AGE_PREDICTORS,
    with_estimated_age,
    with_passenger_features,
)
from foldsafe.operators.quantiles import value_counts
from foldsafe.operators.splits import (
    IS_FIT,
    SINGLE_SPLIT,
    SPLIT,
    replicate_to_splits,
    make_train_test_split,
    make_cv_splits,
)
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import (
    read_folded_train,
    read_pooled,
    read_test,
    read_train,
)
from foldsafe.sources.workspace import Workspace

AGE_RIDGE_PATH = "state/age_ridge"


def impute_port_nearest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing port from the train passenger in the same class with the nearest fare."""
    return impute_ports(read_train(spark, data_dir), read_test(spark, data_dir))


def impute_fare_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute test fares with the train median by class and port, falling back to coarser groups."""
    imputed_df = impute_fares(read_test(spark, data_dir), read_train(spark, data_dir))
    return imputed_df.select(ID, "fare", "filled_by", "n_donors")


def impute_age_by_title_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages in held-out rows with the out-of-fold median for the same title."""
    train_df = read_folded_train(spark, data_dir)
    with_title_df = train_df.withColumn("title", extract_common_title(col("full_name")))
    fallback_levels = {"title": [SPLIT, "title"], "overall": [SPLIT]}
    missing_age_df = with_title_df.filter(isnull("age")).withColumn(SPLIT, col("fold"))
    age_counts = materialize(value_counts(with_title_df, ["fold", "title"], "age"))
    imputed_df = impute_median(
        missing_age_df,
        make_cv_splits(age_counts).filter(IS_FIT),
        "age",
        fallback_levels,
    )
    return imputed_df.select(ID, "fold", "title", "age", "filled_by", "n_donors")


def impute_age_bayesian_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute ages from title, class and family size with a Bayesian ridge model fitted on train."""
    split_df = make_train_test_split(engineer(read_pooled(spark, data_dir)))
    models = fit_bayesian_ridge(split_df, AGE_RIDGE_PREDICTORS, "age")
    if models:
        model_state = {"predictors": AGE_RIDGE_PREDICTORS} | asdict(
            models[SINGLE_SPLIT]
        )
        Workspace(spark, output_dir).write_json(AGE_RIDGE_PATH, model_state)
    age = coalesce("age", predict_linear(models, AGE_RIDGE_PREDICTORS))
    return split_df.select(
        "dataset", ID, age.alias("age"), isnull("age").alias("age_imputed")
    )


def apply_saved_age_ridge(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Impute ages in new test data using the model saved by `impute_age_bayesian_ridge`."""
    model_state = Workspace(spark, output_dir).require_json(AGE_RIDGE_PATH)
    predictors = model_state.pop("predictors")
    age = coalesce(
        "age", predict_linear({SINGLE_SPLIT: LinearModel(**model_state)}, predictors)
    )
    test_df = replicate_to_splits(
        engineer(read_test(spark, data_dir)), [SINGLE_SPLIT], False
    )
    return test_df.select(ID, age.alias("age"), isnull("age").alias("age_imputed"))


def impute_age_pooled_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages from seven predictors with a Bayesian ridge model fitted on train and test."""
    features_df = with_passenger_features(read_pooled(spark, data_dir))
    input_df = materialize(features_df.select("dataset", ID, "age", *AGE_PREDICTORS))
    missing_age_df = with_estimated_age(input_df).filter(isnull("age"))
    return missing_age_df.select(
        "dataset", ID, col("estimated_age").alias("age"), "n_fit"
    )
