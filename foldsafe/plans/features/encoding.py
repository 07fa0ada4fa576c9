"""Standard scaling and one-hot encoding, fitted on train and applied to train and test."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession

from foldsafe.operators.encoding import (
    ScalerParams,
    fit_scales,
    fit_vocabulary,
    standardize_column,
    with_one_hot_encoding,
)
from foldsafe.operators.engineering import engineer
from foldsafe.operators.group_features import (
    count_shared_tickets,
    with_unit_fare_from_counts,
)
from foldsafe.operators.splits import (
    IS_FIT,
    SINGLE_SPLIT,
    SPLIT,
    replicate_to_splits,
    make_train_test_split,
)
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import filter_dataset, read_pooled, read_test
from foldsafe.sources.workspace import Workspace

SCALED_FEATURES = (
    "age",
    "sibsp",
    "parch",
    "family_size",
    "ticket_frequency",
    "unit_fare",
)
INDICATOR_FEATURES = ("sex", "embarked", "surname", "sex_pclass", "has_cabin")

SCALES_PATH = "state/scales"
SHARED_TICKETS_PATH = "state/shared_tickets"
VOCABULARY_PATH = "state/indicator_positions"


def _scaled_columns(scaler_params: dict[int, dict[str, ScalerParams]]) -> list[Column]:
    return [
        standardize_column(scaler_params, name).alias(f"z_{name}")
        for name in SCALED_FEATURES
    ]


def standardize_numeric_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric features with train medians and z-score them using train statistics."""
    workspace = Workspace(spark, output_dir)
    pooled_df = engineer(read_pooled(spark, data_dir))
    ticket_counts = workspace.write_table(
        SHARED_TICKETS_PATH, count_shared_tickets(filter_dataset(pooled_df, "train"))
    )
    unit_fare_df = make_train_test_split(
        with_unit_fare_from_counts(pooled_df, ticket_counts)
    )
    features_df = materialize(
        unit_fare_df.select("dataset", ID, SPLIT, IS_FIT, *SCALED_FEATURES)
    )
    scaler_params = fit_scales(features_df, SCALED_FEATURES)
    serialized_params = {
        name: asdict(params)
        for name, params in scaler_params.get(SINGLE_SPLIT, {}).items()
    }
    workspace.write_json(SCALES_PATH, serialized_params)
    return features_df.select("dataset", ID, *_scaled_columns(scaler_params))


def apply_saved_scales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Scale new test data using only the state saved by `standardize_numeric_features`."""
    workspace = Workspace(spark, output_dir)
    saved_params = workspace.require_json(SCALES_PATH)
    scaler_params = {
        SINGLE_SPLIT: {
            name: ScalerParams(**params) for name, params in saved_params.items()
        }
    }
    test_df = replicate_to_splits(
        engineer(read_test(spark, data_dir)), [SINGLE_SPLIT], False
    )
    unit_fare_df = with_unit_fare_from_counts(
        test_df, workspace.read_table(SHARED_TICKETS_PATH)
    )
    return unit_fare_df.select(ID, *_scaled_columns(scaler_params))


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode categories, including high-cardinality surnames, with a train vocabulary."""
    pooled_df = engineer(read_pooled(spark, data_dir))
    vocabulary = fit_vocabulary(filter_dataset(pooled_df, "train"), INDICATOR_FEATURES)
    saved_vocabulary = Workspace(spark, output_dir).write_table(
        VOCABULARY_PATH, vocabulary
    )
    encoded_df = with_one_hot_encoding(pooled_df, INDICATOR_FEATURES, saved_vocabulary)
    return encoded_df.select("dataset", ID, "active", "width")
