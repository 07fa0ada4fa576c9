"""Fold assignment, sampling and sample weights for training data."""

from pyspark.sql import DataFrame, SparkSession

from foldsafe.operators.propensity import Propensity
from foldsafe.operators.sampling import draw_sample
from foldsafe.operators.splits import SINGLE_SPLIT, assign_folds, replicate_to_splits
from foldsafe.settings import ID, LABEL, N_FOLDS, SEED
from foldsafe.sources.tables import read_train


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = N_FOLDS,
    n_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Assign train passengers to reproducible folds for repeated stratified cross-validation."""
    labels = read_train(spark, data_dir).select(ID, LABEL)
    return assign_folds(labels, [seed] * n_repeats, n_folds).select(
        "repeat_no", ID, LABEL, "fold"
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, exact-size sample of train passengers for inspection."""
    train_df = read_train(spark, data_dir).select(
        ID, LABEL, "pclass", "sex", "age", "fare"
    )
    return draw_sample(train_df, size, seed)


def propensity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inverse propensity weights for train rows to balance the passenger class groups."""
    train_df = replicate_to_splits(read_train(spark, data_dir), [SINGLE_SPLIT], True)
    return (
        Propensity.fit(train_df)
        .transform(train_df)
        .select(ID, "treated", "propensity", "weight")
    )
