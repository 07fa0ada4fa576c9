"""Cross-validation of the full ensemble, including blend weights and cohort overrides."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, count, inline, lit, struct

from foldsafe.errors import InputError
from foldsafe.functions.numbers import total
from foldsafe.functions.scores import (
    all_probabilities,
    blend_scores,
    apply_threshold,
    round_score,
)
from foldsafe.operators.blending import BLEND_CONFIGS
from foldsafe.operators.cohort_overrides import with_override_out_of_fold
from foldsafe.operators.constrained_blend import (
    COVARIANCE_PENALTY,
    WEIGHT_PENALTY,
    fit_blend,
)
from foldsafe.operators.splits import SPLIT, lookup_by_split, distinct_folds
from foldsafe.session import map_concurrently
from foldsafe.settings import ID, LABEL, MODELS
from foldsafe.sources.scratch import materialize_as_parquet
from foldsafe.sources.tables import read_scored_train

CHILD_AGE_LIMITS = (15, 16, 17)

_PASSENGER_COLUMNS = (
    ID,
    "fold",
    LABEL,
    "full_name",
    "sex",
    "age",
    "pclass",
    "ticket",
    "embarked",
)


def _out_of_fold_blend(df: DataFrame, **penalties: float) -> Column:
    """Blend each row's scores using weights fitted on all folds except its `split`."""

    def fit_fold_weights(held_out_fold: int) -> list[float]:
        blend = fit_blend(
            df.filter(col("fold") != held_out_fold), MODELS, "logloss", **penalties
        )
        return [blend.weights[model] if blend else 1 / len(MODELS) for model in MODELS]

    folds = distinct_folds(df)
    weights_by_fold = dict(
        zip(
            folds,
            map_concurrently(df.sparkSession, fit_fold_weights, folds),
            strict=True,
        )
    )
    weights = lookup_by_split(weights_by_fold, "array<double>")
    return round_score(
        total(weights[index] * col(model) for index, model in enumerate(MODELS))
    )


def _blend_metrics(config: str, child_age_limit: int) -> Column:
    """Aggregate metrics for the blend in column `config`, before and after applying `override`."""
    final_score = coalesce("override", config)
    label = col(LABEL)

    def accuracy(score: Column) -> Column:
        return avg((apply_threshold(score) == label).cast("int"))

    return struct(
        lit(config).alias("config"),
        lit(child_age_limit).alias("child_age_limit"),
        count("*").alias("n_rows"),
        count("override").alias("n_overridden"),
        accuracy(col(config)).alias("accuracy_before"),
        accuracy(final_score).alias("accuracy"),
        avg(apply_threshold(final_score)).alias("survival_rate"),
        avg((final_score - label) * (final_score - label)).alias("mse"),
    )


def cross_validate_final_blend(
    spark: SparkSession,
    data_dir: str,
    child_age_limits: Sequence[int] = CHILD_AGE_LIMITS,
    weight_penalty: float = WEIGHT_PENALTY,
    covariance_penalty: float = COVARIANCE_PENALTY,
) -> DataFrame:
    """Cross-validate each blend with cohort overrides, for each child age limit.

    Compares the three fixed blends with a `learned` one. Only passengers scored by all five models
    are included, and each is evaluated using weights and cohorts from the other folds only. If no
    passenger qualifies, the counts are 0 and the rates are null.
    """
    if not child_age_limits:
        raise InputError("Give at least one child age limit")
    valid_df = read_scored_train(spark, data_dir).filter(all_probabilities(MODELS))
    train_df = materialize_as_parquet(
        valid_df.select(*_PASSENGER_COLUMNS, *MODELS)
    ).withColumn(SPLIT, col("fold"))
    blends = {
        config: blend_scores(weights) for config, weights in BLEND_CONFIGS.items()
    }
    blends["learned"] = _out_of_fold_blend(
        train_df, weight_penalty=weight_penalty, covariance_penalty=covariance_penalty
    )
    blended_df = train_df.withColumns(blends).select(*_PASSENGER_COLUMNS, *blends)

    def evaluate_blends(age_limit: int) -> DataFrame:
        metrics = array(
            *[_blend_metrics(config, age_limit) for config in blends]
        ).alias("figures")
        return (
            with_override_out_of_fold(blended_df, age_limit)
            .agg(metrics)
            .select(inline("figures"))
        )

    return reduce(
        DataFrame.union,
        map_concurrently(spark, evaluate_blends, sorted(set(child_age_limits))),
    )
