"""Train multiple classifiers across splits and score each split's held-out rows."""

import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, when

from foldsafe.errors import QualityGateError, InputError
from foldsafe.functions.scores import is_probability
from foldsafe.models.blocks import FitKey, broadcast_value
from foldsafe.models.ensembles import grow_ensembles
from foldsafe.models.matrix import ROW_KEY, Matrix, features_to_numpy
from foldsafe.models.network import NetworkModel, train_networks
from foldsafe.models.recipes import MLPConfig, ModelConfig
from foldsafe.models.trees import TreeModel
from foldsafe.operators.splits import SPLIT
from foldsafe.session import map_concurrently
from foldsafe.settings import LABEL
from foldsafe.sources.scratch import materialize

Model = TreeModel | NetworkModel


@dataclass(frozen=True)
class TrainingResult:
    """The held-out rows' `score` per split and `model_name`, and the retained models."""

    scores: DataFrame
    models: dict[int, dict[str, Model]]


def predict_probability(spark: SparkSession, model: Model) -> Column:
    """Return the model's survival probability for a row's `features` array."""
    load_model = broadcast_value(spark, model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_model = load_model()
        for features in batches:
            yield pa.array(loaded_model.predict(features_to_numpy(features)))

    return arrow_udf(predict, "double")("features")


def score_rows(df: DataFrame, model: Model) -> DataFrame:
    """Replace the `features` array with the model's survival probability, `score`."""
    return df.withColumn("score", predict_probability(df.sparkSession, model)).drop(
        "features"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def require_score_count(scores_df: DataFrame, n_expected: int) -> None:
    """Raise `QualityGateError` unless exactly `n_expected` scores are valid probabilities."""
    n_valid = scores_df.filter(is_probability(col("score"))).count()
    if n_valid != n_expected:
        raise QualityGateError(
            f"Expected {n_expected} finite probabilities but found {n_valid}"
        )


def build_fit_configs(
    configs: Mapping[str, ModelConfig], seeds: Mapping[int, int]
) -> dict[FitKey, tuple[ModelConfig, int]]:
    """Return the config and seed for every (split, model name) pair.

    The seed is salted with the model name so that similar models draw different samples.
    """
    return {
        (split, name): (config, zlib.crc32(f"{name}:{seed}".encode()))
        for split, seed in seeds.items()
        for name, config in configs.items()
    }


def train_models(
    matrix: Matrix,
    configs: Mapping[str, ModelConfig],
    seeds: Mapping[int, int],
    keep: Collection[int] = (),
) -> TrainingResult:
    """Fit every config on every split in `seeds`, retaining the models for the splits in `keep`.

    All tree models share one series of passes, using the row weights; all networks share another.
    Raises `QualityGateError` if any held-out row lacks a finite probability.
    """
    if not seeds:
        raise InputError("There are no rows to learn from")
    configs_by_trainer: dict = {}
    for name, config in configs.items():
        trainer = train_networks if isinstance(config, MLPConfig) else grow_ensembles
        configs_by_trainer.setdefault(trainer, {})[name] = config
    results = map_concurrently(
        matrix.rows.sparkSession,
        lambda trainer: trainer(
            matrix, build_fit_configs(configs_by_trainer[trainer], seeds), keep
        ),
        configs_by_trainer,
    )
    label = col("target").cast("long").alias(LABEL)
    scores_df = union_all(scored_df for scored_df, _ in results)
    scores_df = materialize(
        scores_df.select(SPLIT, *ROW_KEY, label, "model_name", "score")
    )
    require_score_count(
        scores_df,
        sum(matrix.n_held_out.get(split, 0) for split in seeds) * len(configs),
    )
    models = {
        fit_key: model for _, retained in results for fit_key, model in retained.items()
    }
    return TrainingResult(
        scores_df, {s: {name: models[s, name] for name in configs} for s in keep}
    )


def pivot_mean_scores(
    scores_df: DataFrame, keys: Iterable[str], models: Iterable[str]
) -> DataFrame:
    """Pivot scores to one column per model, holding its mean score per key."""
    means = [avg(when(col("model_name") == m, col("score"))).alias(m) for m in models]
    return scores_df.groupBy(*keys).agg(*means)
