"""Blend scores from multiple models and training runs into a single prediction."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from foldsafe.functions.numbers import to_indicator, total
from foldsafe.functions.reshape import explode_records
from foldsafe.functions.scores import (
    blend_scores,
    apply_threshold,
    round_score,
    probability_or_null,
)
from foldsafe.operators.metrics import classification_metrics, unpivot_valid_scores
from foldsafe.settings import HISTORICAL_SURVIVAL_RATE, ID, LABEL, MODELS, TREE_MODELS

# Candidate blends for the final output file, in order of preference.
BLEND_CONFIGS = {
    "A": {"boost_a": 0.50, "forest": 0.40, "boost_b": 0.10},
    "B": {"boost_a": 0.45, "forest": 0.35, "neural": 0.10, "boost_b": 0.10},
    "C": {"boost_a": 0.40, "forest": 0.45, "neural": 0.05, "boost_b": 0.10},
}


def deduplicate_scores(
    bag_scores_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Keep one row per passenger and training run (`bag`)."""
    return bag_scores_df.select(ID, "bag", *models).dropDuplicates([ID, "bag"])


def with_mean_scores(
    passengers_df: DataFrame, bag_scores_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Add each model's mean probability across training runs, or null if none is valid."""
    means = [avg(probability_or_null(col(model))).alias(model) for model in models]
    return passengers_df.join(
        deduplicate_scores(bag_scores_df, models).groupBy(ID).agg(*means), ID, "left"
    )


def sweep_blend_configs(
    scored_df: DataFrame,
    configs: Mapping[str, Mapping[str, float]] = BLEND_CONFIGS,
    target_rate: float = HISTORICAL_SURVIVAL_RATE,
) -> DataFrame:
    """Count each blend's positive predictions before and after applying `override`, in one pass.

    The blend whose positive rate is closest to `target_rate` is `selected`; ties go to the first.
    """

    def summarise_blend(weights: Mapping[str, float]) -> Column:
        prediction = apply_threshold(blend_scores(weights))
        override = col("override")
        positives_before = count_if(prediction == 1)
        n_raised = count_if(override > prediction)
        n_lowered = count_if(override < prediction)
        positives_after = positives_before + n_raised - n_lowered
        return struct(
            positives_before.alias("ones_before"),
            n_raised.alias("n_raised"),
            n_lowered.alias("n_lowered"),
            positives_after.alias("ones_after"),
            try_divide(positives_after, count("*")).alias("survival_rate"),
        )

    summary_df = scored_df.agg(
        *[summarise_blend(weights).alias(name) for name, weights in configs.items()]
    )
    rate_gaps = array(
        *[
            F.round(F.abs(col(name)["survival_rate"] - target_rate), 15)
            for name in configs
        ]
    )
    best_position = coalesce(array_position(rate_gaps, array_min(rate_gaps)), lit(1))
    config_records = explode_records(
        {"config": name, "outcome": col(name), "selected": best_position == position}
        for position, name in enumerate(configs, 1)
    )
    return summary_df.select(config_records).select("config", "outcome.*", "selected")


def compute_auc_weights(
    train_scores_df: DataFrame, models: Sequence[str] = TREE_MODELS
) -> dict[str, float]:
    """Weight each model by its mean AUC across folds, falling back to mean accuracy, then 0."""
    scores_df = unpivot_valid_scores(train_scores_df, ["fold", LABEL], models)
    fold_metrics_df = classification_metrics(scores_df, ["model_name", "fold"])
    means_df = fold_metrics_df.groupBy("model_name").agg(
        coalesce(avg("roc_auc"), avg("accuracy"))
    )
    return dict.fromkeys(models, 0.0) | dict(means_df.collect())


def predict_weighted_ensemble(
    scored_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Predict each passenger's label from the weighted mean of the non-null model scores."""
    has_score = {model: to_indicator(isnotnull(model)) for model in weights}
    weighted_mean = try_divide(
        total(weight * zeroifnull(model) for model, weight in weights.items()),
        total(weight * has_score[model] for model, weight in weights.items()),
    )
    return scored_df.select(
        ID,
        total(has_score.values()).alias("n_models"),
        round_score(weighted_mean).alias("probability"),
    ).withColumn(LABEL, apply_threshold(col("probability")))


def predict_majority_vote(
    scored_df: DataFrame, models: Sequence[str] = TREE_MODELS
) -> DataFrame:
    """Predict by majority vote of the models with a non-null score; ties predict survival."""
    votes_df = scored_df.select(
        ID,
        total(to_indicator(isnotnull(model)) for model in models).alias("n_voters"),
        total(to_indicator(round_score(col(model)) >= 0.5) for model in models).alias(
            "n_yes"
        ),
    )
    return votes_df.withColumn(LABEL, apply_threshold(try_divide("n_yes", "n_voters")))
