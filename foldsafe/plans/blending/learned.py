"""Weighted blends and stacking meta-models fitted on out-of-fold scores."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from foldsafe.errors import InputError
from foldsafe.functions.scores import all_probabilities
from foldsafe.operators.blending import deduplicate_scores, with_mean_scores
from foldsafe.operators.constrained_blend import LOSSES, fit_blend
from foldsafe.operators.linear import LinearModel
from foldsafe.operators.meta_model import (
    META_INPUTS,
    fit_meta_models,
    meta_document,
    meta_from_document,
    meta_score,
)
from foldsafe.operators.metrics import METRICS, classification_metrics
from foldsafe.operators.splits import (
    SINGLE_SPLIT,
    SPLIT,
    distinct_folds,
    make_cv_splits,
)
from foldsafe.session import map_concurrently
from foldsafe.settings import ID, LABEL, MODELS
from foldsafe.sources.scratch import materialize
from foldsafe.sources.small import create_local_df
from foldsafe.sources.tables import (
    union_datasets,
    read_scored_train,
    read_table,
    read_test,
)
from foldsafe.sources.workspace import Workspace

logger = logging.getLogger(__name__)

META_MODEL_PATH = "models/meta"
META_REPORT_PATH = "reports/meta_folds"


def _read_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_scored_train(spark, data_dir).filter(all_probabilities(MODELS))
    return materialize(valid_df.select(LABEL, *MODELS))


def fit_constrained_blend(
    spark: SparkSession,
    data_dir: str,
    losses: Sequence[str] = LOSSES,
    **penalties: float
) -> DataFrame:
    """Fit non-negative model weights that sum to one and minimise a penalised loss.

    `weight_penalty` and `covariance_penalty`, if given, are passed to `fit_blend`.
    """
    scores_df = _read_complete_scores(spark, data_dir)
    blends = map_concurrently(
        spark, lambda loss: fit_blend(scores_df, MODELS, loss, **penalties), losses
    )
    rows = [
        (loss, model, weight, blend.objective, blend.uniform_objective, blend.n_rows)
        for loss, blend in zip(losses, blends, strict=True)
        if blend
        for model, weight in blend.weights.items()
    ]
    schema = (
        "loss_name string, model_name string, weight double, objective double, "
        "uniform_objective double, n_rows bigint"
    )
    return create_local_df(spark, rows, schema)


def constrained_blend_predictions(
    spark: SparkSession, data_dir: str, loss: str = "logloss"
) -> DataFrame:
    """Score test passengers with the fitted blend, returning null if any model score is missing."""
    blend = fit_blend(_read_complete_scores(spark, data_dir), MODELS, loss)
    if blend is None:
        raise InputError(
            "A blend needs at least two train passengers scored by every model"
        )
    bag_scores_df = read_table(spark, data_dir, "test_scores")
    scored_df = with_mean_scores(read_test(spark, data_dir), bag_scores_df)
    return blend.transform(scored_df).select(ID, "probability", "prediction")


def _score_test_with_meta_model(
    spark: SparkSession, data_dir: str, model: LinearModel | None
) -> DataFrame:
    valid_df = read_table(spark, data_dir, "test_scores").filter(
        all_probabilities(META_INPUTS)
    )
    return (
        deduplicate_scores(valid_df, META_INPUTS)
        .withColumn(SPLIT, lit(SINGLE_SPLIT))
        .groupBy(ID)
        .agg(
            avg(meta_score({SINGLE_SPLIT: model} if model else {})).alias("probability")
        )
        .join(read_test(spark, data_dir), ID, "left_semi")
    )


def apply_saved_meta_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply the meta-model saved by `stack_meta_model` to a new manifest's base scores."""
    model = meta_from_document(
        Workspace(spark, output_dir).require_json(META_MODEL_PATH)
    )
    return _score_test_with_meta_model(spark, data_dir, model)


def fit_meta_model(
    data_dir: str, workspace: Workspace
) -> tuple[LinearModel | None, DataFrame]:
    """Fit and save the meta-model on all rows, and add an out-of-fold `score` to each train row.

    A fit whose training data is missing a class produces no model and null scores.
    """
    spark = workspace.spark
    has_valid_scores = all_probabilities(META_INPUTS)
    train_df = materialize(
        read_scored_train(spark, data_dir)
        .filter(has_valid_scores)
        .select(ID, "fold", LABEL, *META_INPUTS)
    )
    folds = distinct_folds(train_df)
    full_train_split = max(folds, default=0) + 1
    models = fit_meta_models(make_cv_splits(train_df, [*folds, full_train_split]))
    if full_train_split in models:
        workspace.write_json(META_MODEL_PATH, meta_document(models[full_train_split]))

    oof_df = train_df.withColumn(SPLIT, col("fold")).withColumn(
        "score", meta_score(models)
    )
    fold_metrics_df = classification_metrics(oof_df.dropna(), ["fold"]).select(
        "fold", *METRICS
    )
    report = [row.asDict() for row in sorted(fold_metrics_df.collect())]
    logger.info("Second level per fold: %s", report)
    workspace.write_json(META_REPORT_PATH, report)
    return models.get(full_train_split), oof_df


def stack_meta_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the meta-model on base scores, then score train rows out of fold and test rows.

    Test rows use the model fitted on all train rows, which is saved along with per-fold metrics.
    """
    model, oof_df = fit_meta_model(data_dir, Workspace(spark, output_dir))
    test_df = _score_test_with_meta_model(spark, data_dir, model)
    return union_datasets(
        oof_df.select(ID, "fold", col("score").alias("probability")), test_df
    )
