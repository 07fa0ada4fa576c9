"""Batch scoring of delivered manifests with saved models, so inference needs no training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from foldsafe.errors import InputError
from foldsafe.functions.scores import apply_threshold
from foldsafe.models import training
from foldsafe.models.preprocessing import GROUP_FEATURE_SET, Preprocessor
from foldsafe.models.recipes import BASE_MODELS, FULL_BUDGET, TrainingBudget
from foldsafe.models.store import ModelStore
from foldsafe.operators.csv_lines import LINE_KEY, summarise_files, parse_lines
from foldsafe.operators.encoding import standardize_column
from foldsafe.operators.engineering import engineer
from foldsafe.operators.meta_model import META_INPUTS, meta_from_document, meta_score
from foldsafe.operators.splits import SplitPlan, replicate_to_splits
from foldsafe.operators.thresholds import guarded_threshold
from foldsafe.plans.blending.learned import META_MODEL_PATH, fit_meta_model
from foldsafe.session import run_concurrently
from foldsafe.settings import DEFAULT_THRESHOLD, ID, LABEL, MAIN_MODEL, SEED
from foldsafe.sources.schemas import MANIFEST_COLUMNS
from foldsafe.sources.scratch import materialize, materialize_as_parquet
from foldsafe.sources.tables import read_table, read_train
from foldsafe.sources.workspace import Workspace

# All model artifacts are versioned together, so scoring never mixes different training runs.
SCORER_PATH = "models/scorer"
BASE_FAMILY = "base"
THRESHOLD = "threshold"

DELIVERY_LABELS_PATH = "deliveries/labels.csv"
DELIVERY_PROBABILITIES_PATH = "deliveries/probabilities.csv"


def _save_base_models(
    data_dir: str, workspace: Workspace, effort: TrainingBudget
) -> None:
    """Train and save the base models with their ticket statistics, age model and scalers."""
    plan = SplitPlan(full_seeds=[SEED])
    packed = plan.pack(engineer(read_train(workspace.spark, data_dir)))
    preprocessor, feature_matrix = Preprocessor.fit_transform(
        packed, GROUP_FEATURE_SET, plan.seeds
    )
    model_configs = {name: effort.sized(BASE_MODELS[name]) for name in META_INPUTS}
    trained = training.train_models(
        feature_matrix, model_configs, plan.seeds, keep=plan.seeds
    )
    ModelStore(workspace, BASE_FAMILY).save_per_seed(
        preprocessor, trained.models, plan.seeds
    )


def _save_meta_model(data_dir: str, workspace: Workspace) -> None:
    """Fit and save the meta-model and a threshold tuned on its out-of-fold probabilities."""
    model, oof_df = fit_meta_model(data_dir, workspace)
    if model is None:
        raise InputError("The second level needs out-of-fold scores for both labels")
    scored_df = oof_df.dropna().withColumn("dataset", lit("train"))
    thresholds = guarded_threshold(scored_df, ["dataset"]).collect()
    workspace.write_json(
        THRESHOLD, thresholds[0].threshold if thresholds else DEFAULT_THRESHOLD
    )


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "manifest_lines")
    parsed_df = materialize(
        parse_lines(lines_df, materialize(summarise_files(lines_df)))
    )
    return parsed_df.filter(isnull("reason")).select(*LINE_KEY, *MANIFEST_COLUMNS)


def apply_saved_scorer(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score every valid delivered line with the models saved by `score_delivered_manifests`.

    The input directory needs only `manifest_lines`. Each line is scored independently, even if its
    ID is duplicated, and its input label is passed through unused. Predicted labels and
    probabilities are written as CSV. Fails if a model artifact is missing, or if the feature names
    or order differ from those saved.
    """
    workspace = Workspace(spark, output_dir)
    scorer_workspace = Workspace(spark, workspace.require(SCORER_PATH))
    store = ModelStore(scorer_workspace, BASE_FAMILY)
    threshold = scorer_workspace.require_json(THRESHOLD)
    meta_model = meta_from_document(scorer_workspace.require_json(META_MODEL_PATH))
    models = {name: store.load(name, store.default_card(name)) for name in META_INPUTS}
    preprocessor, split = store.load_preprocessing(
        store.default_card(MAIN_MODEL)["training"]
    )

    lines_df = replicate_to_splits(
        engineer(_read_valid_lines(spark, data_dir)), [split], False
    )
    base_scores_df = preprocessor.with_features(lines_df, carried=LINE_KEY).withColumns(
        {
            name: training.predict_probability(spark, model)
            for name, model in models.items()
        }
        | {
            f"z_{name}": standardize_column(preprocessor.scales, name)
            for name in ("age", "unit_fare")
        }
    )
    output_cols = (
        LABEL,
        "ticket_frequency",
        "fare_bin",
        "deck",
        "age",
        "z_age",
        "z_unit_fare",
        *models,
    )
    score = meta_score({split: meta_model}).alias("score")
    scored_df = materialize_as_parquet(
        base_scores_df.select(*LINE_KEY, ID, *output_cols, score)
    )
    training.require_score_count(scored_df, scored_df.count())

    predictions_df = scored_df.withColumns(
        {
            "threshold": lit(threshold),
            "prediction": apply_threshold(col("score"), threshold),
        }
    ).withColumnRenamed("score", "probability")
    workspace.write_csv(
        DELIVERY_LABELS_PATH, predictions_df.select(*LINE_KEY, ID, "prediction")
    )
    workspace.write_csv(
        DELIVERY_PROBABILITIES_PATH, predictions_df.select(*LINE_KEY, ID, "probability")
    )
    return predictions_df


def score_delivered_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Fit and save a stacked ensemble, then score deliveries using only its saved artifacts."""
    workspace = Workspace(spark, output_dir)
    with workspace.new_version(SCORER_PATH) as version_dir:
        scorer_workspace = Workspace(spark, version_dir)
        run_concurrently(
            spark,
            lambda: _save_base_models(data_dir, scorer_workspace, effort),
            lambda: _save_meta_model(data_dir, scorer_workspace),
        )
    return apply_saved_scorer(spark, data_dir, workspace.root)
