"""Per-passenger and global feature attribution for boosted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from foldsafe.functions.numbers import correlation
from foldsafe.functions.passengers import TITLE_CODES
from foldsafe.functions.scores import apply_threshold
from foldsafe.models import training
from foldsafe.models.contributions import Explainer
from foldsafe.models.ensembles import grow_ensembles
from foldsafe.models.matrix import Matrix
from foldsafe.models.plain_inputs import BASIC_FEATURES, plain_matrix
from foldsafe.models.recipes import FULL_BUDGET, BoostingConfig, TrainingBudget
from foldsafe.models.store import ModelStore, load_model, save_model
from foldsafe.operators.engineering import engineer
from foldsafe.operators.error_analysis import compute_error_rates, is_error
from foldsafe.operators.importances import EXPECTED_FEATURES, N_TOP_FEATURES
from foldsafe.operators.splits import SINGLE_SPLIT, Packed, make_train_test_split
from foldsafe.plans.imputation.clean_tables import clean_tables
from foldsafe.plans.training.selection import CANDIDATE_FAMILY
from foldsafe.settings import ID, MAIN_MODEL, SEED
from foldsafe.sources.scratch import materialize_as_parquet
from foldsafe.sources.small import create_local_df
from foldsafe.sources.tables import read_pooled, read_test, read_train
from foldsafe.sources.workspace import Workspace

EXPLAINED_MODEL_PATH = "models/explained"
INTERPRETATION_PATH = "reports/interpretation"
MISCLASSIFIED_PATH = "reports/misclassified_in_sample"

INTERPRETED_FEATURES = (
    *BASIC_FEATURES,
    "title",
    "deck",
    "family_size",
    "is_alone",
    "is_mother",
)
N_RANKED_FEATURES = 10

# Disable row subsampling so that each tree's node sizes reflect the full training set.
_EXPLAINED_MODEL_CONFIG = BoostingConfig(row_share=1.0, feature_share=0.7)


def _fit_and_reload(
    matrix: Matrix, workspace: Workspace, effort: TrainingBudget
) -> Explainer:
    model_configs = {MAIN_MODEL: effort.sized(_EXPLAINED_MODEL_CONFIG)}
    seeds = {SINGLE_SPLIT: SEED}
    _, models = grow_ensembles(
        matrix, training.build_fit_configs(model_configs, seeds), keep=seeds
    )
    with workspace.new_version(EXPLAINED_MODEL_PATH) as version_dir:
        save_model(
            workspace.spark,
            models[SINGLE_SPLIT, MAIN_MODEL],
            f"{version_dir}/model.npz",
        )
    return Explainer.of(load_model(workspace.spark, f"{version_dir}/model.npz"))


def explain_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Explain every test prediction of the main model saved by `train_and_select_model`.

    No model is trained, so the input directory does not need a train manifest.
    """
    store = ModelStore(Workspace(spark, output_dir), CANDIDATE_FAMILY)
    model_card = store.default_card(MAIN_MODEL)
    matrix = store.prepare(engineer(read_test(spark, data_dir)), model_card["training"])
    (layout,), explainer = matrix.layouts.values(), Explainer.of(
        store.load(MAIN_MODEL, model_card)
    )
    return explainer.explain(matrix.rows, layout.names).select(
        ID,
        "feature",
        "contribution",
        lit(explainer.base_value).alias("base_value"),
        "log_odds",
    )


def passenger_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Decompose every test prediction into a base value plus one contribution per feature."""
    matrix = plain_matrix(
        Packed.singly(make_train_test_split(read_pooled(spark, data_dir))),
        BASIC_FEATURES,
    )
    explainer = _fit_and_reload(matrix, Workspace(spark, output_dir), effort)
    return explainer.explain(matrix.held_out(SINGLE_SPLIT), BASIC_FEATURES).select(
        ID,
        "feature",
        "contribution",
        lit(explainer.base_value).alias("base_value"),
        "log_odds",
    )


def contribution_dependence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Aggregate contributions by feature and feature value over the training set.

    Categorical values appear as their codes. A wide range at one value suggests a feature interaction.
    """
    train_df = engineer(read_train(spark, data_dir)).withColumn("dataset", lit("train"))
    matrix = plain_matrix(
        Packed.singly(make_train_test_split(train_df)), INTERPRETED_FEATURES
    )
    explainer = _fit_and_reload(matrix, Workspace(spark, output_dir), effort)
    return (
        explainer.explain(matrix.rows, INTERPRETED_FEATURES)
        .groupBy("feature", "value")
        .agg(
            count("*").alias("n_rows"),
            avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
        )
    )


def _rank_feature_contributions(contributions_df: DataFrame) -> list[Row]:
    """Return per-feature statistics, sorted by mean absolute contribution in descending order."""
    value = col("value")
    contribution = col("contribution")
    effects = contributions_df.groupBy("feature").agg(
        avg(F.abs(contribution)).alias("strength"),
        avg(when(value == 1, contribution)).alias("when_set"),
        avg(when(value == TITLE_CODES["Mr"], contribution)).alias("when_mr"),
        correlation(value, contribution).alias("direction"),
    )
    return sorted(effects.collect(), key=lambda row: (-row.strength, row.feature))


def _run_sanity_checks(
    ranked_features: Sequence[Row],
) -> dict[str, tuple[float | None, bool]]:
    """Return the measured value and pass/fail result of each sanity check."""
    effects_by_feature = {row.feature: row for row in ranked_features}
    top_features = [row.feature for row in ranked_features[:N_TOP_FEATURES]]

    def check_sign(
        value: float | None, expected_sign: int
    ) -> tuple[float | None, bool]:
        return value, value is not None and expected_sign * value > 0

    return {
        "expected_features": check_sign(
            sum(name in top_features for name in EXPECTED_FEATURES), 1
        ),
        "id_not_high": (top_features.count(ID), ID not in top_features),
        "female_effect": check_sign(effects_by_feature["sex"].when_set, 1),
        "mr_effect": check_sign(effects_by_feature["title"].when_mr, -1),
        "class_effect": check_sign(effects_by_feature["pclass"].direction, -1),
    }


def _report_errors(
    train_df: DataFrame, scores_df: DataFrame, workspace: Workspace
) -> dict:
    """Count and write the misclassified rows, and compute error rates by segment.

    Only the predictions are materialized, so each step reads just the passenger columns it needs.
    """
    predictions_df = materialize_as_parquet(
        scores_df.select(ID, apply_threshold(col("score")).alias("prediction"))
    )
    joined_df = train_df.join(predictions_df, ID)
    misclassified_df = joined_df.filter(is_error())
    return {
        "count": misclassified_df.count(),
        "path": workspace.write_csv(MISCLASSIFIED_PATH, misclassified_df),
        "rates": workspace.embed(
            f"{INTERPRETATION_PATH}_error_rates", compute_error_rates(joined_df)
        ),
    }


def interpret_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: TrainingBudget = FULL_BUDGET,
) -> DataFrame:
    """Fit and save a boosted model, then report its top features, sanity checks and errors."""
    workspace = Workspace(spark, output_dir)
    train_df, _ = clean_tables(data_dir, workspace)
    split_df = make_train_test_split(train_df.withColumn("dataset", lit("train")))
    matrix = plain_matrix(Packed.singly(split_df), INTERPRETED_FEATURES)
    explainer = _fit_and_reload(matrix, workspace, effort)
    ranked = _rank_feature_contributions(
        explainer.explain(matrix.rows, INTERPRETED_FEATURES)
    )
    top_features = {row.feature: row.strength for row in ranked[:N_RANKED_FEATURES]}
    checks = _run_sanity_checks(ranked)

    errors = _report_errors(
        train_df, training.score_rows(matrix.rows, explainer.model), workspace
    )
    check_results = {
        name: {"amount": value, "passed": passed}
        for name, (value, passed) in checks.items()
    }
    workspace.write_json(
        INTERPRETATION_PATH,
        {"top_features": top_features, "sanity": check_results, "errors": errors},
    )

    report_rows = [
        *[
            ("top_feature", rank, *entry, None)
            for rank, entry in enumerate(top_features.items(), 1)
        ],
        *[("sanity", rank, name, *checks[name]) for rank, name in enumerate(checks, 1)],
        ("errors", 1, "misclassified", errors["count"], None),
    ]
    schema = (
        "section string, rank_no int, subject string, amount double, passed boolean"
    )
    return create_local_df(spark, report_rows, schema)
