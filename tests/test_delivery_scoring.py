"""Tests for scoring delivered manifest lines with saved models."""

import numpy as np
import pandas as pd
import pytest

from foldsafe.errors import InputError
from foldsafe.models.recipes import TrainingBudget
from foldsafe.operators.csv_lines import LINE_KEY
from foldsafe.plans import features, imputation, intake, release
from foldsafe.plans.release import scoring
from foldsafe.sources.schemas import CSV_HEADERS
from foldsafe.sources.workspace import Workspace
from tests.brute_force import auc, fit_logistic, table
from tests.made_up import read_rows, write_table, write_tables


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("scorer"))


@pytest.fixture(scope="module")
def scored(spark, small_dir, output_dir):
    df = release.score_delivered_manifests(
        spark, small_dir, output_dir, TrainingBudget(max_trees=24)
    )
    return df.toPandas().set_index(LINE_KEY).sort_index()


def test_delivered_lines_get_same_features_as_test_passengers(
    spark, small_dir, tmp_path, scored
):
    lines = (
        intake.ingest_manifest_files(spark, small_dir)
        .sort(*LINE_KEY)
        .toArrow()
        .to_pylist()
    )
    test = [
        line | {"passenger_id": passenger_id} for passenger_id, line in enumerate(lines)
    ]
    train = read_rows(small_dir, "train_passengers")
    data_dir = write_tables(tmp_path, train_passengers=train, test_passengers=test)

    group_features = features.frozen_group_features(spark, data_dir).toPandas()
    rows = group_features.merge(
        imputation.impute_age_bayesian_ridge(spark, data_dir).toPandas()
    )
    is_train = rows.dataset == "train"
    for name in ("age", "unit_fare"):
        filled = rows[name].fillna(rows[name][is_train].median())
        rows[f"z_{name}"] = (filled - filled[is_train].mean()) / filled[is_train].std(
            ddof=0
        )

    columns = ["ticket_frequency", "fare_bin", "deck", "age", "z_age", "z_unit_fare"]
    expected = rows[~is_train].sort_values("passenger_id").set_index(scored.index)
    pd.testing.assert_frame_equal(scored[columns], expected[columns])
    labelled = scored.assign(female=[line["sex"] == "female" for line in lines])
    assert auc(labelled.survived, labelled.probability) > auc(
        labelled.survived, labelled.female
    )


def test_scores_lines_independently_without_training_data(
    spark, small_dir, tmp_path, output_dir, scored
):
    delivery_id = scored.index[0][0]
    lines = [
        line
        for line in read_rows(small_dir, "manifest_lines")
        if line["delivery_id"] == delivery_id
    ]
    # A synthetic passenger, delivered twice, with values unseen in training.
    raw_lines = [
        ",".join(CSV_HEADERS["test"]),
        *['7,2,"Unheard, Dame. Of",other,,0,0,ZZ 0,,9,X'] * 2,
    ]
    new_lines = [
        {
            "delivery_id": -1,
            "file_name": "test.csv",
            "line_no": line_no,
            "raw_line": raw_line,
        }
        for line_no, raw_line in enumerate(raw_lines, 1)
    ]
    write_table(
        tmp_path / "manifest_lines.parquet", "manifest_lines", lines + new_lines
    )

    rescored = release.apply_saved_scorer(spark, str(tmp_path), output_dir).toPandas()

    rescored = rescored.set_index(LINE_KEY).sort_index()
    pd.testing.assert_frame_equal(rescored.loc[delivery_id], scored.loc[delivery_id])
    assert list(rescored.loc[-1].passenger_id) == [7, 7]
    assert rescored.loc[-1].probability.between(0, 1).all()


def test_scoring_rejects_mismatched_feature_columns(
    spark, small_dir, output_dir, scored, monkeypatch
):
    engineer = scoring.engineer
    monkeypatch.setattr(
        scoring, "engineer", lambda lines: engineer(lines).drop("is_mother")
    )

    with pytest.raises(InputError, match="Feature columns differ"):
        release.apply_saved_scorer(spark, small_dir, output_dir)


def test_scoring_fails_when_saved_model_is_missing(spark, small_dir, workspace):
    with pytest.raises(InputError, match="no complete output"):
        release.apply_saved_scorer(spark, small_dir, workspace.root)
    with workspace.new_version(scoring.SCORER_PATH) as version_dir:
        Workspace(spark, version_dir).write_json(scoring.THRESHOLD, 0.5)
    with pytest.raises(InputError, match="models/meta"):
        release.apply_saved_scorer(spark, small_dir, workspace.root)
