"""Test language identification on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldsafe.llm import jobs
from foldsafe.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from foldsafe.llm.samples import draw_balanced_sample
from tests.brute_force import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    languages = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 20
    rows = [(generate_text(rng, 150, language), language) for language in languages]
    edge_case_rows = [(None, "aa"), ("", "bb"), ("kata", None), rows[0], rows[0]]
    return spark.createDataFrame(rows + edge_case_rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions_df = jobs.language_predictions(spark, medium_dir).toPandas()

    held_out_df = predictions_df[predictions_df.held_out].merge(
        table(medium_dir, "documents")
    )
    assert len(held_out_df) == pytest.approx(len(predictions_df) / 4, rel=0.2)
    assert (
        held_out_df.lang_pred == held_out_df.lang
    ).mean() > 0.98 and held_out_df.accepted.mean() > 0.99


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = ①́",
        "日本語のテキスト",
        "kata nimu tuki",
        "KEITUNG, pfach!",
    ]
    docs_df = make_documents_df(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "score", lit("other")
    )

    predictions = collect_sorted(identify_language(docs_df, model))

    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in SYLLABLES and [
        row.lang_pred for row in predictions[4:6]
    ] == ["aa", "bb"]
    assert [row.accepted for row in predictions[:6]] == [False] * 4 + [True] * 2
    accepted_rows = [
        (row.doc_id, row.score)
        for row in collect_sorted(drop_unidentified(docs_df, model))
    ]
    assert accepted_rows == [
        (row.doc_id, "other") for row in predictions if row.accepted
    ]


def test_prediction_uses_full_text(model):
    rng = random.Random(1)
    text = generate_text(rng, 3000, "aa") + " " + generate_text(rng, 20_000, "bb")

    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "bb"


def test_single_word_scores_are_calibrated(spark, medium_dir):
    docs_df = table(medium_dir, "documents")
    model = fit_language_model(spark.createDataFrame(docs_df[:700]))
    words_df = docs_df[700:].assign(text=lambda df: df.text.str.split()).explode("text")
    words_df = words_df.groupby("lang").sample(2000, random_state=0)

    predictions = model.predict(pa.array(words_df.text.tolist()))

    is_correct = np.array(predictions.field("lang_pred")) == words_df.lang.to_numpy()
    assert predictions.field("score").to_numpy().mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct[np.array(predictions.field("accepted"))].mean() > is_correct.mean()
    )


def test_model_fit_without_labels_predicts_undetermined(examples):
    model = fit_language_model(examples.where("lang IS NULL"))

    assert (
        identify_language(examples, model)
        .where("lang_pred != 'und' OR accepted")
        .isEmpty()
    )


def test_sample_is_balanced_bounded_and_independent_of_partitioning(examples):
    sample = draw_balanced_sample(examples, "lang", max_rows=45, max_bytes=10**6)
    repartitioned_sample = draw_balanced_sample(
        examples.repartition(5), "lang", max_rows=45, max_bytes=10**6
    )
    byte_limited_sample = draw_balanced_sample(
        examples, "lang", max_rows=45, max_bytes=9000
    )

    assert len(sample.texts) == 45 and np.bincount(sample.labels).min() >= 8
    assert sample.texts == repartitioned_sample.texts and list(sample.class_sizes) == [
        200,
        40,
        20,
    ]
    assert (
        7000
        < sum(len(text.encode()) for text in byte_limited_sample.texts.to_pylist())
        <= 9000
    )
