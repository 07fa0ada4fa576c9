"""Test the corpus pipeline on synthetic documents, and every job on empty tables."""

import random

import pytest

import corpus_pipeline
from foldsafe.llm import jobs
from foldsafe.llm.tables import read_corpus_table
from foldsafe.sources.scratch import materialize_as_parquet
from tests.llm.corpus import generate_text, write_corpus

pytestmark = pytest.mark.filterwarnings("ignore:Set spark.foldsafe.surrogate.secret")


def test_each_stage_filters_or_rewrites_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = ["aa", "bb"] * 60
    texts = [generate_text(rng, 80, language) for language in languages]
    texts[90:] = [f"{text} idiot loser idiot" for text in texts[90:]]
    texts[1] += " jo@example.org"
    texts += [None, "12345 678", texts[0], texts[2] + " kata"]
    languages += [None, "aa", "aa", "aa"]
    documents = [
        (doc_id, text, languages[doc_id], None, None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, None, int(doc_id >= 90)) for doc_id in range(115)]
    data_dir = write_corpus(tmp_path, [*documents, documents[3]], labels)

    docs_df = read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))

    clean_ids = list(range(90))
    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        sorted([*clean_ids, 3, 120, 121, 122, 123]),
        sorted([*clean_ids, 3, 122, 123]),
        *[clean_ids] * 3,
    ]
    assert [
        row.doc_id for row in stage_outputs[3] if row.text != texts[row.doc_id]
    ] == [1]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])


@pytest.mark.parametrize("job", [corpus_pipeline.run, *jobs.JOBS.values()])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
