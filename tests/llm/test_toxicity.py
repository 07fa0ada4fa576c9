"""Test deobfuscation and toxicity scoring. The insults and obfuscated spellings are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldsafe.llm import deobfuscation, jobs, ragged
from foldsafe.llm.deobfuscation import BOUNDARY, N_STATES, N_SYMBOLS, deobfuscate
from foldsafe.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.brute_force import auc, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    write_corpus,
)

INSULTS = ["idiot", "stupid", "worthless", "pathetic", "loser"]
OBFUSCATED_SPELLINGS = {
    "1d10t": "idiot",
    "i d i o t,": "idiot,",
    "IDIOOOOOT": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stuupid": "stupid",
    "w0rthle$$": "worthless",
    "p a t h e t i c": "pathetic",
    "l 0 s 3 r": "loser",
    "l*ser": "loser",
    "w0r7hl355": "worthless",
    "Id iot": "idiot",
    "pat het ic.": "pathetic.",
    "s  t  u  p  i  d": "stupid",
    "lloosseerr": "loser",
    "lo​sеr!": "loser!",
}


def generate_labelled_texts():
    rng = random.Random(0)
    for i in range(400):
        is_toxic = i % 4 == 0
        keywords = rng.sample(INSULTS, 2) if is_toxic else ["well", "good"]
        yield " ".join(
            [generate_text(rng, 20), *keywords, generate_text(rng, 20, "bb")]
        ), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(), strict=True)
    rows = [*enumerate(labels), (0, 1), (None, 1), (1, None), (400, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    return fit_toxicity_model(make_documents_df(spark, [*texts, None]), labels)


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = ["well, good!! 2024 (ka) 3.14\n  kaki-tuna", "ломира ска", ""]
    texts = [f"kata {spelling} nami" for spelling in OBFUSCATED_SPELLINGS] + plain_texts

    actual = deobfuscate(model.characters, pa.array(texts)).to_pylist()

    assert (
        actual
        == [f"kata {word} nami" for word in OBFUSCATED_SPELLINGS.values()] + plain_texts
    )


def test_wider_gap_separates_letter_spaced_words(model):
    actual = deobfuscate(model.characters, pa.array(["s t u p i d  l o s e r"]))

    assert actual.to_pylist() == ["stupid  loser"]


def test_batched_deobfuscation_matches_per_row_results(model):
    rng = random.Random(2)
    texts = ["id", " iot", "i d", " i o t", "l", "o s"]
    texts += [
        "".join(rng.choices("iidoott1.-   ", k=rng.randint(0, 9))) for _ in range(300)
    ]

    expected = [
        deobfuscate(model.characters, pa.array([text]))[0].as_py() for text in texts
    ]

    assert deobfuscate(model.characters, pa.array(texts)).to_pylist() == expected


def test_accents_and_unicode_variants_do_not_change_score(model):
    texts = pa.array(
        [f"kata {word} nami" for word in ("idiot", "ídíót", "ＩＤＩＯＴ", "𝐈𝐝𝐢𝐨𝐭")]
    )

    ascii_score, *variant_scores = model.scorer.score(
        deobfuscate(model.characters, texts)
    ).to_pylist()

    assert (
        variant_scores == [ascii_score] * 3
        and ascii_score > model.scorer.score(pa.array(["kata"]))[0].as_py()
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(1)
    chunks = ["".join(rng.choices("idotl10$.", k=rng.randint(1, 7))) for _ in range(60)]
    code_points, bounds = ragged.to_code_points(pa.array(chunks))
    lattice = deobfuscation._build_lattice(code_points, bounds)
    best_arcs = np.empty(len(code_points), int)

    deobfuscation._viterbi(model.characters, lattice, bounds, best_arcs)

    def compute_cost(path):
        emitted_symbols = [
            lattice.symbol[arc]
            for arc in path
            if lattice.point[arc] != deobfuscation._EPSILON
        ]
        total = sum(float(lattice.cost[arc]) for arc in path)
        state = 0
        for symbol in [*emitted_symbols, BOUNDARY]:
            total += float(model.characters.costs[state * N_SYMBOLS + symbol])
            state = 0 if symbol == BOUNDARY else (state * N_SYMBOLS + symbol) % N_STATES
        return total

    for start, stop in zip(bounds, bounds[1:]):
        paths = product(
            *[range(*lattice.bounds[pos : pos + 2]) for pos in range(start, stop)]
        )
        assert compute_cost(best_arcs[start:stop]) == pytest.approx(
            min(map(compute_cost, paths)), abs=1e-3
        )


def test_flags_obfuscated_insults_but_not_edge_case_texts(spark, model):
    texts = [
        f"kata {spelling} nami {spelling} ber" for spelling in OBFUSCATED_SPELLINGS
    ] + EDGE_CASE_TEXTS
    docs_df = make_documents_df(spark, texts).withColumn("score", lit("other"))

    actual = collect_sorted(score_toxicity(docs_df, model))

    assert [row.predicted for row in actual] == [1] * len(OBFUSCATED_SPELLINGS) + [
        0
    ] * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        collect_sorted(drop_toxic(docs_df, model))
        == collect_sorted(docs_df)[len(OBFUSCATED_SPELLINGS) :]
    )


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, medium_dir):
    scores_pdf = (
        jobs.toxicity_scores(spark, medium_dir)
        .toPandas()
        .merge(table(medium_dir, "labels"))
    )

    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert auc(held_out_pdf.toxic, held_out_pdf.score) > 0.9
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(), strict=True)
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    baseline_rows = collect_sorted(
        jobs.toxicity_scores(spark, write_corpus(tmp_path, documents))
    )
    held_out_labels = [
        (row.doc_id, None, labels[row.doc_id]) for row in baseline_rows if row.held_out
    ]

    assert held_out_labels and {round(row.score, 6) for row in baseline_rows} == {
        0.333333
    }
    labelled_dir = write_corpus(tmp_path, documents, held_out_labels)
    assert collect_sorted(jobs.toxicity_scores(spark, labelled_dir)) == baseline_rows
