"""Test fingerprint similarity against the exact Jaccard similarity of LZ phrase sets."""

import random

import pytest

from foldsafe.llm.fingerprints import (
    fingerprint_text,
    fingerprint_similarity,
    extract_lz_phrases,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint_text("a"), fingerprint_text("b"))
        ).collect()
    ]


def test_lz_phrases_extend_earlier_phrases():
    assert extract_lz_phrases("abababaab") == {"a", "b", "ab", "aba"}


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [("abababa", "aabab"), ("abc", "xyz"), (None, ""), ("", "a")]

    assert compute_similarities(spark, pairs) == [0.5, 0.0, 1.0, 0.0]


def test_similarity_approximates_jaccard_and_decreases_with_edit_size(spark):
    rng = random.Random(0)
    text = generate_text(rng, 2000)
    other_text = generate_text(rng, 2000, "bb")
    variants = [
        text[: len(text) - n_replaced] + other_text[:n_replaced]
        for n_replaced in (0, 2000, 6000, 11_000)
    ]

    actual = compute_similarities(spark, [(text, variant) for variant in variants])

    phrases = extract_lz_phrases(text)
    expected = [
        len(phrases & extract_lz_phrases(variant))
        / len(phrases | extract_lz_phrases(variant))
        for variant in variants
    ]
    assert actual == pytest.approx(expected, abs=0.08) and actual == sorted(
        actual, reverse=True
    )


def test_edge_case_fingerprints_are_bounded_and_deterministic(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).repartition(3)

    fingerprints = [
        row.print
        for row in collect_sorted(docs_df.withColumn("print", fingerprint_text("text")))
    ]

    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert fingerprints[:2] == ["", ""] and max(map(len, fingerprints)) < 1400
    assert make_documents_df(spark, []).select(fingerprint_text("text")).collect() == []
