"""Test sequence packing: tokenization, sequence layout and the bin-packing search."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldsafe.errors import InputError
from foldsafe.llm import jobs, packing
from foldsafe.llm.bin_search import best_fit_decreasing, improve_by_swaps
from foldsafe.llm.vocabularies import VocabularyFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    write_texts,
)


@pytest.fixture(scope="module")
def encode():
    vocabulary = VocabularyFile.read(jobs.PACKING_VOCABULARY)
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def validate_sequence_lengths(rows):
    """Assert that sequences have no gaps or overlaps and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_job_packs_all_pieces_with_near_optimal_sequence_count(
    spark, medium_dir, tmp_path, encode
):
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, *read_sample_texts(medium_dir)]

    actual = jobs.packed_pieces(spark, write_texts(tmp_path, texts)).collect()

    expected = []
    for doc_id, token_ids in enumerate(map(encode, texts)):
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, piece_index, start, len(piece), checksum))
    sequence_lengths = validate_sequence_lengths(actual)
    assert sorted(row[:5] for row in actual) == expected
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
    )


def test_swaps_reduce_best_fit_bin_count():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(sizes, 10)

    assert (
        len(set(initial_bins)),
        len(set(improve_by_swaps(sizes, initial_bins, 10))),
    ) == (3, 2)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_swaps_never_exceed_capacity_or_worsen_packing(sizes):
    sizes = np.array(sizes)
    initial_bins = best_fit_decreasing(sizes, 50)

    improved_bins = improve_by_swaps(sizes, initial_bins, 50)

    loads_before = np.bincount(initial_bins, sizes)
    loads_after = np.bincount(improved_bins, sizes)
    assert (
        max(loads_before.max(), loads_after.max()) <= 50
        and (loads_after**2).sum() >= (loads_before**2).sum()
    )
    assert np.count_nonzero(loads_after) <= len(loads_before)


def test_sharding_skewed_input_adds_little_packing_overhead(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 200)
    lengths = np.random.default_rng(0).integers(1, 70, 2000).tolist()
    rows = [*enumerate(lengths), *[(7, 23)] * 1000, (None, 5)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long")
    conflicting_df = pieces_df.withColumns(
        {name: lit("mine") for name in ("row", "rank", "offset")}
    )

    actual = packing.pack(conflicting_df, capacity=100).collect()

    sequence_lengths = validate_sequence_lengths(actual)
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, "mine", "mine") for row in rows
    )
    unsharded_bins = best_fit_decreasing(np.array([length for _, length in rows]), 100)
    assert (
        max(sequence_lengths) == 100
        and len(sequence_lengths) <= len(set(unsharded_bins)) * 1.005
    )


def test_assembled_sequences_contain_document_tokens(spark, encode):
    texts = ["one two three", "four", None, "five six"]
    vocabulary = VocabularyFile.read(jobs.PACKING_VOCABULARY)
    pieces_df = packing.tokenise_and_split(
        make_documents_df(spark, texts), vocabulary, capacity=5
    )

    actual = packing.assemble_sequences(packing.pack(pieces_df, capacity=5)).collect()

    assert sorted(sorted(row.doc_ids) for row in actual) == [[0, 2], [1, 3]]
    for row in actual:
        expected = [token for doc_id in row.doc_ids for token in encode(texts[doc_id])]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected


def test_oversized_or_null_length_pieces_raise_input_error(spark):
    with pytest.raises(InputError, match="2 pieces"):
        packing.pack(
            spark.createDataFrame([(1, 11), (2, None)], "doc_id long, length long"), 10
        )
