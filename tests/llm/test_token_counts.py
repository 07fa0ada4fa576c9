"""Test token counts against the reference tokenizer libraries."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from foldsafe.errors import InputError
from foldsafe.llm import jobs, ragged
from foldsafe.llm.token_counts import count_tokens
from foldsafe.llm.vocabularies import LibraryTokenizer, VocabularyFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_sample_texts,
    write_texts,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


def load_reference_encoder(vocabulary):
    if vocabulary.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        ).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_job_counts_match_reference_tokenizer(spark, small_dir, tmp_path):
    texts = EDGE_CASE_TEXTS + read_sample_texts(small_dir)
    encode = load_reference_encoder(VocabularyFile.read(jobs.COUNTING_VOCABULARY))

    actual = collect_sorted(jobs.token_counts(spark, write_texts(tmp_path, texts)))

    expected_counts = [
        (len((text or "").encode()), len(encode(text or ""))) for text in texts
    ]
    assert [row[1:] for row in actual] == [
        (*counts, counts[1] > 4096) for counts in expected_counts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_text_preserves_token_ids(name):
    vocabulary = VocabularyFile.read(name)
    tokenizer = LibraryTokenizer(vocabulary)
    encode = load_reference_encoder(vocabulary)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text("  \n\r\tab's.,<|_1▁  ́é日", max_size=14), min_size=1))
    def assert_token_ids_match(texts):
        segments = tokenizer.cut(pa.array(texts))
        token_ids = list(tokenizer.encode(ragged.to_pylist(segments.distinct)))
        for text, start, stop in zip(texts, segments.bounds, segments.bounds[1:]):
            assert [
                token_id
                for code in segments.codes[start:stop]
                for token_id in token_ids[code]
            ] == encode(text)

    assert b" " in tokenizer.separators
    assert_token_ids_match()


def test_context_dependent_normalizer_disables_splitting():
    tokenizer = tokenizers.Tokenizer.from_buffer(
        VocabularyFile.read(TOKENIZER_FILES[2]).content
    )
    tokenizer.normalizer = tokenizers.normalizers.Strip()

    assert (
        LibraryTokenizer(
            VocabularyFile(".json", tokenizer.to_str().encode())
        ).separators
        == b""
    )


def test_batches_are_balanced_by_bytes():
    bounds = ragged.lengths_to_bounds([3, 3, 3, 50, 0, 4, 4, 4])

    assert list(ragged.iter_row_ranges(bounds, 9)) == [(0, 3), (3, 4), (4, 7), (7, 8)]


def test_overwrites_conflicting_columns_and_counts_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        unhex(lit("61ff")).cast("string").alias("text"),
        *[lit("old").alias(name) for name in ("n_tokens", "over_limit", "kept.as is")],
    )

    row = (
        count_tokens(docs_df, VocabularyFile.read(TOKENIZER_FILES[0]), limit=1)
        .drop("text")
        .first()
    )

    assert row.asDict() == {
        "n_tokens": 2,
        "over_limit": True,
        "kept.as is": "old",
        "n_bytes": 2,
    }


def test_missing_tokenizer_raises_input_error(tmp_path):
    with pytest.raises(InputError, match="No tokenizer file"):
        VocabularyFile.read(TOKENIZER_FILES[0], str(tmp_path))
