"""Test the prefix encoder against tiktoken, and incremental edits against full re-encoding."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldsafe.llm import jobs
from foldsafe.llm.byte_bpe import ByteBpe, PrefixEncoder
from foldsafe.llm.vocabularies import SPLIT_PATTERN, VocabularyFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_texts,
    write_texts,
)

TEXT_STRATEGY = st.text("  \n\taabethrl's.=-01é日 ", max_size=30) | st.text(
    st.characters(max_codepoint=0x52F), max_size=20
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return VocabularyFile.read(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(vocabulary.ranks())


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary.ranks())


def test_round_trip_matches_tiktoken_ids_and_preserves_text(
    spark, small_dir, tmp_path, library
):
    texts = EDGE_CASE_TEXTS + read_sample_texts(small_dir)

    rows = collect_sorted(jobs.byte_bpe_round_trip(spark, write_texts(tmp_path, texts)))

    for row, text in zip(rows, texts, strict=True):
        ids = library.encode_ordinary(text or "")
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_for_random_texts_and_all_tokens(name):
    ranks = VocabularyFile.read(name).ranks()
    encoder = PrefixEncoder(ranks)
    reference_encoder = make_tiktoken_encoding(ranks)

    def assert_matches_tiktoken(texts):
        expected = [reference_encoder.encode_ordinary(text) for text in texts]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_tiktoken([token.decode(errors="ignore") for token in ranks])
    given_text_lists = given(st.lists(TEXT_STRATEGY, min_size=1))
    settings(max_examples=300, deadline=None, database=None)(
        given_text_lists(assert_matches_tiktoken)
    )()


def test_prefix_table_encodes_every_prefix(encoder, library):
    word = "antidisestablishmentarianismmmmmm"
    prefix_table = encoder.table(word)

    for end in range(len(word) + 1):
        assert encoder.ids(prefix_table[:end]) == library.encode_ordinary(word[:end])


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_incremental_edit_matches_full_reencoding(encoder, prefix, old, new, suffix):
    text, start = prefix + old + suffix, len(prefix)

    edited_table = encoder.edited_table(
        text, encoder.table(text), start, start + len(old), new
    )

    assert edited_table == encoder.table(prefix + new + suffix)


def test_incremental_edit_does_not_recompute_distant_entries(encoder):
    text = "far left words here then the middle and far right words"
    table_with_sentinels = [-1, *encoder.table(text)[1:-1], -2]

    edited_table = encoder.edited_table(text, table_with_sentinels, 29, 35, "centre")

    assert (edited_table[0], edited_table[-1]) == (-1, -2)


def test_prefix_table_column_supports_appends_and_edits(spark, vocabulary, library):
    bpe = ByteBpe.load(spark, vocabulary)
    docs_df = make_documents_df(spark, ["the quick bro", None, ""]).withColumn(
        "fields", lit(1)
    )
    appended_df = bpe.append(
        docs_df.withColumn("prefix_table", bpe.prefix_table("text")), lit("wn ox")
    )
    edited_df = bpe.edit(appended_df, lit(-5), lit(2), lit("é"))

    rows = collect_sorted(edited_df.withColumn("ids", bpe.ids_of_table("prefix_table")))

    assert [row.text for row in rows] == ["ée quick brown ox", "é ox", "é ox"]
    assert all(
        row.ids == library.encode_ordinary(row.text) and row.fields == 1 for row in rows
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [[31373, 995], [], None, [50256], [-1], [1, None]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )

    rows = df.select(ByteBpe.load(spark, vocabulary).decode("ids")).collect()

    assert [value for (value,) in rows] == [b"hello world", b"", b"", None, None, None]
