"""Jobs that apply the corpus operators to the tables in an input directory.

Each job takes a Spark session and a directory containing `documents`, `labels` and `embeddings`.
The two classifiers exclude a fixed fraction of the documents from training and flag them as
`held_out`, so each model can be evaluated directly from its job's output.
"""

import hashlib
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from foldsafe.llm import ragged
from foldsafe.llm.batches import make_struct_array, with_struct_fields
from foldsafe.llm.byte_bpe import ByteBpe
from foldsafe.llm.embedding_dedup import cluster_by_embedding
from foldsafe.llm.fingerprints import fingerprint_text
from foldsafe.llm.jaccard_join import cluster_by_jaccard
from foldsafe.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from foldsafe.llm.packing import assemble_sequences, tokenise_and_split, pack
from foldsafe.llm.secret_scan import KINDS, KNOWN_SHAPES, RANDOM, find_secrets
from foldsafe.llm.surrogates import replace_personal_data
from foldsafe.llm.tables import read_corpus_table
from foldsafe.llm.token_counts import count_tokens
from foldsafe.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from foldsafe.llm.vocabularies import VocabularyFile

COUNTING_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.foldsafe.surrogate.secret"
_DEMO_KEY = "foldsafe trial key"


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(0, 5)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, holding out 20% of the documents."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, holding out 25% of the documents."""
    return fit_language_model(docs.filter(~_is_language_holdout()))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured surrogate key, or warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"Set {SURROGATE_KEY_SETTING} before you publish surrogates", stacklevel=2
        )
    return key or _DEMO_KEY


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece to a 2048-token sequence, replacing its token IDs with a checksum."""
    pieces = tokenise_and_split(
        docs, VocabularyFile.read(PACKING_VOCABULARY, tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after deobfuscating its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the prediction is reliable."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_language(docs, train_language_model(docs)).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "accepted",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over a 4096-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, VocabularyFile.read(COUNTING_VOCABULARY, tokenizer_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Lempel-Ziv phrase fingerprint for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint_text("text").alias("fingerprint"))


def _sha256(values: pa.Array) -> pa.Array:
    digests = [hashlib.sha256(value).hexdigest() for value in ragged.to_pylist(values)]
    return pa.array(digests, pa.string())


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    bpe = ByteBpe.load(spark, VocabularyFile.read(BYTE_VOCABULARY, tokenizer_dir))

    # Compute all three fields in one UDF, since Spark would re-encode the text for each separate UDF.
    def summarise(id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.flatten_values(id_lists)
        return make_struct_array(
            n_tokens=np.diff(bounds),
            ids_sha256=_sha256(
                ragged.from_bytes(ids.astype("<u4"), bounds * 4, pa.binary())
            ),
            decoded_sha256=_sha256(bpe.encoder().decode(id_lists)),
        )

    summary_udf = arrow_udf(
        summarise, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs, summary_udf(bpe.encode("text"))).drop("text")


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count and list each document's secret spans, with a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    }
    return find_secrets(
        docs, VocabularyFile.read(BYTE_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        *[counts[kind] for kind in KNOWN_SHAPES],
        sha2(format_spans(filter_by_kind(*KNOWN_SHAPES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts[RANDOM],
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data (PII) in each document with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymised.withColumn("n_replaced", size("replacements").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of five-word shingles, at a threshold of 0.8."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity, at a threshold of 0.95."""
    return cluster_by_embedding(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into the fewest 2048-token sequences that the search can find."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each sequence with its token IDs and document boundaries."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenise_and_split(
        docs, VocabularyFile.read(PACKING_VOCABULARY, tokenizer_dir)
    )
    return assemble_sequences(pack(pieces))


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        language_predictions,
        token_counts,
        document_fingerprints,
        pseudonymised_documents,
        near_duplicate_documents,
        byte_bpe_round_trip,
        secret_spans,
        near_duplicate_embeddings,
        packed_pieces,
        training_sequences,
    )
}
