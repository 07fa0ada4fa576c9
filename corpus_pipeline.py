"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input directory. All stages
but the last preserve the input columns. Null and empty texts are dropped by the language stage,
duplicate rows are dropped by the near-duplicate stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foldsafe.llm import jobs
from foldsafe.llm.jaccard_join import drop_near_duplicates
from foldsafe.llm.language_id import drop_unidentified
from foldsafe.llm.surrogates import pseudonymise
from foldsafe.llm.tables import read_corpus_table
from foldsafe.llm.toxicity import drop_toxic
from foldsafe.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the input `labels` table."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages."""
    return drop_unidentified(docs, jobs.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    pseudonymised_df = pseudonymise(docs, jobs.get_surrogate_key(spark))
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token sequences."""
    return jobs.packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("jaccard_join", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
