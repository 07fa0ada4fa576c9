"""Read the corpus tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from foldsafe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels` or `embeddings`, ignoring columns not in the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
