"""Exact token counts, computed in Arrow UDFs without sending token IDs back to Spark."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, zeroifnull

from foldsafe.llm.batches import cache_per_worker, make_text_udf
from foldsafe.llm.segments import SegmentCache
from foldsafe.llm.vocabularies import LibraryTokenizer, VocabularyFile


class _TokenCounter:
    def __init__(self, vocabulary: VocabularyFile):
        self._tokenizer = LibraryTokenizer(vocabulary)
        self._lengths = SegmentCache(
            lambda uncached: map(len, self._tokenizer.encode(uncached)), pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        segments = self._tokenizer.cut(texts)
        return pa.array(segments.total(self._lengths(segments.distinct).to_numpy()))


def count_tokens(
    docs: DataFrame, vocabulary: VocabularyFile, limit: int = 4096, text: str = "text"
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit`, which is true when `n_tokens` exceeds `limit`.

    The count matches the tokenizer library's count for the whole text, without special tokens.
    Batches are balanced by bytes, not rows. Texts are split at boundaries that no token crosses,
    so long texts are not tokenized in one piece, and each batch's distinct segments are encoded
    together. No shuffle is required.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows get identical counts, and
    empty input yields empty output. Existing columns with the output names are overwritten.
    """
    get_counter = cache_per_worker(docs.sparkSession, lambda: _TokenCounter(vocabulary))
    n_tokens = make_text_udf(lambda texts: get_counter().count(texts), "long")(text)
    n_bytes = zeroifnull(octet_length(text)).cast("long")
    with_counts = docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
