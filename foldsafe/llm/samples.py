"""Sample labelled texts for classifier training, subject to row and byte limits."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, try_element_at, xxhash64

from foldsafe.errors import InputError
from foldsafe.functions.literals import map_literal
from foldsafe.llm import ragged
from foldsafe.llm.batches import clean_texts
from foldsafe.llm.segments import Segments, split_words
from foldsafe.sources.scratch import materialize
from foldsafe.sources.small import create_local_df

MAX_CLASSES = 1000
BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their `labels`, encoded as indices into the sorted `classes`.

    `class_sizes` holds the number of distinct texts per class in the full dataset, before sampling.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list[str]
    class_sizes: np.ndarray

    def words(
        self, preprocess: Callable[[pa.Array], pa.Array] = clean_texts
    ) -> Segments:
        """Preprocess the texts and apply `split_words`, in batches to limit memory use."""
        ranges = ragged.iter_row_ranges(
            ragged.flatten_bytes(self.texts)[1], BATCH_BYTES
        )
        batches = [
            split_words(preprocess(self.texts[start:stop])) for start, stop in ranges
        ]
        if not batches:
            return split_words(self.texts)
        encoded = pa.concat_arrays(
            [batch.distinct for batch in batches]
        ).dictionary_encode()
        offsets = ragged.lengths_to_bounds([len(batch.distinct) for batch in batches])
        codes = [
            encoded.indices[offset:].to_numpy()[batch.codes]
            for offset, batch in zip(offsets, batches)
        ]
        lengths = np.concatenate([np.diff(batch.bounds) for batch in batches])
        return Segments(
            encoded.dictionary, np.concatenate(codes), ragged.lengths_to_bounds(lengths)
        )


def draw_balanced_sample(
    docs: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> Sample:
    """Draw a roughly class-balanced sample of distinct texts within `max_rows` and `max_bytes`.

    `label` is a column of `docs` or, if given, of `labels`, which is joined on `doc_id`. Sampling is
    based on a hash of the text, so it is independent of ids and partitioning, duplicates count
    once, and only the sampled texts are shuffled. Rows without a label or text are dropped. Texts
    are never truncated: any text that would push the total over `max_bytes` is skipped.
    """
    key = xxhash64("text").alias("key")
    label_col = col(label).cast("string").alias("label")
    metadata_cols = [key, octet_length("text").alias("n_bytes")]
    if labels is None:
        examples = docs.select(*metadata_cols, label_col)
    else:
        doc_labels = labels.select("doc_id", label_col).distinct()
        examples = (
            docs.select(*metadata_cols, "doc_id")
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
    examples = materialize(
        examples.filter("label IS NOT NULL AND n_bytes > 0").distinct()
    )
    counts = dict(examples.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise InputError(f"{label} has more than {MAX_CLASSES} values")
    classes = sorted(counts)

    class_size = try_element_at(map_literal(counts, "string", "long"), "label")
    rank_in_class = (col("key") / 2.0**64 + 0.5) * class_size
    selected, remaining_bytes = [], max_bytes
    for example in (
        examples.orderBy(rank_in_class, "key", "label").limit(max_rows).collect()
    ):
        if example.n_bytes <= remaining_bytes:
            selected.append(example)
            remaining_bytes -= example.n_bytes
    selected.sort()

    selected_keys = create_local_df(
        docs.sparkSession, [(example.key,) for example in selected], "key long"
    )
    sampled = docs.select(key, "text").join(
        broadcast(selected_keys), "key", "left_semi"
    )
    sampled = sampled.distinct().toArrow()
    indices = pc.index_in(
        pa.array([example.key for example in selected], pa.int64()), sampled["key"]
    )
    return Sample(
        clean_texts(sampled["text"].take(indices).combine_chunks()),
        np.array([classes.index(example.label) for example in selected], int),
        classes,
        np.array([counts[value] for value in classes], int),
    )
