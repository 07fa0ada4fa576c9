"""Predictions stored as arrays, for a few thousand groups that each score an entire table.

Each row has one label, an ascending array of distinct scores in `score`, and optionally a parallel
array with the number of predictions per score. Spark then shuffles and sorts whole arrays instead
of one row per prediction.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType

from foldsafe.functions.scores import PROBABILITY_FLOOR
from foldsafe.operators.ordering import BUCKET
from foldsafe.session import limit_arrow_batch_size

# Sampling stride and samples per bucket, which together give about a million scores per bucket.
SAMPLE_EVERY, SAMPLES_PER_BAND = 4096, 256

_BUCKET_STATS_SCHEMA = "pos long, neg long, within double, true_pos long, false_pos long, n long, loss double"


def has_array_scores(scores: DataFrame) -> bool:
    """Return whether `score` is an array column."""
    return isinstance(scores.schema["score"].dataType, ArrayType)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Wrap the values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def explode_scores(scores: DataFrame, times: str) -> DataFrame:
    """Explode the score arrays to one row per score, with the matching element of `times`."""
    exploded_df = scores.select("*", posexplode("score").alias("_place", "_score"))
    scalar_cols = {
        "score": col("_score"),
        times: col(times)[col("_place")].cast("long"),
    }
    return exploded_df.withColumns(scalar_cols).select(*scores.columns)


def _bounds(arrays_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bucket boundaries: the lower bound of every bucket but the first."""
    sample_indices = sequence(lit(0), size("score") - 1, lit(SAMPLE_EVERY))
    sample = transform(sample_indices, lambda i: col("score")[i])
    sorted_samples = sort_array(flatten(collect_list(sample)))
    bounds = F.filter(sorted_samples, lambda _, i: (i + 1) % SAMPLES_PER_BAND == 0)
    return arrays_df.groupBy(*keys).agg(bounds.alias("_bounds"))


def _split_into_buckets(arrays_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each score array at its group's bucket boundaries."""
    template_df = arrays_df.select(
        *keys, "_label", lit(0).cast("long").alias(BUCKET), "score", "_times"
    )
    passthrough_cols = [*keys, "_label"]

    def split_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            score, times, bounds = (
                row[name].flatten().to_numpy()
                for name in ("score", "_times", "_bounds")
            )
            index_ranges = pairwise([0, *np.searchsorted(score, bounds), len(score)])
            for bucket, (start, stop) in enumerate(index_ranges):
                if start < stop:
                    record = {name: row[name] for name in passthrough_cols} | {
                        BUCKET: [bucket]
                    }
                    record["score"] = to_list_array(score[start:stop])
                    record["_times"] = to_list_array(times[start:stop])
                    yield pa.record_batch(record)

    joined_df = arrays_df.join(broadcast(_bounds(arrays_df, keys)), list(keys), "left")
    return joined_df.mapInArrow(split_arrays, template_df.schema)


def _sorted_score_counts(table: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores for one label in ascending order, with their counts."""
    label_rows = table.filter(table["_label"].to_numpy() == label)
    score, times = (
        label_rows[name].combine_chunks().flatten().to_numpy()
        for name in ("score", "_times")
    )
    order = np.argsort(score, kind="stable")
    return score[order], times[order].astype(np.int64)


def _sum_log_loss(table: pa.Table) -> tuple[int, float]:
    """Return the number of predictions and the sum of their `log_loss`."""
    n_predictions, loss = 0, 0.0
    for label, *arrays in zip(
        table["_label"], table["score"], table["_times"], strict=True
    ):
        score, times = (array.values.to_numpy() for array in arrays)
        likelihood = np.maximum(
            score if label.as_py() == 1 else 1 - score, PROBABILITY_FLOOR
        )
        n_predictions += int(times.sum())
        loss -= float((times * np.log(likelihood)).sum())
    return n_predictions, loss


def bands_of_lists(
    scores: DataFrame, keys: Sequence[str], label: str, times: str | None
) -> DataFrame:
    """Count labels, true and false positives, and concordant pairs (`within`) per group and bucket.

    `loss` is the total log loss of the bucket's `n` predictions.
    """
    limit_arrow_batch_size(scores.sparkSession)
    counts = col(times) if times else array_repeat(lit(1), size("score"))
    arrays_df = scores.select(
        *keys, col(label).alias("_label"), "score", counts.alias("_times")
    )
    bucketed_df = _split_into_buckets(arrays_df.filter(size("score") > 0), keys)
    group_cols = [*keys, BUCKET]

    def compute_bucket_stats(bucket: pa.Table) -> pa.Table:
        (pos_scores, pos), (neg_scores, neg) = _sorted_score_counts(
            bucket, 1
        ), _sorted_score_counts(bucket, 0)
        cum_neg = np.append(0, np.cumsum(neg))
        neg_below = (
            sum(
                cum_neg[np.searchsorted(neg_scores, pos_scores, side)]
                for side in ("left", "right")
            )
            / 2
        )
        n_predictions, loss = _sum_log_loss(bucket)
        stats = {
            "pos": [pos.sum()],
            "neg": [neg.sum()],
            "within": [(pos * neg_below).sum()],
            "true_pos": [pos[pos_scores >= 0.5].sum()],
            "false_pos": [neg[neg_scores >= 0.5].sum()],
            "n": [n_predictions],
            "loss": [loss],
        }
        return pa.table({name: bucket[name].slice(0, 1) for name in group_cols} | stats)

    schema = f"{bucketed_df.select(*group_cols).schema.toDDL()}, {_BUCKET_STATS_SCHEMA}"
    return bucketed_df.groupBy(*group_cols).applyInArrow(compute_bucket_stats, schema)
