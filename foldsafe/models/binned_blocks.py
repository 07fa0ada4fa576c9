"""Build blocks of binned features as input for tree models.

A tree does not depend on which rows share a block, so each task bins the rows it reads and shuffles
identical rows to the same shard, where they are deduplicated into groups. A pass then processes
each group once, regardless of its row count or which partitions its rows came from.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, shiftright, xxhash64

from foldsafe.models import blocks
from foldsafe.models.binning import Binning
from foldsafe.models.blocks import (
    BLOCK_SCHEMA,
    Block,
    Blocks,
    Dealing,
    make_single_row_batch,
)
from foldsafe.models.bundles import bundle_features, group_identical_rows
from foldsafe.models.matrix import ROW_KEY, Matrix, features_to_numpy
from foldsafe.operators.splits import IS_FIT, SPLIT
from foldsafe.settings import ID, LABEL

# Maximum groups and rows per block, as multiples of `BLOCK_ROWS`. Bins are compact, so more fit.
KINDS_FACTOR, ROWS_FACTOR = 8, 128
# A task flushes its largest buffer once its total buffered data exceeds this many bytes.
MAX_BUFFER_BYTES = 48 << 20
# Row size assumed by the default number of rows per task.
_ROW_BYTES = 128
# Hash buckets per shard, and the multiple of the mean bucket size above which a bucket is skewed.
_BUCKETS_PER_SHARE, _CROWDED = 64, 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _bin_rows(
    batch: pa.RecordBatch, binning: Binning, is_scored: bool
) -> pa.RecordBatch:
    bins = binning.bins(binning.levels(features_to_numpy(batch["features"])))
    row_hashes = np.zeros(len(batch), np.uint32)
    for column in bins:
        row_hashes = (row_hashes + column) * _HASH_MULTIPLIER
    bins_array = pa.FixedSizeListArray.from_arrays(bins.T.ravel(), len(bins))
    selected = batch.select(
        ["target", "weight", "lot", *(ROW_KEY if is_scored else ())]
    )
    return selected.append_column("bins", bins_array).append_column(
        "digest", pa.array(row_hashes)
    )


def _partition_rows(rows: pa.Table, n_shards: int) -> Iterator[tuple[int, pa.Table]]:
    """Hash-partition rows by their bins and yield each shard, spreading out skewed buckets."""
    n_buckets = _BUCKETS_PER_SHARE * n_shards
    bucket = rows["digest"].to_numpy().astype(np.int64) * n_buckets >> 32
    # Floor the mean at 1 so chance collisions do not count as skew when there are few rows.
    is_skewed = np.bincount(bucket) > _CROWDED * max(len(rows) / n_buckets, 1)
    shards = np.where(is_skewed[bucket], rows["lot"].to_numpy(), bucket) % n_shards
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    rows = rows.drop_columns("digest").combine_chunks()
    for shard, indices in enumerate(np.split(order, np.cumsum(np.bincount(shards)))):
        if len(indices):
            yield shard, rows.take(indices)


def _move_singletons_first(
    order: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Move single-row groups to the front and count them, if there are enough to fill a block.

    A block containing only singletons can be aggregated for several boosted trees at once.
    """
    sizes = np.diff(starts, append=len(order))
    is_singleton = sizes == 1
    if is_singleton.sum() < blocks.BLOCK_ROWS:
        return order, starts, 0
    order = np.append(
        order[starts[is_singleton]], order[np.repeat(~is_singleton, sizes)]
    )
    sizes = np.append(sizes[is_singleton], sizes[~is_singleton])
    return order, np.cumsum(sizes) - sizes, int(is_singleton.sum())


def _aggregate_into_blocks(
    rows: pa.Table,
    is_fit: bool,
    is_scored: bool,
    is_label: bool,
    max_groups: int,
    max_rows: int,
) -> Iterator[Block]:
    """Group identical rows and split them into blocks of bounded size.

    `bins`, `weight` and `outputs` are stored per group, and `starts` holds each group's row offset.
    Rows in a group share one `label`. Any other `target` is stored per row, as are the hashes used
    for row sampling (`lots`).
    """
    bins = np.ascontiguousarray(features_to_numpy(rows["bins"].combine_chunks()).T)
    target, weight, sample_hashes = (
        rows[name].to_numpy() for name in ("target", "weight", "lot")
    )
    extra_keys = [weight, target] if is_label else [weight]
    order, starts = group_identical_rows(
        [*bins, *(np.searchsorted(np.unique(key), key) for key in extra_keys)]
    )
    order, starts, n_singletons = _move_singletons_first(order, starts)
    segments = [segment for segment in np.split(starts, [n_singletons]) if len(segment)]
    chunks = (
        np.array_split(segment, math.ceil(len(segment) / max_groups))
        for segment in segments
    )
    for low, high in pairwise([*(chunk[0] for chunk in chain(*chunks)), len(order)]):
        n_blocks = math.ceil((high - low) / max_rows)
        for start, stop in pairwise(
            low + (high - low) * np.arange(n_blocks + 1) // n_blocks
        ):
            indices = order[start:stop]
            offsets = np.append(0, starts[(starts > start) & (starts < stop)] - start)
            first_rows = indices[offsets]
            block = Block(
                starts=offsets.astype(np.int32),
                bins=bins.take(first_rows, axis=1),
                outputs={},
            )
            block.is_fit, block.tallies = is_fit, {}
            if is_fit:
                block.lots, block.weight = (
                    sample_hashes[indices].view(np.uint32),
                    weight[first_rows],
                )
                block.label = (
                    target[first_rows].astype(np.float32) if is_label else None
                )
                block.bundles = bundle_features(block.bins)
            if is_scored or not is_label:
                block.target = target[indices]
            if is_scored:
                block.ids = rows[ID].take(indices).combine_chunks()
                block.dataset = (
                    rows["dataset"].take(indices).combine_chunks().dictionary_encode()
                )
            yield block


def expand_to_rows(block: Block, values: np.ndarray) -> np.ndarray:
    """Expand per-group values to per-row values. The block must be a scored block."""
    return np.repeat(values, np.diff(block.starts, append=len(block.ids)))


def build_binned_blocks(
    matrix: Matrix,
    binnings: Mapping[int, Binning],
    of_fitting: bool,
    n_outputs: int = 1,
) -> Blocks:
    """Bin and checkpoint the splits in `binnings`. Scoring training rows requires `of_fitting`.

    Tasks are sized to leave room for the outputs of `n_outputs` models per split.
    """
    n_columns = max((len(binning.sizes) for binning in binnings.values()), default=0)
    density = max(1, _ROW_BYTES // (2 * n_columns + 8 * n_outputs + 8))
    sharding = Dealing.of(matrix, binnings, density)
    is_label = matrix.target == LABEL
    rows_df = matrix.rows.filter(col(SPLIT).isin(*binnings)).select(
        *(SPLIT, IS_FIT, *ROW_KEY, "features", "weight"),
        col(matrix.target).cast("double").alias("target"),
        shiftright(xxhash64(*ROW_KEY), 32).cast("int").alias("lot"),
    )
    max_groups = KINDS_FACTOR * blocks.BLOCK_ROWS
    max_rows = ROWS_FACTOR * blocks.BLOCK_ROWS

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        buffer_bytes = Counter()

        def flush_largest_buffer() -> Iterator[pa.RecordBatch]:
            ((key, _),) = buffer_bytes.most_common(1)
            (split, is_fit), rows = key, pa.Table.from_batches(buffers.pop(key))
            del buffer_bytes[key]
            for shard, fragment in _partition_rows(rows, sharding.shares[split]):
                yield make_single_row_batch(
                    BLOCK_SCHEMA, split, is_fit, shard, pickle.dumps(fragment)
                )

        for batch in batches:
            encoded_keys = 2 * batch[SPLIT].to_numpy() + batch[IS_FIT].to_numpy(
                zero_copy_only=False
            )
            for encoded_key in np.unique(encoded_keys).tolist():
                split, is_fit = key = encoded_key // 2, bool(encoded_key % 2)
                subset = batch.filter(encoded_keys == encoded_key)
                buffers[key].append(
                    _bin_rows(subset, binnings[split], of_fitting or not is_fit)
                )
                buffer_bytes[key] += buffers[key][-1].nbytes
            while buffer_bytes.total() > MAX_BUFFER_BYTES:
                yield from flush_largest_buffer()
        while buffers:
            yield from flush_largest_buffer()

    def merge_fragments(is_fit: bool, fragments: list[pa.Table]) -> Iterator[Block]:
        rows = pa.concat_tables(fragments)
        is_scored = of_fitting or not is_fit
        return _aggregate_into_blocks(
            rows, is_fit, is_scored, is_label, max_groups, max_rows
        )

    return sharding.store(
        rows_df.mapInArrow(bin_and_partition, BLOCK_SCHEMA), merge_fragments
    )
