"""Store model input as blocks of arrays and run training passes shared by many fits.

An iterative fit costs one Spark job per step, however small the data. Here all folds, seeds and
variants run their steps in the same job: each block computes partial sums for every fit of its
split, the sums are reduced per fit, and each fit finalizes its step where its total is computed.
The partial sums are integers, so the totals, and therefore the models, do not depend on how Spark
partitions or retries the work.
"""

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter
from types import SimpleNamespace
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from foldsafe.errors import InputError
from foldsafe.models.matrix import ROW_KEY, Matrix, features_to_numpy
from foldsafe.operators.splits import IS_FIT, SPLIT, lookup_by_split
from foldsafe.session import limit_arrow_batch_size
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize, replace_checkpoint

BLOCK_ROWS = 8192
BLOCKS_PER_TASK = 64
FITS_PER_LANE = 4
# Maximum number of upstream tasks whose partial sums one task combines for a single fit.
FAN_IN = 64
# Target core utilization when adding shards, and the minimum blocks per shard that limits it.
BUSY_CORES, MIN_SHARE_BLOCKS = 0.8, 16

# Training (`is_fit`) or held-out rows of one split, as arrays: `dataset`, `ids`, `keys` (a hash of
# both), `target`, `weight` and `features`. Tree models use the layout in `binned_blocks` instead.
Block = SimpleNamespace
# Identifies a fit by split and model name.
FitKey = tuple[int, str]

BLOCK_SCHEMA = f"{SPLIT} int, {IS_FIT} boolean, share int, block binary"
_MESSAGE_SCHEMA = "fit int, share int, payload binary"


class Step(Protocol):
    """The aggregation that one fit runs in one pass."""

    def measure(self, block: Block) -> list[np.ndarray]:
        """Return the block's partial sums as integer arrays, shaped the same for every block."""

    def conclude(self, sums: list[np.ndarray]) -> Any:
        """Compute the step's result from the sums over all training rows."""


def broadcast_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast models or steps and return a loader for tasks. Their configs bound their size."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple, unpickling the last column."""
    for batch in batches:
        *key_columns, payloads = batch.columns
        for *key, payload in zip(
            *(column.to_pylist() for column in key_columns), payloads, strict=True
        ):
            yield *key, pickle.loads(payload.as_buffer())


def make_single_row_batch(schema: str, *values: int | bool | bytes) -> pa.RecordBatch:
    """Return a single-row batch, taking the column names from a DDL schema string."""
    arrow_types = {int: pa.int32(), bool: pa.bool_(), bytes: pa.binary()}
    columns = [pa.array([value], arrow_types[type(value)]) for value in values]
    return pa.record_batch(columns, [field.split()[0] for field in schema.split(",")])


def _sum_by_key(
    partial_sums: Iterable[tuple[Any, list[np.ndarray]]],
) -> dict[Any, list[np.ndarray]]:
    totals: dict[Any, list[np.ndarray]] = {}
    for key, arrays in partial_sums:
        if key in totals:
            for total, array in zip(totals[key], arrays, strict=True):
                total += array
        else:
            totals[key] = [array.astype(np.int64, copy=False) for array in arrays]
    return totals


def _serialise_sums(
    fit_index: int, shard: int, sums: list[np.ndarray]
) -> pa.RecordBatch:
    def downcast(array: np.ndarray) -> np.ndarray:
        max_abs = max(array.max(initial=0), -array.min(initial=0))
        return array.astype(np.min_scalar_type(-max_abs - 1))

    return make_single_row_batch(
        _MESSAGE_SCHEMA,
        fit_index,
        shard,
        pickle.dumps([downcast(array) for array in sums]),
    )


def _map_blocks(
    blocks_df: DataFrame, transform: Callable[[int, Block], Block]
) -> DataFrame:
    load_transform = broadcast_value(blocks_df.sparkSession, transform)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform_fn = load_transform()
        for split, is_fit, shard, block in _rows(batches):
            yield make_single_row_batch(
                BLOCK_SCHEMA,
                split,
                is_fit,
                shard,
                pickle.dumps(transform_fn(split, block)),
            )

    return blocks_df.mapInArrow(transform_partition, BLOCK_SCHEMA)


def _build_block(rows: pa.Table) -> Block:
    rows = rows.sort_by("key")
    return Block(
        is_fit=rows[IS_FIT][0].as_py(),
        dataset=rows["dataset"].combine_chunks().dictionary_encode(),
        ids=rows[ID].combine_chunks(),
        keys=rows["key"].to_numpy().astype(np.uint64),
        target=rows["target"].to_numpy(),
        weight=rows["weight"].to_numpy(),
        features=features_to_numpy(rows["features"].combine_chunks()),
    )


def require_training_rows(matrix: Matrix, splits: Collection[int]) -> None:
    """Raise `InputError` if any of the splits has no training rows."""
    if empty_splits := sorted(set(splits) - matrix.n_fitting.keys()):
        raise InputError(f"Split {empty_splits[0]} has no rows to learn from")


@dataclass(frozen=True)
class Dealing:
    """Sharding plan: the number of shards per split (`shares`) and the total number of tasks."""

    shares: dict[int, int]
    n_tasks: int

    @classmethod
    def of(cls, matrix: Matrix, splits: Collection[int], density: int = 1) -> "Dealing":
        """Plan shards to use all cores, with up to about `BLOCKS_PER_TASK * BLOCK_ROWS` rows each.

        `density` multiplies the per-task row limit for compact rows.
        """
        require_training_rows(matrix, splits)
        blocks_per_task = density * BLOCKS_PER_TASK
        n_train_blocks = {
            split: max(2, math.ceil(matrix.n_fitting[split] / BLOCK_ROWS))
            for split in splits
        }
        cores = matrix.rows.sparkSession.sparkContext.defaultParallelism
        shards = {
            split: min(n, max(2, cores // len(splits), math.ceil(n / blocks_per_task)))
            for split, n in n_train_blocks.items()
        }
        # The slowest task bounds a pass: ten shards on eight cores take as long as sixteen.
        while (total := sum(shards.values())) < BUSY_CORES * cores * math.ceil(
            total / cores
        ):
            if any(
                n_train_blocks[split] < MIN_SHARE_BLOCKS * (n + 1)
                for split, n in shards.items()
            ):
                break
            shards = {split: n + 1 for split, n in shards.items()}
        n_tasks = min(
            sum(shards.values()),
            max(cores, sum(n_train_blocks.values()) // blocks_per_task),
        )
        return cls(shards, n_tasks)

    def store(
        self,
        packed_df: DataFrame,
        merge: Callable[[bool, list], Iterator[Block]] | None = None,
    ) -> "Blocks":
        """Repartition the blocks by shard and checkpoint them.

        If `packed_df` holds fragments rather than whole blocks, `merge` builds the blocks from each
        shard's training or held-out fragments.
        """

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (split, is_fit, shard), rows in groupby(
                _rows(batches), itemgetter(0, 1, 2)
            ):
                for block in merge(is_fit, [fragment for *_, fragment in rows]):
                    yield make_single_row_batch(
                        BLOCK_SCHEMA, split, is_fit, shard, pickle.dumps(block)
                    )

        limit_arrow_batch_size(packed_df.sparkSession)
        shard_offsets = dict(
            zip(self.shares, accumulate(self.shares.values(), initial=0), strict=False)
        )
        sharded_df = packed_df.repartitionById(
            self.n_tasks, lookup_by_split(shard_offsets, "int") + col("share")
        )
        sharded_df = sharded_df.sortWithinPartitions(SPLIT, "share", IS_FIT)
        checkpointed_df = materialize(
            sharded_df.mapInArrow(merge_partition, BLOCK_SCHEMA)
            if merge
            else sharded_df
        )
        return Blocks(checkpointed_df, self.n_tasks, max(self.shares.values()))


@dataclass(frozen=True)
class Blocks:
    """Checkpointed blocks, with each split sharded across tasks by the `share` column."""

    frame: DataFrame
    n_tasks: int
    most_shares: int

    @classmethod
    def of(
        cls,
        matrix: Matrix,
        splits: Collection[int],
        prepare: Callable[[int, Block], Block],
    ) -> "Blocks":
        """Hash-partition the splits' rows into blocks by id and apply `prepare` to each block."""
        sharding = Dealing.of(matrix, splits)
        n_train_blocks, n_held_out_blocks = (
            {
                split: max(min_blocks, math.ceil(row_counts.get(split, 0) / BLOCK_ROWS))
                for split in splits
            }
            for row_counts, min_blocks in (
                (matrix.n_fitting, 2),
                (matrix.n_held_out, 1),
            )
        )

        def pack_block(rows: pa.Table) -> pa.Table:
            split, is_fit, block_id = (
                rows[name][0].as_py() for name in (SPLIT, IS_FIT, "number")
            )
            block = pickle.dumps(prepare(split, _build_block(rows)))
            return pa.table(
                make_single_row_batch(
                    BLOCK_SCHEMA,
                    split,
                    is_fit,
                    block_id % sharding.shares[split],
                    block,
                )
            )

        row_hash = xxhash64(*ROW_KEY)
        n_blocks = when(col(IS_FIT), lookup_by_split(n_train_blocks, "int"))
        n_blocks = n_blocks.otherwise(lookup_by_split(n_held_out_blocks, "int"))
        rows_df = matrix.rows.where(col(SPLIT).isin(*splits)).select(
            *(SPLIT, IS_FIT, *ROW_KEY, "features", "weight"),
            col(matrix.target).cast("double").alias("target"),
            row_hash.alias("key"),
            pmod(xxhash64(row_hash), n_blocks).alias("number"),
        )
        return sharding.store(
            rows_df.groupBy(SPLIT, IS_FIT, "number").applyInArrow(
                pack_block, BLOCK_SCHEMA
            )
        )

    def take(self, steps: Mapping[FitKey, Step]) -> dict[FitKey, Any]:
        """Run all steps in a single pass over the training rows and return their results."""
        spark, fits = self.frame.sparkSession, list(steps)
        load_steps = broadcast_value(spark, list(steps.values()))
        cores = spark.sparkContext.defaultParallelism

        def finalize_steps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_steps = load_steps()
            for fit_index, rows in groupby(_rows(batches), itemgetter(0)):
                result = loaded_steps[fit_index].conclude(
                    _sum_by_key((fit_index, sums) for *_, sums in rows)[fit_index]
                )
                yield make_single_row_batch(
                    _MESSAGE_SCHEMA, fit_index, 0, pickle.dumps(result)
                )

        sums_df = self._measured(self.frame.where(IS_FIT), fits, load_steps)
        by_fit_df = sums_df.repartitionById(
            min(len(fits), cores), "fit"
        ).sortWithinPartitions("fit")
        results = by_fit_df.mapInArrow(finalize_steps, _MESSAGE_SCHEMA).toArrow()
        return {
            fits[fit_index]: result
            for fit_index, _, result in _rows(results.to_batches())
        }

    def take_small(
        self, steps: Mapping[FitKey, Step], of_held_out: bool = False
    ) -> dict[FitKey, Any]:
        """Like `take`, for a few steps with kilobyte-sized sums, optionally on held-out rows too.

        The final reduction of up to `FAN_IN` partial sums per fit runs on the driver, which saves a
        shuffle and a stage.
        """
        fits = list(steps)
        load_steps = broadcast_value(self.frame.sparkSession, list(steps.values()))
        blocks_df = self.frame if of_held_out else self.frame.where(IS_FIT)
        partial_sums = self._measured(blocks_df, fits, load_steps).collect()
        totals = _sum_by_key(
            (fit_index, pickle.loads(sums)) for fit_index, _, sums in partial_sums
        )
        return {
            fit: steps[fit].conclude(totals[fit_index])
            for fit_index, fit in enumerate(fits)
        }

    def _measured(
        self,
        blocks_df: DataFrame,
        fits: list[FitKey],
        load_steps: Callable[[], list[Step]],
    ) -> DataFrame:
        """Compute each fit's partial sums over its split, tree-reduced to at most `FAN_IN` rows."""
        cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        # If cores would be idle, replicate the blocks and divide the fits among the replicas.
        n_replicas = max(1, min(cores // self.n_tasks, len(fits) // FITS_PER_LANE))

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_steps = load_steps()
            for (replica, split, shard), rows in groupby(
                _rows(batches), itemgetter(0, 1, 2)
            ):
                shard_blocks = [block for *_, block in rows]
                for fit_index in (
                    i
                    for i in range(replica, len(fits), n_replicas)
                    if fits[i][0] == split
                ):
                    sums = _sum_by_key(
                        (fit_index, loaded_steps[fit_index].measure(block))
                        for block in shard_blocks
                    )
                    yield _serialise_sums(fit_index, shard, sums[fit_index])

        def combine_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = _sum_by_key(
                ((fit_index, shard // FAN_IN), sums)
                for fit_index, shard, sums in _rows(batches)
            )
            for (fit_index, shard), sums in totals.items():
                yield _serialise_sums(fit_index, shard, sums)

        replica_dfs = [
            blocks_df.select(lit(replica), SPLIT, "share", "block")
            for replica in range(n_replicas)
        ]
        sums_df = reduce(DataFrame.union, replica_dfs).mapInArrow(
            compute_partial_sums, _MESSAGE_SCHEMA
        )
        n_shards = self.most_shares
        while n_shards > FAN_IN:
            n_shards = math.ceil(n_shards / FAN_IN)
            shard_group = floor(col("share") / FAN_IN)
            repartitioned_df = sums_df.repartition(
                n_shards * len(fits), "fit", shard_group
            )
            sums_df = repartitioned_df.mapInArrow(combine_partial_sums, _MESSAGE_SCHEMA)
        return sums_df

    def updated(self, update: Callable[[int, Block], Block]) -> "Blocks":
        """Checkpoint `update(split, block)` for every block and release the current checkpoint."""
        return replace(
            self, frame=replace_checkpoint(self.frame, _map_blocks(self.frame, update))
        )

    def extracts(
        self, extract: Callable[[int, Block], Block], earlier: "Blocks | None" = None
    ) -> "Blocks":
        """Checkpoint `extract(split, block)` for every training block and release `earlier`."""
        extracted_df = _map_blocks(self.frame.where(IS_FIT), extract)
        checkpointed_df = (
            replace_checkpoint(earlier.frame, extracted_df)
            if earlier
            else materialize(extracted_df)
        )
        return replace(self, frame=checkpointed_df)

    def of_held_out(
        self,
        to_batches: Callable[[int, Block], Iterator[pa.RecordBatch]],
        schema: str,
        of_fitting: bool = False,
    ) -> DataFrame:
        """Flat-map `to_batches(split, block)` over held-out blocks, or all if `of_fitting`."""
        load_to_batches = broadcast_value(self.frame.sparkSession, to_batches)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            to_batches_fn = load_to_batches()
            for split, *_, block in _rows(batches):
                yield from to_batches_fn(split, block)

        return self.frame.where(lit(of_fitting) | ~col(IS_FIT)).mapInArrow(
            map_partition, schema
        )

    def scores(
        self, score: Callable[[int, Block], Mapping[str, np.ndarray]], of_fitting: bool
    ) -> DataFrame:
        """Return `target` and `score` per `model_name` for held-out rows (all if `of_fitting`)."""
        load_scorer = broadcast_value(self.frame.sparkSession, score)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = load_scorer()
            for split, is_fit, _, block in _rows(batches):
                n_rows = len(block.ids)
                base_columns = {
                    SPLIT: np.full(n_rows, split, np.int32),
                    IS_FIT: np.full(n_rows, is_fit),
                    "dataset": block.dataset.cast(pa.string()),
                    ID: block.ids,
                    "target": pa.array(block.target, from_pandas=True),
                }
                for name, values in scorer(split, block).items():
                    score_columns = {
                        "model_name": pa.repeat(name, n_rows),
                        "score": values,
                    }
                    yield pa.record_batch(base_columns | score_columns)

        schema = (
            f"{SPLIT} int, {IS_FIT} boolean, dataset string, {ID} long, target double, "
            "model_name string, score double"
        )
        return self.frame.where(lit(of_fitting) | ~col(IS_FIT)).mapInArrow(
            score_partition, schema
        )
