"""Train boosted models and random forests for many splits in shared passes.

A tree needs one pass per level, but trees can be pipelined. Each pass starts a new batch of trees
(a `Grove`) and grows all earlier batches by one level, so one batch finishes per pass. A boosted
tree chooses the splits at each level, and finally its leaf values, using the gradients of all trees
finished so far.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from foldsafe.models.binned_blocks import build_binned_blocks, expand_to_rows
from foldsafe.models.binning import fit_binnings
from foldsafe.models.blocks import Block, Blocks, FitKey, require_training_rows
from foldsafe.models.groves import Grove, TreeGrower
from foldsafe.models.matrix import Matrix
from foldsafe.models.recipes import BoostingConfig, Forest
from foldsafe.models.trees import TreeModel, Trees, sigmoid
from foldsafe.operators.splits import IS_FIT, SPLIT
from foldsafe.settings import LABEL

N_BINS = 32
# Finished trees are re-evaluated in every pass until the outputs are next checkpointed.
PASSES_PER_CHECKPOINT = 4
# Minimum mean rows per group for a block to cache its trees' sample aggregates (`tallies`),
# and the cache budget in bytes per row.
ROWS_PER_TALLIED_KIND, TALLY_BYTES_PER_ROW = 8, 16
# Below this many rows, resampling is faster than caching the sample aggregates.
MIN_TALLIED_ROWS = 50_000
# Fixed-point scales: the integer for a weight of 1, or a residual spanning the target's range.
LABEL_SCALE, MEASUREMENT_SCALE = 2.0**12, 2.0**20

# Given a split and one of its scored blocks, returns each model's score per group of identical rows.
Scorer = Callable[[int, Block], dict[str, np.ndarray]]


@dataclass(frozen=True)
class _Growth:
    """State of one fit between passes. `fresh` trees are finished but not yet in block outputs."""

    name: str
    grower: TreeGrower
    model: TreeModel
    trees_per_pass: int
    n_planted: int = 0
    groves: tuple[Grove, ...] = ()
    fresh: tuple[Trees, ...] = ()

    def is_followed_in(self, block: Block) -> bool:
        """Return whether the block's output is needed, for scoring or for later gradients."""
        return self.model.is_boosted or hasattr(block, "ids")

    def output(self, block: Block) -> np.ndarray:
        output = block.outputs.get(
            self.name, np.full(len(block.starts), self.model.base)
        )
        return sum((trees.output(block.bins) for trees in self.fresh), output)

    def measure(self, block: Block) -> list[np.ndarray]:
        args = block, *self._amounts(block), block.tallies.get(self.name)
        return [
            sums
            for tree_batch in self.groves
            for sums in self.grower.measure(tree_batch, *args)
        ]

    def tallies(
        self, block: Block, tree_ids: range, budget_bytes: int
    ) -> dict[int, tuple]:
        """Return sample aggregates as plain tuples for as many trees as fit in `budget_bytes`."""
        (residual, _), cached, aggregates = (
            self._amounts(block),
            block.tallies.get(self.name, {}),
            {},
        )
        for tree_id, aggregate in zip(
            tree_ids,
            self.grower.tallies(tree_ids, block, residual, cached),
            strict=True,
        ):
            aggregate = aggregate.narrowed()
            if (budget_bytes := budget_bytes - aggregate.n_bytes) < 0:
                break
            aggregates[tree_id] = tuple(aggregate)
        return aggregates

    @property
    def drawing(self) -> range:
        """Indices of the trees that sample rows before the next checkpoint."""
        config = self.grower.recipe
        if not self.groves or config.takes_all_rows:
            return range(0)
        stop = self.n_planted + (PASSES_PER_CHECKPOINT - 1) * self.trees_per_pass
        return range(self.groves[0].first, min(stop, config.n_trees))

    def _amounts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        weight = block.weight.astype(float) * self.grower.scale
        if self.model.is_boosted:
            probability = sigmoid(self.output(block))
            residual = weight * (block.label - probability)
            weight = weight * probability * (1 - probability)
        elif block.label is None:
            row_weights = np.repeat(
                weight, np.diff(block.starts, append=len(block.lots))
            )
            residual = row_weights * ((block.target - self.model.base) / self._span())
        else:
            residual = weight * (
                (block.label.astype(float) - self.model.base) / self._span()
            )
        return np.rint(residual), np.rint(weight).clip(1)

    def conclude(self, sums: list[np.ndarray]) -> list[tuple]:
        """Grow each tree batch by one level and return the batches as plain tuples."""
        grown = map(self.grower.grow, self.groves, sums[::3], sums[1::3], sums[2::3])
        return [
            (tree_batch.first, tree_batch.open, *tree_batch.trees)
            for tree_batch in grown
        ]

    def advanced(self, outcome: list[tuple]) -> "_Growth":
        """Return the state after a pass's outcome, starting the next tree batch if trees remain."""
        grown = [
            Grove(first, open_nodes, Trees(*trees))
            for first, open_nodes, *trees in outcome
        ]
        active = [tree_batch for tree_batch in grown if len(tree_batch.open)]
        finished = [
            self._in_own_units(tree_batch.trees)
            for tree_batch in grown
            if not len(tree_batch.open)
        ]
        n_new = min(self.trees_per_pass, self.grower.recipe.n_trees - self.n_planted)
        if n_new:
            active.append(Grove.planted(self.n_planted, n_new))
        unapplied = (*self.fresh, *finished)
        return replace(
            self,
            n_planted=self.n_planted + n_new,
            groves=tuple(active),
            fresh=unapplied,
        )

    def _span(self) -> float:
        return (self.model.high - self.model.low) or 1.0

    def _in_own_units(self, trees: Trees) -> Trees:
        return trees._replace(value=trees.value * self._span())


def _apply_new_trees(
    blocks: Blocks, states: Mapping[FitKey, _Growth], cache_samples: bool
) -> Blocks:
    """Add newly finished trees to the block outputs and optionally cache upcoming row samples.

    A tree samples the same rows at every level, so caching the aggregates avoids resampling.
    """
    pending = [
        (split, replace(state, groves=()), state.drawing)
        for (split, _), state in states.items()
        if state.fresh or (cache_samples and state.drawing)
    ]

    def update_block(split: int, block: Block) -> Block:
        split_states = [
            (state, tree_ids)
            for fit_split, state, tree_ids in pending
            if fit_split == split
        ]
        if cache_samples and block.is_fit:
            has_large_groups = len(block.lots) >= ROWS_PER_TALLIED_KIND * len(
                block.starts
            )
            budget_bytes = TALLY_BYTES_PER_ROW * len(block.lots)
            block.tallies = {
                state.name: replace(state, fresh=()).tallies(
                    block, tree_ids, budget_bytes // len(split_states)
                )
                for state, tree_ids in split_states
                if tree_ids and has_large_groups
            }
        changed_states = [
            state
            for state, _ in split_states
            if state.fresh and state.is_followed_in(block)
        ]
        block.outputs |= {state.name: state.output(block) for state in changed_states}
        return block

    return blocks.updated(update_block) if pending else blocks


def count_correct_predictions(blocks: Blocks, score: Scorer) -> DataFrame:
    """Count labelled rows and correct predictions at a 0.5 threshold, per block and model.

    The blocks must have been built with scoring enabled for the training rows.
    """

    def count_block(split: int, block: Block) -> Iterator[pa.RecordBatch]:
        label = block.target[block.starts]
        group_sizes = np.diff(block.starts, append=len(block.ids))
        base_columns = {
            SPLIT: split,
            IS_FIT: block.is_fit,
            "n_labelled": group_sizes @ ~np.isnan(label),
        }
        yield pa.RecordBatch.from_pylist(
            [
                base_columns
                | {
                    "model_name": name,
                    "n_right": group_sizes @ (~(scores < 0.5) == label),
                }
                for name, scores in score(split, block).items()
            ]
        )

    schema = f"{SPLIT} long, {IS_FIT} boolean, n_labelled long, model_name string, n_right long"
    return blocks.of_held_out(count_block, schema, of_fitting=True)


def grow_ensembles(
    matrix: Matrix,
    fits: Mapping[FitKey, tuple[BoostingConfig | Forest, int]],
    keep: Collection[int] = (),
    of_fitting: bool = False,
    n_bins: int = N_BINS,
    report: Callable[[Blocks, Scorer], Any] | None = None,
) -> tuple[DataFrame | Any, dict[FitKey, TreeModel]]:
    """Fit each config with its seed; return `Blocks.scores` and the models for splits in `keep`.

    Held-out rows are scored as trees finish, so trees for all other splits are discarded early.
    If `report` is given, its result on the final blocks is returned instead of per-row scores.
    """
    splits = sorted({split for split, _ in fits})
    require_training_rows(matrix, splits)
    binnings = fit_binnings(matrix, splits, n_bins)
    blocks = build_binned_blocks(
        matrix, binnings, of_fitting, math.ceil(len(fits) / len(splits))
    )
    # Cast to single precision to mask the rounding noise of a distributed sum.
    agg_exprs = (
        avg(matrix.target).cast("float"),
        F.min(matrix.target),
        F.max(matrix.target),
    )
    train_df = matrix.rows.filter(col(SPLIT).isin(*splits) & col(IS_FIT))
    target_stats = {
        split: stats
        for split, *stats in train_df.groupBy(SPLIT).agg(*agg_exprs).collect()
    }
    scale = LABEL_SCALE if matrix.target == LABEL else MEASUREMENT_SCALE

    states = {}
    for (split, name), (config, seed) in fits.items():
        (base, low, high), n_rows = target_stats[split], matrix.n_fitting[split]
        if is_boosted := isinstance(config, BoostingConfig):
            base = math.log((base * n_rows + 0.5) / ((1 - base) * n_rows + 0.5))
        empty_model = TreeModel(
            binnings[split], Trees.of_leaves(0), base, is_boosted, low, high
        )
        grower = TreeGrower(config, binnings[split], seed, scale)
        initial_state = _Growth(
            name, grower, empty_model, config.trees_per_pass(n_rows)
        )
        states[split, name] = initial_state.advanced([])

    retained_trees = {
        fit: [state.model.trees] for fit, state in states.items() if fit[0] in keep
    }
    cache_samples = max(matrix.n_fitting[split] for split in splits) >= MIN_TALLIED_ROWS
    blocks = _apply_new_trees(blocks, states, cache_samples)
    for pass_number in count(1):
        if active := {fit: state for fit, state in states.items() if state.groves}:
            outcomes = blocks.take(active)
            states |= {fit: states[fit].advanced(outcomes[fit]) for fit in active}
        if not active or pass_number % PASSES_PER_CHECKPOINT == 0:
            blocks = _apply_new_trees(blocks, states, cache_samples)
            for fit, tree_batches in retained_trees.items():
                tree_batches += states[fit].fresh
            states = {fit: replace(state, fresh=()) for fit, state in states.items()}
        if not active:
            break

    def score_groups(split: int, block: Block) -> dict[str, np.ndarray]:
        split_states = (state for fit, state in states.items() if fit[0] == split)
        return {
            state.name: state.model.from_output(state.output(block))
            for state in split_states
        }

    def score_rows(split: int, block: Block) -> dict[str, np.ndarray]:
        return {
            name: expand_to_rows(block, scores)
            for name, scores in score_groups(split, block).items()
        }

    models = {
        fit: replace(states[fit].model, trees=Trees.joined(retained_trees[fit]))
        for fit in retained_trees
    }
    return (
        report(blocks, score_groups)
        if report
        else blocks.scores(score_rows, of_fitting)
    ), models
