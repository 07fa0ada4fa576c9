"""Level-wise, histogram-based training of a batch of decision trees."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from foldsafe.models.binning import MAX_BINS, Binning
from foldsafe.models.blocks import Block
from foldsafe.models.bundles import Bundle, get_bin_membership
from foldsafe.models.recipes import BoostingConfig, Forest
from foldsafe.models.trees import LARGE_BATCH_ROWS, Trees, take_unchecked

# float64 represents every integer below this exactly.
_MAX_EXACT_INTEGER = 2.0**53
# Number of (tree, row) pairs sampled per batch.
_DRAWS_PER_BATCH = 1 << 16
_SAMPLING_BITS = 10
# Trees are aggregated together as long as a row has at most this many joint outcomes in them.
_MAX_JOINT_OUTCOMES = 32
# Smaller gains are rounding noise.
_MIN_SPLIT_GAIN = 1e-6


class Grove(NamedTuple):
    """A batch of trees grown together, with ids from `first`. Its `open` nodes may still split."""

    first: int
    open: np.ndarray
    trees: Trees

    @classmethod
    def planted(cls, first_tree_id: int, n_trees: int) -> "Grove":
        """Create a batch of trees that each consist of only a root node."""
        return cls(first_tree_id, np.arange(n_trees), Trees.of_leaves(n_trees))


class Tally(NamedTuple):
    """One tree's sample statistics per row group, with the sample counts in `times`.

    When sampling with replacement, `rows` counts the distinct rows. If gradients vary within a
    group, `pull` is their sum over the samples.
    """

    times: np.ndarray
    rows: np.ndarray | None = None
    pull: np.ndarray | None = None

    def narrowed(self) -> "Tally":
        """Downcast the counts to the smallest dtype that holds them."""
        dtype = np.min_scalar_type(self.times.max())
        counts, distinct = (
            None if arr is None else arr.astype(dtype) for arr in self[:2]
        )
        return Tally(counts, distinct, self.pull)

    @property
    def n_bytes(self) -> int:
        """The total size of the arrays in bytes."""
        return sum(arr.nbytes for arr in self if arr is not None)


@dataclass(frozen=True)
class TreeGrower:
    """Grows the tree batches of one fit.

    Negative gradients (`grad`) and Hessians (`hess`) are fixed-point, in units of `1 / scale`.
    """

    recipe: BoostingConfig | Forest
    binning: Binning
    seed: int
    scale: float

    def measure(
        self,
        batch: Grove,
        block: Block,
        grad: np.ndarray,
        hess: np.ndarray,
        cache: Mapping[int, tuple] | None = None,
    ) -> list[np.ndarray]:
        """Sum gradients, Hessians and row counts per node, then per open node, column and bin.

        `hess` is given per row group, as is `grad` unless a forest has one per row. The gradient is
        packed into the real part of a complex number. Hessian and count share the imaginary part,
        with the count below `radix`, so one scatter-add computes all three sums as long as they
        stay exact. A tree whose sample statistics are in `cache` needs no per-row work.
        """
        tree_ids = range(batch.first, batch.first + len(batch.trees.roots))
        radix = 1 << len(block.lots).bit_length()
        with_replacement = len(self.recipe.draw_chances) > 2

        def iter_packed_stats(
            shifted_hess: np.ndarray, count_unit: int
        ) -> Iterator[np.ndarray]:
            per_sample = (
                None if with_replacement else grad + 1j * (shifted_hess + count_unit)
            )
            for counts, distinct, grad_sums in self.tallies(
                tree_ids, block, grad, cache or {}
            ):
                if not with_replacement:
                    yield counts * per_sample
                    continue
                # A row that is sampled several times gets more weight, but is still counted once.
                packed = np.empty(len(counts), complex)
                packed.imag = counts * shifted_hess + count_unit * distinct
                packed.real = counts * grad if grad_sums is None else grad_sums
                yield packed

        def build_histograms(shifted_hess: np.ndarray, count_unit: int) -> np.ndarray:
            has_binary_counts = not with_replacement and len(block.lots) == len(
                block.starts
            )
            if (
                has_binary_counts
                and batch.trees.is_shallow
                and self._suits_bundles(batch, block)
            ):
                sample_counts = self._draws(tree_ids, block.lots)
                return self._jointly(
                    batch, block, sample_counts, grad + 1j * (shifted_hess + count_unit)
                )
            return self._histograms(
                batch, block, iter_packed_stats(shifted_hess, count_unit)
            )

        hess_unit = int(hess[0]) if hess.min() == hess.max() else 1
        shifted_hess = radix * hess / hess_unit
        sizes = np.diff(block.starts, append=len(block.lots))
        if ((shifted_hess + 1) * sizes).sum() * len(
            self.recipe.draw_chances
        ) < _MAX_EXACT_INTEGER:
            sums = build_histograms(shifted_hess, 1)
            scaled_hess, row_counts = np.divmod(sums.imag.astype(np.int64), radix)
            return [sums.real.astype(np.int64), scaled_hess * hess_unit, row_counts]
        sums, row_counts = build_histograms(hess, 0), build_histograms(0 * hess, 1)
        return [arr.astype(np.int64) for arr in (sums.real, sums.imag, row_counts.imag)]

    def tallies(
        self,
        tree_ids: Sequence[int],
        block: Block,
        grad: np.ndarray,
        cache: Mapping[int, tuple],
    ) -> Iterator[Tally]:
        """Yield each tree's sample statistics for a block, sampling only on a cache miss."""
        starts = block.starts
        with_replacement = len(self.recipe.draw_chances) > 2
        if self.recipe.takes_all_rows:
            yield from [Tally(np.diff(starts, append=len(block.lots)))] * len(tree_ids)
            return
        uncached = self._draws(
            [tree_id for tree_id in tree_ids if tree_id not in cache], block.lots
        )
        for tree_id in tree_ids:
            if tree_id in cache:
                yield Tally(*cache[tree_id])
                continue
            counts = next(uncached)
            yield Tally(
                _sum_draws_per_group(counts, starts),
                _sum_draws_per_group(counts > 0, starts) if with_replacement else None,
                (
                    _sum_per_group(counts * grad, starts)
                    if len(grad) > len(starts)
                    else None
                ),
            )

    def _draws(
        self, tree_ids: Sequence[int], row_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        batch_size = max(1, _DRAWS_PER_BATCH // len(row_hashes))
        chunks = [
            row_hashes[i : i + _DRAWS_PER_BATCH]
            for i in range(0, len(row_hashes), _DRAWS_PER_BATCH)
        ]
        for start in range(0, len(tree_ids), batch_size):
            ids = tree_ids[start : start + batch_size]
            yield from np.hstack(
                [
                    compute_sample_counts(self.recipe, self.seed, ids, chunk)
                    for chunk in chunks
                ]
            )

    def _suits_bundles(self, batch: Grove, block: Block) -> bool:
        """Whether all columns need histograms and bundling saves far more than its cells cost."""
        n_columns, n_groups = block.bins.shape
        n_cells = len(batch.trees.child) * sum(
            bundle.bins.shape[1] for bundle in block.bundles
        )
        n_saved = len(batch.trees.roots) * n_groups * (n_columns - len(block.bundles))
        return (
            2 * self.recipe.columns_per_node(n_columns) > n_columns
            and 8 * n_cells < n_saved
        )

    def _histograms(
        self, batch: Grove, block: Block, stats: Iterator[np.ndarray]
    ) -> np.ndarray:
        """Aggregate each tree's packed per-group statistics into the output layout of `measure`."""
        if self._suits_bundles(batch, block):
            by_tree = zip(batch.trees.leaves(block.bins), stats, strict=True)
            return self._by_bundles(batch, block.bundles, by_tree)

        n_nodes = len(batch.trees.child)
        n_groups = block.bins.shape[1]
        columns, _ = self._columns(batch)
        bounds = n_nodes + np.append(0, np.cumsum(self.binning.sizes[columns]))
        # Rows in closed nodes go to padding cells at the end, which is faster than filtering them.
        sums = np.zeros(bounds[-1] + MAX_BINS, complex)
        offsets = np.zeros((columns.shape[1], n_nodes), np.intp)
        starts = np.full_like(offsets, bounds[-1])
        offsets[:, batch.open] = columns.T * n_groups
        starts[:, batch.open] = bounds[:-1].reshape(columns.shape).T
        for group_idx, node, tree_stats in _iter_sampled_leaves(
            batch.trees, block.bins, stats
        ):
            np.add.at(sums, node, tree_stats)
            for offset, start in zip(offsets, starts, strict=True):
                flat_idx = take_unchecked(offset, node)
                cell = take_unchecked(start, node)
                flat_idx += group_idx
                cell += take_unchecked(block.bins, flat_idx)
                np.add.at(sums, cell, tree_stats)
        return sums[: bounds[-1]]

    def _by_bundles(
        self,
        batch: Grove,
        bundles: list[Bundle],
        by_tree: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Sum statistics per leaf and bin combination of each bundle, then unbundle by column."""
        is_leaf = batch.trees.is_leaf
        leaf_idx = np.cumsum(is_leaf) - 1
        width = max(bundle.bins.shape[1] for bundle in bundles)
        bundle_hists = np.zeros((len(bundles), is_leaf.sum() * width), complex)
        offsets = leaf_idx * width
        for node, stats in by_tree:
            offset = take_unchecked(offsets, node)
            for hist, bundle in zip(bundle_hists, bundles, strict=True):
                np.add.at(hist, offset + bundle.codes, stats)
        return self._parted(
            batch, bundles, bundle_hists.reshape(len(bundles), -1, width)
        )

    def _jointly(
        self,
        batch: Grove,
        block: Block,
        sample_counts: Iterator[np.ndarray],
        stats: np.ndarray,
    ) -> np.ndarray:
        """Like `_by_bundles`, for rows that add the same `stats` to every tree that samples them.

        A row's outcome in a tree is its leaf, or none if it is not sampled. Its statistics are
        added once under its joint outcome in several trees, and only these sums are distributed
        to the leaves.
        """
        is_leaf = batch.trees.is_leaf
        leaf_idx = np.cumsum(is_leaf) - 1
        bundle_hists = [
            np.zeros((is_leaf.sum(), b.bins.shape[1]), complex) for b in block.bundles
        ]
        for leaves, membership, outcome in _iter_joint_outcomes(
            batch.trees.places(block.bins), sample_counts
        ):
            for hist, bundle in zip(bundle_hists, block.bundles, strict=True):
                sums = np.zeros((membership.shape[1], hist.shape[1]), complex)
                cell = (
                    outcome.astype(np.min_scalar_type(sums.size)) * hist.shape[1]
                    + bundle.codes
                )
                np.add.at(sums.ravel(), cell.astype(np.intp), stats)
                hist[leaf_idx[leaves]] = (membership @ sums.view(float)).view(complex)
        return self._parted(batch, block.bundles, bundle_hists)

    def _parted(
        self, batch: Grove, bundles: list[Bundle], bundle_hists: Iterable
    ) -> np.ndarray:
        """Convert each bundle's sums by leaf and bin combination to the layout of `measure`."""
        is_leaf = batch.trees.is_leaf
        sizes = self.binning.sizes
        sums = np.zeros((sizes.sum(), is_leaf.sum()), complex)
        offsets = np.cumsum(sizes) - sizes
        for hist, bundle in zip(bundle_hists, bundles, strict=True):
            columns, bins, has_bin = get_bin_membership(bundle)
            by_combination = np.ascontiguousarray(hist[:, : bundle.bins.shape[1]].T)
            sums[offsets[columns] + bins] = (has_bin @ by_combination.view(float)).view(
                complex
            )
        totals = np.zeros(len(is_leaf), complex)
        totals[is_leaf] = sums[: sizes[0]].sum(axis=0)
        return np.append(totals, sums.T[np.cumsum(is_leaf)[batch.open] - 1])

    def grow(
        self, batch: Grove, grad: np.ndarray, hess: np.ndarray, count: np.ndarray
    ) -> Grove:
        """Split the open nodes that have enough gain, and set all leaf values from these sums."""
        config = self.recipe
        prev = batch.trees
        n_nodes = len(batch.trees.child)
        totals = np.stack([sums[:n_nodes] for sums in (grad, hess, count)])
        histograms = [sums[n_nodes:] for sums in (grad, hess, count)]
        parents, column, mask, gain, left = self._best_splits(batch, totals, histograms)

        trees = Trees.joined([prev, Trees.of_leaves(2 * len(parents))])
        trees.child[parents] = n_nodes + 2 * np.arange(len(parents))
        trees.column[parents], trees.mask[parents], trees.gain[parents] = (
            column,
            mask,
            gain,
        )
        children = np.stack([left, totals[:, parents] - left], axis=2).reshape(3, -1)
        grad, hess, count = np.concatenate([totals, children], axis=1)
        trees.value[:] = config.tree_weight * grad / self._resistance(hess)
        np.maximum(trees.count, count, out=trees.count)

        can_split = (children[2] >= 2 * config.min_leaf_rows) & (
            prev.depth + 1 < config.max_depth
        )
        trees = trees._replace(depth=prev.depth + bool(len(parents)), roots=prev.roots)
        return Grove(batch.first, n_nodes + np.flatnonzero(can_split), trees)

    def _best_splits(
        self, batch: Grove, totals: np.ndarray, histograms: list[np.ndarray]
    ) -> tuple:
        """Return the nodes to split, each with its column, bitmask, gain and left child's sums.

        Only non-empty histogram `cells` are scanned. Those of one node and column form a `segment`.
        """
        columns, is_allowed = self._columns(batch)
        bounds = np.append(0, np.cumsum(self.binning.sizes[columns]))
        cells = np.flatnonzero(histograms[2])
        edges = np.searchsorted(cells, bounds)
        lengths = np.diff(edges)
        segment = np.repeat(np.arange(columns.size), lengths)

        # Once categories are sorted by mean gradient, the best partition is a threshold split.
        cat_idx = np.flatnonzero(np.repeat(self.binning.is_unordered[columns], lengths))
        means = histograms[0][cells[cat_idx]] / self._resistance(
            histograms[1][cells[cat_idx]]
        )
        sort_key = 4 * segment[cat_idx] + means / (1 + abs(means))
        cells[cat_idx] = cells[cat_idx[np.argsort(sort_key, kind="stable")]]

        left = np.zeros((3, len(cells) + 1), np.int64)
        for prefix_sums, sums in zip(left, histograms, strict=True):
            np.cumsum(sums.take(cells), out=prefix_sums[1:])
        left = left[:, 1:] - np.repeat(left[:, edges[:-1]], lengths, axis=1)
        node_lengths = np.diff(edges[:: columns.shape[1]])
        parent = totals[:, batch.open]
        right = np.repeat(parent, node_lengths, axis=1) - left
        gain = (
            self._merit(left)
            + self._merit(right)
            - np.repeat(self._merit(parent), node_lengths)
        )
        is_valid = np.minimum(left[2], right[2]) >= self.recipe.min_leaf_rows
        gain *= is_valid & np.repeat(is_allowed, lengths)

        non_empty = np.flatnonzero(node_lengths)
        max_gain = np.maximum.reduceat(gain, edges[non_empty * columns.shape[1]])
        is_best = gain == np.repeat(max_gain, node_lengths[non_empty])
        best = np.flatnonzero(
            is_best & (gain > max(self.recipe.min_gain, _MIN_SPLIT_GAIN))
        )
        node_idx, first_idx = np.unique(
            segment[best] // columns.shape[1], return_index=True
        )
        best = best[first_idx]

        column = columns.ravel()[segment[best]]
        best_segment = segment[best]
        bins = (cells - bounds[segment]).astype(np.uint64)
        bits = np.append(np.uint64(0), np.cumsum(np.uint64(1) << bins))
        left_bits = bits[best + 1] - bits[edges[best_segment]]
        right_bits = bits[edges[best_segment + 1]] - bits[best + 1]
        # Bins that are empty in this node go to the larger child, or the nearer one if ordered.
        categorical_mask = np.where(
            right[2, best] > left[2, best], ~left_bits, right_bits
        )
        ordered_mask = ~np.uint64(0) << (bins[best] + bins[best + 1] + 1) // 2
        mask = np.where(
            self.binning.is_unordered[column], categorical_mask, ordered_mask
        )
        return batch.open[node_idx], column, mask, gain[best], left[:, best]

    def _resistance(self, hess: np.ndarray) -> np.ndarray:
        return hess + (self.recipe.leaf_penalty * self.scale or 1e-9)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[0].astype(float) ** 2 / (self._resistance(sums[1]) * self.scale)

    def _columns(self, batch: Grove) -> tuple[np.ndarray, np.ndarray]:
        """Return each open node's histogram columns, and a mask of those it may split on.

        When a node samples most columns, it is faster to build histograms for all of them.
        """
        n_columns = len(self.binning.sizes)
        depth = batch.trees.depth
        n_sampled = self.recipe.columns_per_node(n_columns)
        rng = np.random.default_rng([self.seed, batch.first, depth])
        all_columns = np.tile(np.arange(n_columns), (len(batch.open), 1))
        shuffled = rng.permuted(all_columns, axis=1)
        can_grow = depth < self.recipe.max_depth
        if 2 * n_sampled > n_columns:
            return all_columns, (shuffled < n_sampled) & can_grow
        return shuffled[:, :n_sampled], np.full((len(batch.open), n_sampled), can_grow)


def _iter_sampled_leaves(
    trees: Trees, bins: np.ndarray, stats: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices of each tree's sampled row groups, with their leaves and statistics."""
    is_large = bins.shape[1] >= LARGE_BATCH_ROWS
    find_leaves = trees.leaves_of(bins)
    all_leaves = trees.leaves(bins)
    for root, tree_stats in zip(trees.roots.tolist(), stats, strict=True):
        idx = np.flatnonzero(tree_stats.imag > 0)
        yield idx, (
            find_leaves(root, idx) if is_large else next(all_leaves).take(idx)
        ), tree_stats.take(idx)


def _iter_joint_outcomes(
    leaf_assignments: Iterable[tuple[np.ndarray, np.ndarray]],
    sample_counts: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the leaves, leaf-by-outcome membership matrix and row outcomes per chunk of trees."""
    leaves, membership, outcome = initial = (
        np.zeros(0, np.intp),
        np.zeros((0, 1)),
        np.uint8(0),
    )
    for (tree_leaves, leaf_idx), sampled in zip(
        leaf_assignments, sample_counts, strict=True
    ):
        n_outcomes = len(tree_leaves) + 1
        if len(leaves) and membership.shape[1] * n_outcomes > _MAX_JOINT_OUTCOMES:
            yield leaves, membership, outcome
            leaves, membership, outcome = initial
        tree_membership = np.tile(np.eye(n_outcomes)[1:], membership.shape[1])
        leaves = np.append(leaves, tree_leaves)
        membership = np.vstack([membership.repeat(n_outcomes, axis=1), tree_membership])
        outcome = outcome * n_outcomes + (leaf_idx + 1) * sampled
    yield leaves, membership, outcome


def _sum_draws_per_group(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum single-byte counts per row group, eight rows at a time. Counts must be below 32."""
    if len(counts) == len(starts):
        return counts.astype(np.int32)
    words = np.zeros(len(counts) // 8 + 1, "<u8")
    byte_view = words.view(np.uint8)
    byte_view[1 : len(counts) + 1] = counts
    # After this multiplication, each byte holds the prefix sum within its word.
    words *= 0x0101010101010101
    word_offsets = np.zeros(len(words), np.int32)
    np.cumsum(byte_view[7:-1:8], dtype=np.int32, out=word_offsets[1:])
    bounds = np.append(starts, len(counts))
    return np.diff(word_offsets.take(bounds >> 3) + byte_view.take(bounds))


def _sum_per_group(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum integer values per row group; a prefix sum is faster for small groups."""
    if len(values) > 4 * len(starts):
        return np.add.reduceat(values, starts)
    prefix_sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def compute_sample_counts(
    config: BoostingConfig | Forest,
    seed: int,
    tree_ids: Sequence[int],
    row_hashes: np.ndarray,
) -> np.ndarray:
    """Return how often each tree samples each row, from a hash of seed, tree id and row id."""
    quantiles = (np.arange(1 << _SAMPLING_BITS) + 0.5) / (1 << _SAMPLING_BITS)
    thresholds = np.searchsorted(quantiles, np.cumsum(config.draw_chances), "right")
    counts = np.full(
        (len(tree_ids), len(row_hashes)), (thresholds == 0).sum(), np.uint8
    )
    if len(thresholds := thresholds[(thresholds > 0) & (thresholds < len(quantiles))]):
        salts = _fmix32(_fmix32(np.array(tree_ids, np.uint32)) ^ np.uint32(seed))
        hashes = _fmix32_high_bits(row_hashes ^ salts[:, None])
        for threshold in thresholds.tolist():
            counts += (hashes >= threshold << 32 - _SAMPLING_BITS).view(np.uint8)
    return counts


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer to 32-bit values in place."""
    values = _fmix32_high_bits(values)
    values ^= values >> 16
    return values


def _fmix32_high_bits(values: np.ndarray) -> np.ndarray:
    """Apply only the steps of `_fmix32` that determine its upper 16 bits."""
    values ^= values >> 16
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    return values
