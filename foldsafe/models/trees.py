"""Fitted decision trees stored as flat arrays, and the ensemble models built from them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from foldsafe.models.binning import Binning
from foldsafe.models.bundles import deduplicate_rows

# Number of (tree, row) pairs routed per batch.
_PATH_BATCH_SIZE = 1 << 16
# Up to this depth, and from this many rows per leaf, evaluating every split on all rows is faster.
_SHALLOW, _ROWS_PER_LEAF = 7, 256
# Deeper trees use that strategy for this many levels, then switch to per-row traversal.
_TOP_LEVELS = 5
LARGE_BATCH_ROWS = _ROWS_PER_LEAF << _TOP_LEVELS
# A bin-set lookup on this many rows costs about as much as the overhead of one more comparison.
_ROWS_PER_COMPARISON, _MOST_COMPARISONS = 2048, 12
_ALL_BINS_MASK = (1 << 64) - 1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_losses(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's log loss, using the natural logarithm."""
    return np.logaddexp(0, (1 - 2 * labels) * log_odds)


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like `take`, for indices known to be in range; bounds checks cost more than the reads."""
    return array.take(indices, mode="wrap")


def _goes_right(mask: int, bins: np.ndarray) -> np.ndarray:
    """Return a uint8 array with 1 for each row whose bin has its bit set in `mask`, else 0."""
    # A row goes right if an odd number of the bin set's boundaries lie at or below its bin.
    boundaries = (mask ^ mask << 1) & _ALL_BINS_MASK
    if (
        0
        < boundaries.bit_count()
        <= min(1 + len(bins) // _ROWS_PER_COMPARISON, _MOST_COMPARISONS)
    ):
        is_odd = bins >= boundaries.bit_length() - 1
        while boundaries := boundaries ^ 1 << boundaries.bit_length() - 1:
            is_odd ^= bins >= boundaries.bit_length() - 1
        return is_odd.view(np.uint8)
    bits = np.unpackbits(
        np.frombuffer(mask.to_bytes(32, "little"), np.uint8), bitorder="little"
    )
    return np.frombuffer(bins.tobytes().translate(bits.tobytes()), np.uint8)


class Trees(NamedTuple):
    """Flat node arrays for a collection of trees with maximum depth `depth`.

    A row moves from a node to `child` (left), or to `child + 1` (right) if the bit for its bin in
    `column` is set in `mask`. A leaf is its own child and has an empty mask. `count` is the number
    of training rows that reached a node, `gain` is its split gain, and `value` is a leaf's
    contribution to the output.
    """

    depth: int
    roots: np.ndarray
    child: np.ndarray
    column: np.ndarray
    mask: np.ndarray
    value: np.ndarray
    count: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, n_trees: int) -> "Trees":
        """Return trees that each consist of a single zero-valued leaf."""
        nodes = np.arange(n_trees, dtype=np.int32)
        dtypes = np.int16, np.uint64, np.float32, np.int64, np.float32
        return cls(0, nodes, nodes, *(np.zeros(n_trees, dtype) for dtype in dtypes))

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the nodes of all parts into new arrays, preserving order."""
        shifted, offset = [], 0
        for part in parts:
            shifted.append(
                part._replace(roots=part.roots + offset, child=part.child + offset)[1:]
            )
            offset += len(part.child)
        arrays = map(np.concatenate, zip(*shifted, strict=True))
        return cls(max(part.depth for part in parts), *arrays)

    @property
    def is_leaf(self) -> np.ndarray:
        """Whether each node is a leaf."""
        return self.child == np.arange(len(self.child))

    @property
    def is_shallow(self) -> bool:
        """Whether every tree is shallow enough to index its leaves with one byte."""
        return self.depth <= _SHALLOW

    def apart(self) -> Iterator["Trees"]:
        """Yield each tree as a separate `Trees`, in order."""
        is_leaf = self.is_leaf
        for root in self.roots:
            levels = [np.array([root])]
            while len(left := self.child[levels[-1][~is_leaf[levels[-1]]]]):
                levels.append(np.append(left, left + 1))
            nodes = np.sort(np.concatenate(levels))
            links = (
                np.searchsorted(nodes, old_ids)
                for old_ids in (levels[0], self.child[nodes])
            )
            yield Trees(len(levels) - 1, *links, *(array[nodes] for array in self[3:]))

    def descend(
        self, bins: np.ndarray, tree_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the leaf reached for each pair of `tree_idx` and `row_idx`."""
        return self._descent(bins)(
            self.roots.astype(np.intp)[tree_idx], row_idx, self.depth
        )

    def _descent(
        self, bins: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray, int], np.ndarray]:
        """Return a function that routes rows down a given number of levels from their nodes."""
        offsets = self.column.astype(np.intp) * bins.shape[1]
        child = self.child.astype(np.intp)
        mask, bins = self.mask.view(np.int64), np.ascontiguousarray(bins)

        def traverse(
            node: np.ndarray, row_idx: np.ndarray, n_levels: int
        ) -> np.ndarray:
            for _ in range(n_levels):
                row_bin = take_unchecked(bins, take_unchecked(offsets, node) + row_idx)
                node = take_unchecked(child, node) + (
                    take_unchecked(mask, node) >> row_bin & 1
                )
            return node

        return traverse

    def leaves_of(self, bins: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that routes selected rows of a large batch from a root to leaves."""
        traverse = self._descent(bins)
        n_top = min(self.depth, _TOP_LEVELS)

        def find_leaves(root: int, rows: np.ndarray) -> np.ndarray:
            nodes, indices = self._places(root, bins, n_top)
            return traverse(
                take_unchecked(nodes, take_unchecked(indices, rows)),
                rows,
                self.depth - n_top,
            )

        return find_leaves

    def _suits_places(self, n_rows: int) -> bool:
        return self.is_shallow and n_rows >= _ROWS_PER_LEAF << self.depth

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf that each row reaches."""
        n_rows = bins.shape[1]
        if self._suits_places(n_rows):
            yield from (
                take_unchecked(nodes, indices) for nodes, indices in self.places(bins)
            )
            return
        if n_rows >= LARGE_BATCH_ROWS:
            yield from map(
                self.leaves_of(bins), self.roots.tolist(), repeat(np.arange(n_rows))
            )
            return
        bins, rows = bins.astype(np.intp), np.arange(n_rows)
        trees = np.arange(len(self.roots))
        batch_size = max(1, _PATH_BATCH_SIZE // n_rows)
        for start in range(0, len(trees), batch_size):
            leaf_ids = self.descend(bins, trees[start : start + batch_size, None], rows)
            yield from np.broadcast_to(leaf_ids, (len(leaf_ids), n_rows))

    def places(self, bins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each shallow tree's leaf nodes and each row's uint8 index into them."""
        return (self._places(root, bins, self.depth) for root in self.roots.tolist())

    def _places(
        self, root: int, bins: np.ndarray, n_levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes: list[int] = []
        indices = np.broadcast_to(
            self._place_among(nodes, root, bins, n_levels), bins.shape[1]
        )
        return np.array(nodes, np.intp), indices

    def _place_among(
        self, nodes: list[int], node: int, bins: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Append the nodes reached after `n_levels` to `nodes`; return each row's index into it."""
        if (child := self.child.item(node)) == node or not n_levels:
            nodes.append(node)
            return np.uint8(len(nodes) - 1)
        left = self._place_among(nodes, child, bins, n_levels - 1)
        right = self._place_among(nodes, child + 1, bins, n_levels - 1)
        return left + (right - left) * _goes_right(
            self.mask.item(node), bins[self.column[node]]
        )

    def output(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values over all trees."""
        total = np.zeros(bins.shape[1])
        values = self.value.astype(float)
        if self._suits_places(len(total)):
            terms = (
                take_unchecked(values[nodes], indices)
                for nodes, indices in self.places(bins)
            )
        else:
            terms = (take_unchecked(values, leaf) for leaf in self.leaves(bins))
        for term in terms:
            total += term
        return total


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble. A forest outputs a target mean; boosted trees output log-odds."""

    binning: Binning
    trees: Trees
    base: float
    is_boosted: bool
    low: float
    high: float

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw output: the base value plus the sum of its leaf values."""
        levels, inverse = deduplicate_rows(self.binning.levels(features))
        return self.base + self.trees.output(self.binning.bins(levels))[inverse]

    def from_output(self, output: np.ndarray) -> np.ndarray:
        """Convert raw outputs to predictions, clipping a forest's to the training target range."""
        return sigmoid(output) if self.is_boosted else output.clip(self.low, self.high)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability, or its expected value for a regression target."""
        return self.from_output(self.output(features))

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total split gain."""
        source = self.binning.source
        gains = np.bincount(source[self.trees.column], self.trees.gain, source[-1] + 1)
        return gains / (gains.sum() or 1.0)

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to the named arrays that `from_arrays` expects."""
        scalars = {
            name: getattr(self, name) for name in ("base", "is_boosted", "low", "high")
        }
        return vars(self.binning) | self.trees._asdict() | scalars

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "TreeModel":
        """Rebuild a model from its serialised arrays."""
        values = {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
        binning = Binning(*map(values.pop, ("edges", "source", "first", "sizes")))
        trees = Trees(*map(values.pop, Trees._fields))
        return cls(binning, trees, **values)
