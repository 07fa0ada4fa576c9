"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of texts.

In each tree, a text's label is a sequence of MinHash values, and the sorted labels form a prefix
trie. A query starts at the leaves and shortens the required prefix until a neighbour at the
similarity threshold would be found with the target recall. The stopping depth varies by text: the
larger its MinHash values, the more likely a neighbour has smaller ones, and the shorter the prefix
must be.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foldsafe.errors import InputError
from foldsafe.llm import ragged
from foldsafe.llm.segments import words
from foldsafe.llm.tiles import Tile

# A set of trees is stored as a 32-bit bitmask.
N_TREES = 32
TREE_HEIGHT = 8
_SHINGLES_IN_CACHE = 1 << 16
_SHINGLES_PER_PRODUCT = 2048
_ROWS_PER_MATCH = 128


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's `width`-word shingles, and the per-text bounds.

    Words are split on whitespace and lowercased. A text with fewer than `width` words yields a
    single shingle.
    """
    segments = words(texts)
    lowered = ragged.to_pylist(pc.utf8_lower(segments.distinct).cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(lowered)
    )
    n_words = np.diff(segments.bounds)
    n_shingles = np.where(n_words > 0, (n_words - width + 1).clip(1), 0)

    starts = segments.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(segments.codes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[ragged.spans(starts, n_words)] = hashes[segments.codes]
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[offset : offset + len(shingles)]
    return ragged.mix64(
        shingles[ragged.spans(starts, n_shingles)]
    ), ragged.lengths_to_bounds(n_shingles)


class _Tries:
    """Prefix tries stored as per-tree label sort orders and longest common prefix (LCP) arrays."""

    def __init__(self, labels: np.ndarray):
        by_tree = labels.transpose(1, 0, 2)
        self._order = np.lexsort(by_tree.transpose(2, 0, 1)[::-1])
        sorted_labels = np.take_along_axis(by_tree, self._order[:, :, None], axis=1)
        self._matched = np.cumprod(
            sorted_labels == np.roll(sorted_labels, 1, axis=1), axis=2
        ).sum(axis=2)

    def shared_trees(
        self, depth: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return, for each pair, a bitmask of the trees in which it shares a node at `depth`."""
        nodes = np.empty(self._order.shape, np.int32)
        np.put_along_axis(
            nodes, self._order, np.cumsum(self._matched < depth, axis=1), axis=1
        )
        left_nodes = nodes.T[left]
        right_nodes = nodes.T[right]
        tree_masks = np.empty((len(left), len(right)), np.uint32)
        for start in range(0, len(left), _ROWS_PER_MATCH):
            is_same_node = (
                left_nodes[start : start + _ROWS_PER_MATCH, None] == right_nodes
            )
            packed = np.packbits(is_same_node, bitorder="little").view("<u4")
            tree_masks[start : start + _ROWS_PER_MATCH] = packed.reshape(-1, len(right))
        return tree_masks


@dataclass(frozen=True)
class _ShingleSets:
    """An inverted index of distinct (shingle, text) pairs, sorted by shingle id."""

    shingle: np.ndarray
    text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bounds: np.ndarray) -> "_ShingleSets":
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text = ragged.row_indices(bounds).astype(np.int32)[order]
        is_new_shingle = np.append(True, hashes[1:] != hashes[:-1])
        is_new_pair = is_new_shingle | (text != np.roll(text, 1))
        sizes = np.bincount(text[is_new_pair], minlength=len(bounds) - 1)
        return cls(
            np.cumsum(is_new_shingle, dtype=np.int32)[is_new_pair],
            text[is_new_pair],
            sizes,
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles shared by pairs of different texts, via an incidence matrix product."""
        is_queried = np.zeros(len(self.sizes), bool)
        is_queried[left] = is_queried[right] = True
        shingle = self.shingle[is_queried[self.text]]
        text = self.text[is_queried[self.text]]
        is_shared = np.bincount(shingle) > 1
        entry_mask = is_shared[shingle]
        column = (np.cumsum(is_shared) - 1)[shingle[entry_mask]]
        text = text[entry_mask]

        counts = np.zeros((len(left), len(right)))
        n_columns = is_shared.sum()
        for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
            width = min(_SHINGLES_PER_PRODUCT, n_columns - start)
            chunk = slice(*np.searchsorted(column, [start, start + width]))
            incidence = np.zeros((len(self.sizes), width), np.float32)
            incidence[text[chunk], column[chunk] - start] = 1
            counts += incidence[left] @ incidence[right].T
        return counts


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds pairs at the Jaccard similarity `threshold` with a target `recall`."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self._average_miss(1) > 1 - self.recall:
            raise InputError(
                f"{N_TREES} trees cannot reach {self.recall} at {self.threshold}"
            )

    @cached_property
    def root_depth(self) -> int:
        """Depth of the subtree roots: one level above the deepest that meets `recall` on average."""
        valid_depths = [
            d
            for d in range(1, TREE_HEIGHT + 1)
            if self._average_miss(d) <= 1 - self.recall
        ]
        return max(1, max(valid_depths) - 1)

    def labels(self, hashes: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
        """Return MinHash values indexed by text, tree and level, down to `depth`."""
        factors = np.random.default_rng(self.seed).integers(
            1 << 32, size=(TREE_HEIGHT, N_TREES)
        )
        factors = factors.astype(np.uint32) | 1
        hashes32 = hashes.astype(np.uint32) | 1
        minhashes = np.zeros((depth * N_TREES, len(bounds) - 1), np.uint32)
        for start, stop in ragged.iter_row_ranges(bounds, _SHINGLES_IN_CACHE):
            non_empty = start + np.flatnonzero(np.diff(bounds[start : stop + 1]))
            chunk = hashes32[bounds[start] : bounds[stop]]
            offsets = bounds[non_empty] - bounds[start]
            batch_size = max(1, 4 * _SHINGLES_IN_CACHE // max(len(chunk), 1))
            for i in range(0, len(minhashes) if len(non_empty) else 0, batch_size):
                products = factors[:depth].ravel()[i : i + batch_size, None] * chunk
                minhashes[i : i + batch_size, non_empty] = np.minimum.reduceat(
                    products, offsets, axis=1
                )
        return minhashes.reshape(depth, N_TREES, -1).T

    def subtrees(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the 64-bit id of each text's node at `root_depth`, indexed by text and tree."""
        labels = self.labels(hashes, bounds, self.root_depth)
        node_ids = np.arange(N_TREES, dtype=np.uint64) << np.uint64(32)
        for level in range(self.root_depth):
            node_ids = ragged.mix64(node_ids + labels[:, :, level])
        return node_ids.astype(np.int64)

    def stopping_depths(self, labels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each text's longest prefix length that meets `recall`, floored at `root_depth`.

        A neighbour at the threshold may lack some of the text's shingles, in which case each MinHash
        value matches with the average probability. It may instead have extra shingles, in which
        case a value matches only if none of them has a smaller hash.
        """
        n_extra = sizes[:, None, None] * (1 / self.threshold - 1)
        match_probs = np.cumprod((1 - labels / 2.0**32) ** n_extra, axis=2)
        miss_probs = np.prod(1 - match_probs, axis=1)
        depths = np.full(len(labels), TREE_HEIGHT)
        for depth in range(TREE_HEIGHT, self.root_depth, -1):
            miss_prob = np.maximum(miss_probs[:, depth - 1], self._average_miss(depth))
            depths[miss_prob > 1 - self.recall] = depth - 1
        return depths

    def links(self, tile: Tile) -> np.ndarray:
        """Return a mask of the tile's candidate pairs whose Jaccard similarity meets the threshold.

        Each member has a `text` and a `trees` bitmask of the trees whose subtrees its cell searches.
        A pair is assigned to the first tree in which it shares a subtree, so only one cell emits it.
        """
        hashes, bounds = shingle_hashes(tile.column("text"), self.shingle_words)
        labels = self.labels(hashes, bounds, TREE_HEIGHT)
        shingle_sets = _ShingleSets.of(hashes, bounds)
        tries = _Tries(labels)
        depths = self.stopping_depths(labels, shingle_sets.sizes)

        shared_mask = tries.shared_trees(self.root_depth, tile.left, tile.right)
        searched_mask = (
            tile.column("trees").to_numpy().astype(np.uint32)[tile.left, None]
        )
        is_assigned = tile.pairs() & (shared_mask & -shared_mask & searched_mask > 0)
        matches = np.zeros_like(is_assigned)
        for depth in np.unique(depths):
            reaches_depth = (depths[tile.left, None] <= depth) | (
                depths[tile.right] <= depth
            )
            matches |= (
                is_assigned
                & reaches_depth
                & (tries.shared_trees(depth, tile.left, tile.right) > 0)
            )

        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        left, right = tile.left[rows], tile.right[columns]
        overlap = shingle_sets.overlaps(left, right)
        jaccard = overlap / (
            shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - overlap
        )
        matches[np.ix_(rows, columns)] &= jaccard >= self.threshold
        return matches

    def _average_miss(self, depth: int) -> float:
        return (1 - self.threshold**depth) ** N_TREES
