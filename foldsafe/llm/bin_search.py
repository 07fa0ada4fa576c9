"""Bin packing for a single shard: best-fit decreasing followed by swap-based local search.

Following Loh, Golden and Wasil (2008), the search maximizes the sum of squared bin loads. The sum
increases whenever tokens move from a less loaded bin to a more loaded one, which concentrates free
space in a few bins until they are empty.
"""

from itertools import combinations, groupby

import numpy as np

from foldsafe.llm import ragged

MAX_PASSES = 12


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin it fits in; return each item's bin ID."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    assignments = np.empty(len(sizes), np.int64)
    # Bit i of `free_space_mask` is set if some bin has exactly i units of free space.
    n_bins = free_space_mask = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return assignments


class _LocalSearch:
    def __init__(self, sizes: np.ndarray, assignments: np.ndarray, capacity: int):
        self.bin_of = assignments.copy()
        self._sizes = sizes.tolist()
        self._capacity = capacity
        self._fills = np.bincount(assignments, sizes).astype(np.int64)
        self._items: list[list[int]] = [[] for _ in self._fills]
        for item, bin_id in enumerate(assignments.tolist()):
            self._items[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply each underfull bin's best swaps, fullest first; return whether any were made."""
        sorted_bins = np.argsort(-self._fills, kind="stable").tolist()
        underfull_bins = [
            bin_id for bin_id in sorted_bins if self._is_underfull(bin_id)
        ]
        if len(underfull_bins) < 2:
            return False
        subsets = (entry for bin_id in underfull_bins for entry in self._lots(bin_id))
        candidates = np.array(
            sorted((size, ids[0], ids[-1]) for size, ids in subsets)
        ).T.copy()
        has_swapped = False
        for target in underfull_bins:
            while self._is_underfull(target) and self._swap(target, *candidates):
                has_swapped = True
        return has_swapped

    def _is_underfull(self, bin_id: int) -> bool:
        return 0 < self._fills[bin_id] < self._capacity

    def _lots(self, bin_id: int) -> list[tuple[int, tuple[int, ...]]]:
        """Return a bin's one- and two-item subsets as (total size, items), deduplicated by size."""
        size_of = self._sizes.__getitem__
        by_size = groupby(sorted(self._items[bin_id], key=size_of), key=size_of)
        items = [item for _, group in by_size for item in list(group)[:2]]
        pairs = {size_of(a) + size_of(b): (a, b) for a, b in combinations(items, 2)}
        return list((pairs | {size_of(item): (item,) for item in items}).items())

    def _swap(
        self, target: int, totals: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> bool:
        """Apply the best improving move, 1-for-1 swap or 2-for-1 swap for `target`, if any."""
        subsets = [(0, ()), *self._lots(target)]
        out_sizes, out_counts = np.array(
            [(size, len(items)) for size, items in subsets]
        ).T
        load = self._fills[target]
        lo, hi = np.searchsorted(
            totals, [out_sizes, out_sizes + self._capacity - load], "right"
        )
        in_idx = ragged.spans(lo, hi - lo)
        out_idx = np.repeat(np.arange(len(subsets)), hi - lo)

        first = firsts[in_idx]
        last = lasts[in_idx]
        delta = totals[in_idx] - out_sizes[out_idx]
        source = self.bin_of[first]
        is_feasible = (source == self.bin_of[last]) & (source != target)
        is_feasible &= self._fills[source] < self._capacity
        is_feasible &= (first == last) | (out_counts[out_idx] == 1)
        gains = delta * (load + delta - self._fills[source]) * is_feasible
        if gains.max(initial=0) <= 0:
            return False
        best = gains.argmax()
        self._move({int(first[best]), int(last[best])}, target)
        self._move(subsets[out_idx[best]][1], int(source[best]))
        return True

    def _move(self, items, target: int) -> None:
        for item in items:
            source = self.bin_of[item]
            self._items[source].remove(item)
            self._items[target].append(item)
            self._fills[source] -= self._sizes[item]
            self._fills[target] += self._sizes[item]
            self.bin_of[item] = target


def improve_by_swaps(
    sizes: np.ndarray, assignments: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each item's bin ID after local search. Emptied bins leave gaps in the ID sequence."""
    search = _LocalSearch(sizes, assignments, capacity)
    for _ in range(MAX_PASSES):
        if not search.sweep():
            break
    return search.bin_of
