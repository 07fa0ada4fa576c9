"""Row deduplication and feature bundling, which speed up aggregation without changing any sum.

Rows with identical bins follow the same path through every tree, so they are processed as one group.
Columns with few distinct bin combinations are aggregated together as one bundle.
"""

from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np

MAX_COMBINATIONS = 1024
# With fewer rows per combination, unbundling the sums costs more than bundling saves.
ROWS_PER_COMBINATION = 32

# Bundled `columns`, their `bins` by column and combination, and each row's combination (`codes`).
Bundle = SimpleNamespace


def group_identical_rows(
    columns: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of small non-negative integers; return the order and each group's start offset."""
    key, cardinality = 0, 1
    for column in columns:
        size = int(column.max()) + 1
        if cardinality * size >= 1 << 63:
            unique_keys, key = np.unique(key, return_inverse=True)
            cardinality = len(unique_keys)
        key = key * size + column.astype(np.int64)
        cardinality = cardinality * size
    order = np.argsort(key)
    return order, np.flatnonzero(np.diff(key[order], prepend=-1))


def deduplicate_rows(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (n_columns, n_rows) levels or bins; return unique rows and the inverse index."""
    order, starts = group_identical_rows(levels)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return levels.take(order[starts], axis=1), inverse


def get_bin_membership(bundle: Bundle) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed (column, bin) pairs and a mask of the combinations containing each.

    The result is cached on the loaded bundle and reused by all trees.
    """
    if not hasattr(bundle, "members"):
        is_present = np.zeros((len(bundle.columns), int(bundle.bins.max()) + 1), bool)
        np.put_along_axis(is_present, bundle.bins, True, axis=1)
        positions, bins = np.nonzero(is_present)
        has_bin = bundle.bins[positions] == bins.astype(np.uint8)[:, None]
        bundle.members = np.array(bundle.columns)[positions], bins, has_bin
    columns, bins, has_bin = bundle.members
    return columns, bins, has_bin.astype(float)


def _add_column(bundle: Bundle, column: int, column_bins: np.ndarray) -> Bundle:
    """Return a new bundle extended by `column`, given that column's bin for each row."""
    size = int(column_bins.max()) + 1
    pair_codes = bundle.codes.astype(np.intp) * size + column_bins
    is_present = np.bincount(pair_codes) > 0
    old_codes, new_bins = np.divmod(np.flatnonzero(is_present), size)
    return Bundle(
        columns=[*bundle.columns, column],
        bins=np.vstack([bundle.bins[:, old_codes], new_bins.astype(np.uint8)]),
        codes=(np.cumsum(is_present) - 1).astype(np.uint16).take(pair_codes),
    )


def bundle_features(bins: np.ndarray) -> list[Bundle]:
    """Greedily add columns, most bins first, to the bundle with the lowest combination growth."""
    max_combinations = min(MAX_COMBINATIONS, bins.shape[1] // ROWS_PER_COMBINATION)
    empty_bundle = Bundle(
        columns=[], bins=np.zeros((0, 1), np.uint8), codes=np.zeros_like(bins[0])
    )
    bundles: list[Bundle] = []
    for column in np.argsort(bins.max(axis=1), kind="stable")[::-1].tolist():
        candidates = [_add_column(bundle, column, bins[column]) for bundle in bundles]
        growth_ratios = [
            (candidate.bins.shape[1] / bundles[i].bins.shape[1], i)
            for i, candidate in enumerate(candidates)
            if candidate.bins.shape[1] <= max_combinations
        ]
        if growth_ratios:
            _, best_index = min(growth_ratios)
            bundles[best_index] = candidates[best_index]
        else:
            bundles.append(_add_column(empty_bundle, column, bins[column]))
    return bundles
