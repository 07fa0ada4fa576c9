"""Check optimized tree traversal and sample counting against reference code on synthetic bins."""

import numpy as np
import pytest

from foldsafe.models import groves, trees
from foldsafe.models.binning import Binning
from foldsafe.models.blocks import Block
from foldsafe.models.bundles import bundle_features
from foldsafe.models.groves import Grove, TreeGrower, compute_sample_counts
from foldsafe.models.layout import Layout
from foldsafe.models.recipes import Forest


@pytest.mark.parametrize(
    "mask", [0, 1, 0b0110, 0b101101, 1 << 63, 2**64 - 1, 2**64 // 3]
)
def test_bins_route_right_exactly_when_set_in_bitmask(mask):
    bins = np.tile(np.arange(64, dtype=np.uint8), 400)

    assert trees._goes_right(mask, bins).tolist() == [
        mask >> bin_id & 1 for bin_id in bins.tolist()
    ]


@pytest.mark.parametrize("n_rows", [7, 8, 9, 5000])
def test_sum_draws_per_group_matches_numpy_reduceat(n_rows):
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 9, n_rows, np.uint8)
    group_starts = np.array([0, 1, 4, n_rows - 1])

    actual = groves._sum_draws_per_group(counts, group_starts)

    assert actual.tolist() == np.add.reduceat(counts, group_starts, dtype=int).tolist()


def test_deep_forest_routes_exactly_the_sampled_rows(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 9000
    config = Forest(max_depth=9)
    bins = rng.integers(0, 8, (9, n_rows), np.uint8)
    sampling_keys = rng.integers(0, 2**32, n_rows, np.uint32)
    grad = 50.0 * bins.sum(axis=0) - 1500
    hess = np.full(n_rows, 4096.0)
    block = Block(
        starts=np.arange(n_rows),
        lots=sampling_keys,
        bins=bins,
        bundles=bundle_features(bins),
    )
    binning = Binning.of([list(range(7))] * 8, Layout("abcdefgh", {"i": "1234567"}))
    grower, grove = TreeGrower(config, binning, 1, 4096.0), Grove.planted(0, 1)
    (counts,), descend = (
        compute_sample_counts(config, 1, range(1), sampling_keys),
        trees.Trees.descend,
    )
    monkeypatch.delattr(trees.Trees, "descend")

    while len(grove.open):
        histograms = grower.measure(grove, block, grad, hess)
        node_ids = descend(
            grove.trees, bins.astype(int), np.zeros(n_rows, int), np.arange(n_rows)
        )
        np.testing.assert_array_equal(next(grove.trees.leaves(bins)), node_ids)
        for sums, weights in zip(
            histograms, (counts * grad, counts * hess, counts > 0), strict=True
        ):
            expected = [np.bincount(node_ids, weights)] + [
                np.bincount(
                    bins[column, node_ids == node_id], weights[node_ids == node_id], 8
                )
                for node_id, columns in zip(
                    grove.open, grower._columns(grove)[0], strict=True
                )
                for column in columns
            ]
            np.testing.assert_array_equal(sums, np.concatenate(expected))
        grove = grower.grow(grove, *histograms)
    assert grove.trees.depth == 9
