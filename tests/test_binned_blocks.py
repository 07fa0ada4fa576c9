"""Deduplicated rows and bundled features match brute-force histograms on synthetic bins."""

import pickle

import numpy as np
import pytest

from foldsafe.models.binned_blocks import build_binned_blocks
from foldsafe.models.binning import Binning, fit_binnings
from foldsafe.models.blocks import Block
from foldsafe.models.bundles import (
    bundle_features,
    deduplicate_rows,
    group_identical_rows,
)
from foldsafe.models.groves import Grove, TreeGrower, compute_sample_counts
from foldsafe.models.layout import Layout
from foldsafe.models.recipes import BoostingConfig, Forest
from tests.test_learners import make_matrix


@pytest.mark.parametrize(
    "recipe", [BoostingConfig(), Forest(max_depth=4, feature_share=1.0)]
)
@pytest.mark.parametrize("scale", [2.0**12, 2.0**30])
def test_histograms_match_brute_force(recipe, scale):
    rng, n_rows = np.random.default_rng(0), 30_000
    independent_bins = rng.integers(0, 8, (5, n_rows), np.uint8)
    bins = np.vstack([independent_bins[:2] // 2, independent_bins])
    order, starts = group_identical_rows(bins)
    bins, sampling_keys = bins.take(order, axis=1), rng.integers(
        0, 2**32, n_rows, np.uint32
    )
    gradient = scale * (bins[6] % 3 - (bins[2] > 4) * 1.0 - (bins[3] > 1)) + 1
    weight = scale + bins[4]
    unique_bins = bins.take(starts, axis=1)
    block = Block(
        starts=starts,
        lots=sampling_keys,
        bins=unique_bins,
        bundles=bundle_features(unique_bins),
    )
    binning = Binning.of([list(range(7))] * 6, Layout("abcdef", {"g": "1234567"}))
    grower, grove = TreeGrower(recipe, binning, 1, scale), Grove.planted(0, 3)
    counts = compute_sample_counts(recipe, 1, range(3), sampling_keys)
    rows = np.tile(np.arange(n_rows), (3, 1))

    assert len(starts) < n_rows and len(block.bundles) < 4
    for _ in range(4):
        histograms = grower.measure(grove, block, gradient[starts], weight[starts])
        node_ids = grove.trees.descend(
            bins.astype(int), np.indices(rows.shape)[0], rows
        )
        for sums, values in zip(
            histograms, (counts * gradient, counts * weight, counts > 0), strict=True
        ):
            expected = [np.bincount(node_ids.ravel(), values.ravel())] + [
                np.bincount(
                    column[rows[node_ids == open_node]],
                    values[node_ids == open_node],
                    8,
                )
                for open_node in grove.open
                for column in bins
            ]
            np.testing.assert_array_equal(sums, np.concatenate(expected))
        grove = grower.grow(grove, *histograms)


def test_deduplicates_rows_too_wide_for_one_integer_key():
    levels = np.tile(63 * np.eye(40, dtype=np.int16), 2)

    distinct, inverse = deduplicate_rows(levels)

    assert distinct.shape == (40, 40) and (distinct[:, inverse] == levels).all()


def test_duplicate_rows_are_stored_once_per_block(spark):
    x = np.arange(4000)[:, None] % 5
    matrix = make_matrix(spark, x, x[:, 0] > 2, Layout("a"), 4000)

    stored = build_binned_blocks(
        matrix, fit_binnings(matrix, [0], 32), of_fitting=False
    )

    blocks = [pickle.loads(row.block) for row in stored.frame.collect()]
    assert sum(len(block.lots) for block in blocks) == 4000
    assert all(block.bins.shape[1] <= 5 for block in blocks)
