"""Check that histograms built for multiple trees in one pass are exact. All data is synthetic."""

import numpy as np
import pytest

from foldsafe.models import blocks, groves
from foldsafe.models.binning import Binning
from foldsafe.models.blocks import Block
from foldsafe.models.bundles import bundle_features
from foldsafe.models.groves import Grove, TreeGrower, compute_sample_counts
from foldsafe.models.layout import Layout
from foldsafe.models.recipes import BoostingConfig
from tests.test_folded_kinds import load_stored_blocks
from tests.test_learners import make_matrix


@pytest.mark.parametrize(
    "recipe", [BoostingConfig(), BoostingConfig(row_share=1.0, feature_share=0.7)]
)
@pytest.mark.parametrize("scale", [2.0**12, 2.0**30])
def test_joint_histograms_match_brute_force(monkeypatch, recipe, scale):
    rng = np.random.default_rng(0)
    n_rows = 40_000
    n_trees = 7
    bins = rng.integers(0, 8, (6, n_rows), np.uint8)
    sampling_keys = rng.integers(0, 2**32, n_rows, np.uint32)
    grad = scale * (bins[5] % 3 - (bins[2] > 4) * 1.0 - (bins[3] > 1)) + bins[0]
    hess = scale + bins[4]
    row_ids = np.tile(np.arange(n_rows), (n_trees, 1))
    block = Block(
        starts=np.arange(n_rows),
        lots=sampling_keys,
        bins=bins,
        bundles=bundle_features(bins),
    )
    binning = Binning.of([list(range(7))] * 5, Layout("abcde", {"f": "1234567"}))
    grower, grove = TreeGrower(recipe, binning, 1, scale), Grove.planted(0, n_trees)
    counts = compute_sample_counts(recipe, 1, range(n_trees), sampling_keys)
    monkeypatch.delattr(TreeGrower, "_histograms")

    assert len(list(groves._iter_joint_outcomes(grove.trees.places(bins), counts))) == 2
    for _ in range(4):
        histograms = grower.measure(grove, block, grad, hess)
        node_ids = grove.trees.descend(
            bins.astype(int), np.indices(row_ids.shape)[0], row_ids
        )
        for sums, weights in zip(
            histograms, (counts * grad, counts * hess, counts), strict=True
        ):
            expected = [np.bincount(node_ids.ravel(), weights.ravel())] + [
                np.bincount(
                    column[row_ids[node_ids == node_id]],
                    weights[node_ids == node_id],
                    8,
                )
                for node_id in grove.open
                for column in bins
            ]
            np.testing.assert_array_equal(sums, np.concatenate(expected))
        grove = grower.grow(grove, *histograms)


def test_unique_rows_are_stored_separately_from_duplicates(spark, monkeypatch):
    x = np.column_stack(np.divmod(np.arange(1000) % 900, 30))
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 20)

    stored = load_stored_blocks(make_matrix(spark, x, x[:, 0] > 9, Layout("ab"), 1000))

    assert (
        sum(len(block.lots) for block in stored if len(block.lots) == len(block.starts))
        == 800
    )
    assert sum(len(block.lots) for block in stored) == 1000
