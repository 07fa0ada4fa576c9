"""Tests for cross-partition deduplication and cached sample counts. All data is synthetic."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from foldsafe.models import blocks, ensembles
from foldsafe.models.binned_blocks import build_binned_blocks
from foldsafe.models.binning import fit_binnings
from foldsafe.models.layout import Layout
from foldsafe.models.recipes import BoostingConfig, Forest
from tests.test_learners import make_matrix


def load_stored_blocks(matrix):
    stored = build_binned_blocks(
        matrix, fit_binnings(matrix, [0], 32), of_fitting=False
    )
    return [pickle.loads(row.block) for row in stored.frame.collect()]


def test_deduplicates_rows_across_partitions(spark):
    x = np.column_stack(np.divmod(np.arange(8000) % 400, 20))
    matrix = make_matrix(spark, x, x[:, 0] > 9, Layout("ab"), 8000)

    stored_blocks = load_stored_blocks(replace(matrix, rows=matrix.rows.repartition(4)))

    assert sum(len(block.lots) for block in stored_blocks) == 8000
    assert sum(len(block.starts) for block in stored_blocks) == 400


def test_hot_key_is_spread_across_shards(spark):
    stored_blocks = load_stored_blocks(
        make_matrix(spark, np.zeros((4000, 1)), np.ones(4000), Layout("a"), 4000)
    )

    assert [1800 < len(block.lots) < 2200 for block in stored_blocks] == [True, True]


@pytest.mark.parametrize(
    ("recipe", "target"),
    [(BoostingConfig(48), "survived"), (Forest(20, 6), "survived"), (Forest(20), "y")],
)
def test_cached_sample_counts_produce_identical_trees(
    spark, monkeypatch, recipe, target
):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 6, (4000, 3))
    matrix = make_matrix(
        spark, x, rng.random(4000) < x.mean(axis=1) / 5, Layout("abc"), 3900
    )
    df = matrix.rows.withColumn(
        "y", matrix.rows.passenger_id % 7 + matrix.rows.features[0]
    )
    matrix = replace(matrix, rows=df, target=target)
    fit_specs = {(0, "own"): (recipe, 1)}
    _, uncached_models = ensembles.grow_ensembles(matrix, fit_specs, keep=[0])
    cached_trees = set()
    original_take = blocks.Blocks.take

    def spy_take(stored, steps):
        for row in stored.frame.collect():
            cached_trees.update(pickle.loads(row.block).tallies.get("own", ()))
        return original_take(stored, steps)

    monkeypatch.setattr(blocks.Blocks, "take", spy_take)
    monkeypatch.setattr(ensembles, "MIN_TALLIED_ROWS", 0)
    _, cached_models = ensembles.grow_ensembles(matrix, fit_specs, keep=[0])

    assert len(cached_trees) > recipe.n_trees / 2
    np.testing.assert_equal(
        cached_models[0, "own"].to_arrays(), uncached_models[0, "own"].to_arrays()
    )
