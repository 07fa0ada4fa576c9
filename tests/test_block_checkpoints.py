"""Training retains a single block checkpoint regardless of the number of passes."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from foldsafe.models.blocks import Blocks
from foldsafe.models.layout import Layout
from foldsafe.sources.scratch import get_scratch_dir
from tests.test_learners import make_matrix


def test_updating_blocks_replaces_previous_checkpoint(spark):
    x = np.arange(100)[:, None]
    matrix = make_matrix(spark, x, x[:, 0] % 2, Layout("a"), 100)
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_checkpoints = set(scratch_dir.glob("rdd-*"))

    versions = [Blocks.of(matrix, [0], lambda _, block: block)]
    for _ in range(3):
        versions.append(versions[-1].updated(lambda _, block: block))

    assert len(set(scratch_dir.glob("rdd-*")) - existing_checkpoints) == 1
    assert (
        versions[-1].scores(lambda _, block: {"own": block.target}, True).count() == 100
    )
