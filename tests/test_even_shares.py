"""Large splits are partitioned evenly across tasks to limit idle time on each core."""

import math
from types import SimpleNamespace

import pytest

from foldsafe.models.blocks import Dealing


def make_task_assignment(n_splits, n_rows, cores):
    session = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))
    sizes = dict.fromkeys(range(n_splits), n_rows)
    matrix = SimpleNamespace(
        rows=SimpleNamespace(sparkSession=session), n_fitting=sizes
    )
    return Dealing.of(matrix, sizes)


@pytest.mark.parametrize(
    ("n_splits", "cores"), [(5, 8), (3, 8), (5, 12), (5, 14), (2, 5)]
)
def test_largest_task_is_close_to_mean_load_per_core(n_splits, cores):
    assignment = make_task_assignment(n_splits, 800_000, cores)

    n_shards = sum(assignment.shares.values())
    assert math.ceil(n_shards / assignment.n_tasks) <= 1.25 * n_shards / cores


def test_small_splits_are_not_over_partitioned():
    assert set(make_task_assignment(5, 80_000, 8).shares.values()) == {2}
