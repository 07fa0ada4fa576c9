"""A stacked ensemble trains packed splits in batches and keeps only their scores. Test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
from foldsafe.operators import splits
from foldsafe.operators.splits import SplitPlan
from foldsafe.session import run_concurrently
from foldsafe.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_as_parquet,
    get_scratch_dir,
)


def list_stored_folders(spark):
    return set(Path(urlparse(get_scratch_dir(spark)).path).iterdir())


def test_cleanup_removes_intermediates_and_keeps_result(spark):
    existing_df = materialize(spark.range(10))
    existing_folders = list_stored_folders(spark)

    def compute():
        first_df, second_df = run_concurrently(
            spark,
            lambda: materialize(existing_df),
            lambda: materialize_as_parquet(existing_df),
        )
        return first_df.union(second_df)

    result_df = materialize_and_clean_up(spark, compute)

    assert len(list_stored_folders(spark) - existing_folders) == 1
    assert (result_df.count(), existing_df.count()) == (20, 10)


def test_batches_cover_each_split_once_and_preserve_folds(spark, monkeypatch):
    train_df = spark.range(40).selectExpr("id AS passenger_id", "id % 2 AS survived")
    plan = SplitPlan([1, 2], [1, 2])
    packed_splits = plan.pack(train_df)
    monkeypatch.setattr(splits, "ROWS_PER_TURN", 100)

    batches = packed_splits.in_turns(40)

    split_ids_by_batch = [list(batch.among(plan.seeds)) for batch in batches]
    assert split_ids_by_batch == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11]]
    rows = [row for batch in batches for row in batch.unpack().collect()]
    assert sorted(rows) == sorted(packed_splits.unpack().collect())
