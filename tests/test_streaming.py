"""Streaming jobs match the batch result regardless of arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldsafe import streaming
from foldsafe.jobs import load_expected_sql
from foldsafe.sources.keyed_table import KeyedTable
from foldsafe.sources.workspace import Workspace
from foldsafe.streaming.feeds import BACKLOG_BATCHES, deduplicate_stream, read_feed
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import read_rows, update, write_table

FEED_BY_JOB = {
    "stream_latest_manifest": "manifest_updates",
    "stream_cohort_predictions": "manifest_updates",
    "stream_ticket_registry": "manifest_updates",
    "stream_drift_monitor": "test_scores",
    "stream_blend_scores": "test_scores",
}


def write_feed_file(data_dir, table_name, part_number, rows):
    write_table(
        data_dir / f"{table_name}.parquet" / f"part-{part_number}.parquet",
        table_name,
        rows,
    )


def count_committed_batches(workspace):
    return len(list(Path(workspace.root).glob("checkpoints/*/commits/[0-9]*")))


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_restart_processes_only_new_files(spark, odd_dir, tmp_path, workspace, name):
    job = getattr(streaming, name)
    rows = read_rows(odd_dir, FEED_BY_JOB[name])
    write_feed_file(
        tmp_path, "train_passengers", 0, read_rows(odd_dir, "train_passengers")
    )

    write_feed_file(tmp_path, FEED_BY_JOB[name], 0, rows[150:])
    job(spark, str(tmp_path), workspace.root)
    write_feed_file(tmp_path, FEED_BY_JOB[name], 1, rows[:200])
    job(spark, str(tmp_path), workspace.root)
    result_df = job(spark, str(tmp_path), workspace.root)

    assert count_committed_batches(workspace) == 2
    assert_same_rows(result_df.toArrow(), run_sql(load_expected_sql(job), odd_dir))


@pytest.mark.parametrize(
    ("name", "fatal_write"),
    [
        ("stream_blend_scores", 2),
        ("stream_ticket_registry", 3),
        ("stream_ticket_registry", 4),
    ],
)
def test_crash_between_upsert_and_commit_creates_no_duplicates(
    spark, odd_dir, workspace, monkeypatch, name, fatal_write
):
    job = getattr(streaming, name)
    original_upsert = KeyedTable.upsert
    written_batch_ids = []

    def upsert_then_crash(table, df, batch_id):
        original_upsert(table, df, batch_id)
        written_batch_ids.append(batch_id)
        if len(written_batch_ids) == fatal_write:
            raise OSError("made up for the test: the process dies here")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_crash)
    with pytest.raises(StreamingQueryException):
        job(spark, odd_dir, workspace.root)
    assert count_committed_batches(workspace) == 1

    result_df = job(spark, odd_dir, workspace.root)

    assert_same_rows(result_df.toArrow(), run_sql(load_expected_sql(job), odd_dir))


def test_crash_after_appending_predictions_creates_no_duplicates(
    spark, odd_dir, workspace, monkeypatch
):
    job = streaming.stream_cohort_predictions
    original_write = Workspace.write_table

    def write_then_crash(self, table_name, df):
        write_result = original_write(self, table_name, df)
        if table_name.endswith("1"):
            raise OSError("made up for the test: the process dies here")
        return write_result

    monkeypatch.setattr(Workspace, "write_table", write_then_crash)
    with pytest.raises(StreamingQueryException):
        job(spark, odd_dir, workspace.root)

    result_df = job(spark, odd_dir, workspace.root)

    assert count_committed_batches(workspace) == BACKLOG_BATCHES
    assert_same_rows(result_df.toArrow(), run_sql(load_expected_sql(job), odd_dir))


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path, workspace):
    write_feed_file(
        tmp_path,
        "manifest_updates",
        0,
        [update(1, 7, changed=1)] * 5000 + [update(2, 7, 2)],
    )
    deduplicated_df = deduplicate_stream(
        read_feed(str(tmp_path), "manifest_updates", workspace), ["update_id"]
    )

    query = (
        deduplicated_df.writeStream.format("noop").trigger(availableNow=True).start()
    )
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_empty_feed_returns_no_rows(spark, tmp_path, workspace, name):
    write_feed_file(tmp_path, "train_passengers", 0, [])
    (tmp_path / f"{FEED_BY_JOB[name]}.parquet").mkdir()

    assert getattr(streaming, name)(spark, str(tmp_path), workspace.root).isEmpty()


def test_ticket_change_removes_passenger_from_old_ticket(spark, tmp_path, workspace):
    updates = [
        update(1, 7, changed=1, ticket="old", survived=1),
        update(3, 7, changed=3, ticket=" new ", survived=0, sex="female"),
        update(2, 7, changed=2, ticket="late", survived=1),
    ]
    for part_number, row in enumerate(updates):
        write_feed_file(tmp_path, "manifest_updates", part_number, [row])

    registry_df = streaming.stream_ticket_registry(spark, str(tmp_path), workspace.root)

    assert count_committed_batches(workspace) == 3
    assert registry_df.collect() == [("new", 1, 0, 1, 0, "perished")]
