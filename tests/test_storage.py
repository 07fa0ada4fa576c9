"""Tests for reading inputs and persisting outputs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from foldsafe.errors import InputError
from foldsafe.sources import workspace as workspace_module
from foldsafe.sources.keyed_table import KeyedTable
from foldsafe.sources.schemas import CSV_HEADERS
from foldsafe.sources.scratch import get_scratch_dir
from foldsafe.sources.tables import find_input_dir, read_manifest, read_test
from foldsafe.sources.workspace import Workspace
from tests.made_up import make_passenger, write_tables


def test_interrupted_write_preserves_last_committed_version(spark, workspace):
    workspace.write_table("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), workspace.new_version(
        "numbers"
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise KeyboardInterrupt

    assert workspace.read_table("numbers").count() == 3
    assert workspace.write_table("numbers", spark.range(5)).count() == 5
    assert len(list(workspace.history("numbers"))) == 2


def test_csv_round_trip_preserves_values(spark, workspace):
    texts = [None, "", " ", " a ", '"', '""', 'a "b", c', "\\", '\\"']
    texts += ["a\nb", "a\r\nb", "\r", "#", "ø𝒵"]
    rows = [(text, text, i / 7 if i else None) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, second string, amount double")

    workspace.write_csv("export", df)

    assert {
        tuple(row) for row in workspace.read_csv("export", df.schema).collect()
    } == set(rows)


def test_json_falls_back_to_default_and_merges_by_key(workspace):
    assert workspace.read_json("summary", "absent") == "absent"
    # Simulate a truncated JSON document.
    workspace.write_text("summary", '{"rows": ', "document.json")
    assert workspace.read_json("summary", "unreadable") == "unreadable"

    workspace.merge_json("summary", {"rows": 1, "note": "é"})
    workspace.merge_json("summary", {"rows": 2})

    assert workspace.read_json("summary") == {"rows": 2, "note": "é"}


def test_embed_writes_full_table_and_limits_inline_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr(workspace_module, "MAX_EMBEDDED_ROWS", 2)

    for n_rows in (2, 50):
        embedded = workspace.embed("table", spark.range(n_rows))
        assert spark.read.json(embedded.pop("path")).count() == n_rows
        assert embedded == {"n_rows": n_rows, "rows": [{"id": 0}, {"id": 1}]}


def test_keyed_table_stays_consistent_across_retries_failures_and_compaction(
    spark, workspace
):
    schema = StructType.fromDDL("id bigint, batch int")
    table = KeyedTable(workspace, "table", ["id"], schema, max_changes=2)
    expected = {}
    assert table.read().count() == 0

    for batch_id in range(6):
        previous_state = dict(expected)
        table.upsert(
            spark.range(batch_id, batch_id + 3).withColumn("batch", lit(batch_id)),
            batch_id,
        )
        table.upsert(spark.range(99).withColumn("batch", lit(-1)), batch_id)
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.read(before=batch_id).collect()) == previous_state

    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(3).withColumn("batch", raise_error("lost").cast("int")), 6
        )
    assert dict(table.read().collect()) == expected
    assert table.next_batch() == 6


def test_keyed_table_rewrites_snapshot_only_for_large_changes(spark, workspace):
    def make_batch_df(start, stop, batch_id):
        return spark.range(start, stop, numPartitions=1).withColumn(
            "batch", lit(batch_id)
        )

    table = KeyedTable(
        workspace, "table", ["id"], make_batch_df(0, 0, 0).schema, max_changes=2
    )
    key_ranges = [
        (0, 30_000),
        (0, 3),
        (2, 5),
        (4, 7),
        (1, 2),
        (6, 9),
        (5, 20_000),
        (0, 1),
    ]
    expected_states = [{}]
    for batch_id, key_range in enumerate(key_ranges):
        table.upsert(make_batch_df(*key_range, batch_id), batch_id)
        expected_states.append(
            expected_states[-1] | dict.fromkeys(range(*key_range), batch_id)
        )

    commit_types = [name.partition("-")[2] for name in workspace.names("table")]
    assert (
        commit_types
        == "snapshot changes changes merged changes merged changes snapshot".split()
    )
    for batch_id in range(3, len(expected_states)):
        assert sorted(table.read(batch_id).collect()) == sorted(
            expected_states[batch_id].items()
        )


def test_workspace_defaults_to_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Workspace(spark).root


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_find_input_dir_returns_first_dir_with_both_manifests(
    spark, tmp_path, odd_dir, bare_dir
):
    (tmp_path / "train.csv").write_text("")

    assert find_input_dir(spark, [str(tmp_path), odd_dir, bare_dir]) == odd_dir
    with pytest.raises(InputError, match="both"):
        find_input_dir(spark, str(tmp_path))


def test_csv_manifest_columns_are_mapped_by_header(spark, tmp_path):
    line = '7,2,"Ash, Mrs. Bo ""B""",female,,1,0,PC 1,7.25,,Q'
    (tmp_path / "test.csv").write_text(",".join(CSV_HEADERS["test"]) + "\n" + line)

    assert read_test(spark, str(tmp_path)).collect() == [
        (7, 2, 'Ash, Mrs. Bo "B"', "female", None, 1, 0, "PC 1", 7.25, None, "Q")
    ]


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    path = Path(
        write_tables(tmp_path, train_passengers=[make_passenger(1)]),
        "train_passengers.parquet",
    )
    pq.write_table(
        pq.read_table(path).drop_columns(["ticket", "age", "survived"]), path
    )

    with pytest.raises(InputError, match="columns: age, survived, ticket$"):
        read_manifest(spark, str(tmp_path), "train", check_columns=True)
