"""Tests for delivery ingestion and update merging."""

import pytest
from pyspark.sql.functions import col

from foldsafe.jobs import load_expected_sql
from foldsafe.plans.intake import ingest_manifest_files, upsert_manifest
from foldsafe.plans.intake.deliveries import read_ingested
from foldsafe.plans.intake.updates import (
    merge_updates,
    init_manifest_table,
    open_manifest_table,
)
from foldsafe.sources.schemas import CSV_HEADERS
from foldsafe.sources.tables import read_table, read_test, read_train
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import read_rows, write_tables

VALID_LINE = '1,3,"Ash, Mr. Al",male,22,0,0,PC 1,7.25,,S'


def make_delivery_rows(delivery_id, *lines):
    raw_lines = [",".join(CSV_HEADERS["test"]), *lines]
    return [
        {
            "delivery_id": delivery_id,
            "file_name": "test.csv",
            "line_no": line_no,
            "raw_line": line,
        }
        for line_no, line in enumerate(raw_lines, 1)
    ]


def test_every_data_line_is_accepted_or_quarantined(spark, odd_dir, workspace):
    ingest_manifest_files(spark, odd_dir, workspace.root)

    tables = {
        name: read_ingested(workspace, name) for name in ("train", "test", "quarantine")
    }
    ingested_keys = [tuple(row[:3]) for df in tables.values() for row in df.collect()]
    source_keys = {
        tuple(row.values())[:3] for row in read_rows(odd_dir, "manifest_lines")
    }
    assert sorted(ingested_keys) == sorted(key for key in source_keys if key[2] > 1)
    assert (
        "survived" in tables["train"].columns
        and "survived" not in tables["test"].columns
    )


def test_quarantined_lines_include_rejection_reason(spark, tmp_path, workspace):
    # Synthetic input with one error per line.
    expected_reasons = {
        VALID_LINE[:9]: "open_quote",
        VALID_LINE + ",more": "field_count",
        "": "field_count",
        VALID_LINE.replace("22", "old"): "bad_age",
        VALID_LINE.replace("PC 1", " "): "bad_ticket",
        "9" * 20 + VALID_LINE: "bad_passenger_id",
    }
    data_dir = write_tables(
        tmp_path, manifest_lines=make_delivery_rows(1, *expected_reasons)
    )

    assert ingest_manifest_files(spark, data_dir, workspace.root).isEmpty()
    quarantined_rows = read_ingested(workspace, "quarantine").collect()
    assert {row.raw_line: row.reason for row in quarantined_rows} == expected_reasons


def test_rerun_overwrites_only_reingested_deliveries(spark, tmp_path, workspace):
    first = make_delivery_rows(
        1, VALID_LINE, VALID_LINE, "broken"
    ) + make_delivery_rows(2, VALID_LINE)
    second = make_delivery_rows(1, "7" + VALID_LINE)

    for name, lines in [("first", first), ("second", second), ("again", second)]:
        data_dir = write_tables(tmp_path / name, manifest_lines=lines)
        ingest_manifest_files(spark, data_dir, workspace.root)

    ingested_df = read_ingested(workspace, "test").select("delivery_id", "passenger_id")
    assert sorted(ingested_df.collect()) == [(1, 71), (2, 1)]
    assert read_ingested(workspace, "quarantine").isEmpty()


@pytest.mark.parametrize("batches", [(2, 1, 0), (1, 0, 1, 2, 0)])
def test_merge_updates_is_order_independent_and_idempotent(
    spark, odd_dir, workspace, batches
):
    manifest = open_manifest_table(workspace)
    init_manifest_table(manifest, read_train(spark, odd_dir), read_test(spark, odd_dir))
    updates_df = read_table(spark, odd_dir, "manifest_updates")

    for batch_id in batches:
        merge_updates(manifest, updates_df.filter(col("update_id") % 3 == batch_id))

    expected = run_sql(load_expected_sql(upsert_manifest), odd_dir)
    assert_same_rows(manifest.read().drop("update_id").toArrow(), expected)
