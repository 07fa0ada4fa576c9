"""Upsert new and corrected passenger records into the manifest table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from foldsafe.operators.versions import filter_newer_updates
from foldsafe.settings import ID
from foldsafe.sources.keyed_table import KeyedTable
from foldsafe.sources.schemas import SCHEMAS
from foldsafe.sources.tables import read_table, read_test, read_train, split_by_time
from foldsafe.sources.workspace import Workspace

_SCHEMA = f"{SCHEMAS['train_passengers']}, change_kind string, changed_at timestamp, update_id bigint"


def open_manifest_table(workspace: Workspace) -> KeyedTable:
    """Open the table that stores the latest record for each passenger."""
    return KeyedTable(workspace, "manifest", [ID], StructType.fromDDL(_SCHEMA))


def init_manifest_table(
    manifest: KeyedTable, train_df: DataFrame, test_df: DataFrame
) -> None:
    """Load train and test into a new table; the train row takes precedence for an ID in both."""
    initial_df = train_df.unionByName(
        test_df.join(train_df, ID, "left_anti"), allowMissingColumns=True
    )
    audit_cols = {
        "change_kind": lit("kept"),
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("long"),
    }
    manifest.upsert(initial_df.withColumns(audit_cols), batch=0)


def merge_updates(manifest: KeyedTable, updates: DataFrame) -> None:
    """Upsert one batch. Stale updates are ignored, so batches can be reordered or replayed."""
    in_initial_load = col("replaced.change_kind").isin("kept", "updated")
    changes = filter_newer_updates(updates, manifest).withColumn(
        "change_kind", when(in_initial_load, "updated").otherwise("inserted")
    )
    manifest.upsert(changes, manifest.next_batch())


def upsert_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the update feed in batches by arrival time, keeping one row per passenger."""
    manifest = open_manifest_table(Workspace(spark, output_dir))
    init_manifest_table(
        manifest, read_train(spark, data_dir), read_test(spark, data_dir)
    )
    updates = read_table(spark, data_dir, "manifest_updates")
    for batch in split_by_time(updates, "received_at", n_batches):
        merge_updates(manifest, batch)
    return manifest.read().drop("update_id")
