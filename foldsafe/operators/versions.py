"""Deduplication of passenger records by version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from foldsafe.settings import ID
from foldsafe.sources.batches import Batch
from foldsafe.sources.keyed_table import KeyedTable

# Versions are ordered by change time, then by update ID. Arrival order is ignored.
VERSION_COLUMNS = ("changed_at", "update_id")


def get_latest_records(updates_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each passenger's latest record, with any `extra_aggs` computed over all their rows."""
    value_cols = [column for column in updates_df.columns if column != ID]
    latest_record = max_by(struct(*value_cols), struct(*VERSION_COLUMNS)).alias(
        "_newest"
    )
    grouped_df = updates_df.groupBy(ID).agg(latest_record, *extra_aggs)
    return grouped_df.select(ID, "_newest.*", *grouped_df.columns[2:])


def filter_newer_updates(
    updates_df: DataFrame, table: KeyedTable, before: int | None = None
) -> DataFrame:
    """Return each passenger's latest update if it is newer than their row in the table.

    The existing row, if any, is included as the `replaced` struct. A stored row without a version
    is treated as older than any update. `before` reads the table as it was before that batch.
    """
    latest_batch = Batch.of(get_latest_records(updates_df))
    stored_df = table.read(before, touched_by=latest_batch)
    current_df = stored_df.select(ID, struct(*stored_df.columns).alias("replaced"))
    stored_version = struct(
        *[col("replaced")[name].alias(name) for name in VERSION_COLUMNS]
    )
    return latest_batch.rows.join(current_df, ID, "left").filter(
        struct(*VERSION_COLUMNS) > stored_version
    )
