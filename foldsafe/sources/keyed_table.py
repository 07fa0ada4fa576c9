"""A merge-on-read table that supports upserts in numbered batches."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from foldsafe.sources import files
from foldsafe.sources.batches import Batch
from foldsafe.sources.workspace import Workspace

# Part types: a full snapshot, all deltas since the last snapshot merged, or one batch's delta.
SNAPSHOT = "snapshot"
MERGED = "merged"
CHANGES = "changes"
# The snapshot is rewritten only once the deltas reach this fraction of its size in bytes.
COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A table with one current row per key, stored in Parquet as a snapshot plus deltas.

    An upsert writes only its input rows, so its cost scales with the batch rather than the table.
    After `max_changes` batches, the next upsert compacts the deltas, and rewrites the snapshot only
    if they are large relative to it. A batch becomes visible only once it is fully written, and
    repeating a batch number is a no-op, so retries are idempotent. Files are sorted by key, so
    point lookups and range scans can skip most files using their statistics.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        max_changes: int = 16,
    ):
        self.workspace = workspace
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.max_changes = max_changes

    def _parts(self, before: int | None = None) -> dict[int, str]:
        """Map batch numbers to the directories that make up the table, snapshot first."""
        parts, seen_merged = {}, False
        for entry in reversed(self.workspace.names(self.name)):
            batch, _, part_type = entry.partition("-")
            if (before is not None and int(batch) >= before) or (
                seen_merged and part_type != SNAPSHOT
            ):
                continue
            path = self.workspace.latest(f"{self.name}/{entry}")
            if path:
                parts[int(batch)] = path
                if part_type == SNAPSHOT:
                    break
                seen_merged = part_type == MERGED
        return dict(sorted(parts.items()))

    def _read_parts(self, paths: Iterable[str]) -> list[DataFrame]:
        reader = self.workspace.spark.read.schema(self.schema)
        return [reader.parquet(path) for path in paths]

    def _next_part(self, paths: list[str]) -> tuple[str, list[str]]:
        """Return the type of the next part and the existing paths to compact into it."""
        if not paths:
            return SNAPSHOT, []
        if len(paths) <= self.max_changes:
            return CHANGES, []
        snapshot_size, *delta_sizes = (
            files.size(self.workspace.spark, path) for path in paths
        )
        if sum(delta_sizes) < COMPACTION_THRESHOLD * snapshot_size:
            return MERGED, paths[1:]
        return SNAPSHOT, paths

    def _overlay(self, base_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        if not delta_dfs:
            return base_df
        sequenced_dfs = [
            df.withColumn("_order", lit(order)) for order, df in enumerate(delta_dfs)
        ]
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_order"))
        latest_df = (
            reduce(DataFrame.unionByName, sequenced_dfs)
            .withColumn("_age", row_number().over(latest_first))
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )
        return latest_df.unionByName(base_df.join(latest_df, self.keys, "left_anti"))

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max(self._parts(), default=-1) + 1

    def read(
        self, before: int | None = None, touched_by: Batch | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        `before` restricts the read to earlier batch numbers, and `touched_by` to a batch's keys.
        """
        part_dfs = self._read_parts(self._parts(before).values())
        if not part_dfs:
            return self.workspace.spark.createDataFrame([], self.schema).limit(0)
        if touched_by:
            part_dfs = [touched_by.matches(df, self.keys) for df in part_dfs]
        return self._overlay(*part_dfs)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        parts = self._parts()
        if parts and batch <= max(parts):
            return
        df = df.select(*self.schema.names)
        part_type, paths_to_compact = self._next_part(list(parts.values()))
        if part_type != CHANGES:
            df = self._overlay(
                *self._read_parts(paths_to_compact), df
            ).repartitionByRange(*self.keys)
        with self.workspace.new_version(
            f"{self.name}/{batch:012d}-{part_type}"
        ) as version_dir:
            df.sortWithinPartitions(*self.keys).write.parquet(version_dir)
