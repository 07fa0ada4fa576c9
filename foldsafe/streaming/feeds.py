"""Helpers for reading input tables as streams, deduplicating them and writing to sinks."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldsafe.sources import files
from foldsafe.sources.keyed_table import KeyedTable
from foldsafe.sources.schemas import SCHEMAS
from foldsafe.sources.tables import read_table, table_path
from foldsafe.sources.workspace import Workspace

# Arrival timestamp column for each feed.
ARRIVAL_TIME_COLUMNS = {"manifest_updates": "received_at", "test_scores": "scored_at"}

# Target number of micro-batches for a backlog; more are used if MAX_FILES_PER_BATCH is reached.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def _split_by_arrival_time(data_dir: str, table_name: str, workspace: Workspace) -> str:
    """Stage a single file as multiple part files, unless its path and mtime are unchanged."""
    spark = workspace.spark
    staging_dir = workspace.path(f"feeds/{table_name}")
    source_path = table_path(data_dir, table_name)
    metadata_name = f"feeds/{table_name}_source"
    metadata = {
        "path": source_path,
        "modified_at": files.get_modification_time(spark, source_path).isoformat(),
    }
    if workspace.read_json(metadata_name) != metadata:
        source_df = read_table(spark, data_dir, table_name)
        rows_per_file = math.ceil(source_df.count() / BACKLOG_BATCHES)
        writer = source_df.sortWithinPartitions(ARRIVAL_TIME_COLUMNS[table_name]).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, mode="append"
        )
        workspace.write_json(metadata_name, metadata)
    return staging_dir


def read_feed(data_dir: str, table_name: str, workspace: Workspace) -> DataFrame:
    """Read a table as a stream with its declared schema.

    A directory is streamed in place as new files arrive. A single file cannot span multiple
    micro-batches, so it is first split into several files by arrival time.
    """
    spark = workspace.spark
    path = table_path(data_dir, table_name)
    if not files.is_directory(spark, path):
        path = _split_by_arrival_time(data_dir, table_name, workspace)
    backlog_df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    files_per_batch = min(
        max(len(backlog_df.inputFiles()) // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Unlike batch deduplication, streaming deduplication has no map-side combine. Each Arrow batch
    is therefore deduplicated before the shuffle, so that a hot key does not overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Process all data available since the named checkpoint, then stop."""
    writer = writer.option("checkpointLocation", workspace.path(f"checkpoints/{name}"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_to_noop_sink(batch_df: DataFrame) -> None:
    """Evaluate an already written micro-batch on replay, as the state store may still lack it."""
    batch_df.write.format("noop").mode("append").save()


def upsert_stream_to_table(
    aggregated_df: DataFrame, keys: Sequence[str], workspace: Workspace, name: str
) -> DataFrame:
    """Upsert each micro-batch's changed rows into a keyed table and return its contents."""
    table = KeyedTable(workspace, f"streams/{name}", keys, aggregated_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            _write_to_noop_sink(batch_df)
        else:
            table.upsert(batch_df, batch_id)

    run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        workspace,
        name,
    )
    return table.read()


def append_stream_to_log(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    """Write each transformed micro-batch exactly once to its own directory and return the log."""
    log = Workspace(workspace.spark, workspace.path(f"streams/{name}"))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.has(entry_name := f"{batch_id:012d}"):
            _write_to_noop_sink(batch_df)
        else:
            log.write_table(entry_name, transform(batch_df))

    run_available_now(stream_df.writeStream.foreachBatch(append_batch), workspace, name)
    return workspace.spark.read.schema(schema).parquet(*map(log.require, log.names("")))
