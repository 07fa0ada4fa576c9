"""Streaming jobs that process new and corrected passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructType

from foldsafe.operators import cohort_tiers as tiers
from foldsafe.operators.joins import make_batch_lookup
from foldsafe.operators.versions import (
    VERSION_COLUMNS,
    get_latest_records,
    filter_newer_updates,
)
from foldsafe.session import map_concurrently
from foldsafe.settings import ID, LABEL
from foldsafe.sources.batches import Batch
from foldsafe.sources.keyed_table import KeyedTable
from foldsafe.sources.schemas import to_ddl
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_train
from foldsafe.sources.workspace import Workspace
from foldsafe.streaming.feeds import (
    run_available_now,
    append_stream_to_log,
    upsert_stream_to_table,
    deduplicate_stream,
    read_feed,
)

_PREDICTION_COLUMN_TYPES = {
    "update_id": "bigint",
    ID: "bigint",
    "prediction": "int",
    "rule_name": "string",
    "confidence": "string",
}


def stream_latest_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record for each passenger, handling late and duplicate updates."""
    workspace = Workspace(spark, output_dir)
    updates_df = read_feed(data_dir, "manifest_updates", workspace).drop("received_at")
    deduplicated_df = deduplicate_stream(updates_df, ["update_id"])
    latest_df = get_latest_records(deduplicated_df, F.count("*").alias("n_versions"))
    return upsert_stream_to_table(latest_df, [ID], workspace, "latest_manifest")


def _get_cohort_snapshot(data_dir: str, workspace: Workspace) -> dict[str, DataFrame]:
    """Return the training cohort counts and members, snapshotted on the stream's first run."""
    members_df = tiers.with_cohort_keys(read_train(workspace.spark, data_dir))
    tables = {kind: tiers.tally(members_df, [kind]) for kind in tiers.KINDS}
    tables["members"] = members_df.select(ID, LABEL, "protected", *tiers.KINDS)

    def get_or_create_snapshot(kind: str) -> DataFrame:
        name = f"state/cohorts_{kind}"
        if workspace.has(name):
            return workspace.read_table(name)
        return workspace.write_table(name, tables[kind])

    return dict(
        zip(
            tables,
            map_concurrently(workspace.spark, get_or_create_snapshot, tables),
            strict=True,
        )
    )


def stream_cohort_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict outcomes for incoming unlabeled passengers from a snapshot of the training cohorts.

    Each update is appended exactly once. A passenger's own label is excluded to prevent leakage.
    """
    workspace = Workspace(spark, output_dir)
    cohorts = _get_cohort_snapshot(data_dir, workspace)
    members_df = cohorts.pop("members")

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        batch = Batch.of(batch_df)
        lookup = make_batch_lookup(batch, spread_by="update_id")
        with_counts_df = tiers.with_cohort_counts(batch.rows, cohorts, lookup)
        return tiers.decide(
            tiers.without_own_share(with_counts_df, members_df, lookup)
        ).select(*_PREDICTION_COLUMN_TYPES)

    unlabeled_df = read_feed(data_dir, "manifest_updates", workspace).filter(
        isnull(LABEL)
    )
    keyed_df = tiers.with_cohort_keys(unlabeled_df).select(
        "update_id", ID, *tiers.RULE_INPUTS
    )
    deduplicated_df = deduplicate_stream(keyed_df, ["update_id"])
    return append_stream_to_log(
        deduplicated_df,
        predict_batch,
        to_ddl(_PREDICTION_COLUMN_TYPES),
        workspace,
        "cohort_predictions",
    )


class TicketRegistry:
    """Outcome counts per ticket, based on each passenger's latest record.

    A second table stores each passenger's current contribution so it can be retracted when a newer
    version arrives. Both tables are read in their pre-batch state, which makes retries idempotent.
    """

    def __init__(self, workspace: Workspace, member_schema: StructType):
        counts_schema = StructType.fromDDL(
            f"ticket string, {to_ddl(dict.fromkeys(tiers.COUNTS, 'bigint'))}"
        )
        self.members = KeyedTable(
            workspace, "streams/ticket_members", [ID], member_schema
        )
        self.tickets = KeyedTable(
            workspace, "streams/ticket_registry", ["ticket"], counts_schema
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Update the counts of the tickets affected by a micro-batch."""
        changes_df = materialize(
            filter_newer_updates(updates_df, self.members, before=batch_id)
        )

        def compute_deltas(members_df: DataFrame, sign: int) -> DataFrame:
            delta_columns = [
                (sign * count).alias(name)
                for name, count in tiers.member_counts().items()
            ]
            return members_df.filter(isnotnull(LABEL)).select("ticket", *delta_columns)

        deltas_df = compute_deltas(changes_df, 1).unionByName(
            compute_deltas(changes_df.select("replaced.*"), -1)
        )
        existing_df = self.tickets.read(
            before=batch_id, touched_by=Batch(deltas_df, deltas_df.count())
        )
        sums = [F.sum(name).alias(name) for name in tiers.COUNTS]
        self.tickets.upsert(
            deltas_df.unionByName(existing_df).groupBy("ticket").agg(*sums), batch_id
        )
        self.members.upsert(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return tickets that have members, with the consensus outcome for women and children."""
        consensus = tiers.consensus(col("n_protected_survived"), col("n_protected"))
        nonempty_tickets_df = self.tickets.read().filter(col("n_members") > 0)
        return nonempty_tickets_df.withColumn("protected_consensus", consensus)


def stream_ticket_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain outcome counts per ticket as outcomes arrive, change or move to another ticket."""
    workspace = Workspace(spark, output_dir)
    updates_df = tiers.with_cohort_keys(
        read_feed(data_dir, "manifest_updates", workspace)
    )
    members_df = updates_df.select(ID, *VERSION_COLUMNS, "ticket", LABEL, "protected")
    registry = TicketRegistry(workspace, members_df.schema)
    run_available_now(
        members_df.writeStream.foreachBatch(registry.apply),
        workspace,
        "ticket_registry",
    )
    return registry.read()
