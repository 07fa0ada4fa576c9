"""Validate and ingest delivered CSV manifests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    split,
    split_part,
    when,
)

from foldsafe.functions.numbers import null_to_false
from foldsafe.operators.csv_lines import LINE_KEY, summarise_files, parse_lines
from foldsafe.operators.joins import lookup_join
from foldsafe.session import map_concurrently
from foldsafe.sources.schemas import CSV_HEADERS, DATASETS, MANIFEST_TYPES
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_table
from foldsafe.sources.workspace import Workspace

LOADS_PATH = "ingest/loads"


def check_delivery_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's train and test headers and flag the first usable delivery."""

    def parse_header(dataset: str) -> Column:
        return split(
            F.max(when(col("file_name") == f"{dataset}.csv", col("header"))), ","
        )

    def find_missing_columns(dataset: str) -> Column:
        missing_cols = array_except(
            lit(sorted(CSV_HEADERS[dataset])), coalesce(dataset, array())
        )
        return array_join(missing_cols, ",")

    def get_feature_names(dataset: str) -> Column:
        return F.filter(dataset, lambda name: ~name.isin("PassengerId", "Survived"))

    deliveries = (
        summarise_files(read_table(spark, data_dir, "manifest_lines"))
        .groupBy("delivery_id")
        .agg(
            *[
                bool_or(col("file_name") == f"{d}.csv").alias(f"has_{d}")
                for d in DATASETS
            ],
            *[parse_header(dataset).alias(dataset) for dataset in DATASETS],
        )
        .withColumns(
            {
                f"missing_{dataset}": find_missing_columns(dataset)
                for dataset in DATASETS
            }
        )
        .withColumn(
            "same_order",
            null_to_false(get_feature_names("train") == get_feature_names("test")),
        )
        .drop(*DATASETS)
    )
    is_usable = (
        (col("missing_train") == "") & (col("missing_test") == "") & col("same_order")
    )
    validated_df = materialize(deliveries.withColumn("usable", is_usable))
    first_usable_id = validated_df.filter("usable").agg(F.min("delivery_id")).scalar()
    return validated_df.withColumn(
        "chosen", col("delivery_id").eqNullSafe(first_usable_id)
    )


def ingest_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV manifests into typed train and test tables, quarantining invalid lines.

    Each run writes one load: both tables, the quarantined lines with their rejection reason, and the
    deliveries processed. Returns this run's valid records; use `read_ingested` to read across runs.
    """
    lines = read_table(spark, data_dir, "manifest_lines")
    file_summaries = materialize(summarise_files(lines))
    parsed_df = materialize(parse_lines(lines, file_summaries))
    valid_df = parsed_df.filter(isnull("reason"))
    tables = {
        dataset: valid_df.filter(col("file_name") == f"{dataset}.csv").select(
            *LINE_KEY, *fields
        )
        for dataset, fields in MANIFEST_TYPES.items()
    } | {
        "quarantine": parsed_df.filter(isnotnull("reason")).select(
            *LINE_KEY, "raw_line", "reason"
        ),
        "deliveries": file_summaries.groupBy("delivery_id").agg(
            F.sum("n_lines").alias("n_lines")
        ),
    }
    with Workspace(spark, output_dir).new_version(LOADS_PATH) as load_dir:
        load_workspace = Workspace(spark, load_dir)
        train_df, test_df, *_ = map_concurrently(
            spark, lambda item: load_workspace.write_table(*item), tables.items()
        )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def read_ingested(workspace: Workspace, table: str) -> DataFrame:
    """Read the ingested train, test or quarantine table, keeping each delivery's latest load."""
    workspace.require(LOADS_PATH)
    loads = [
        Workspace(workspace.spark, load_dir)
        for load_dir in workspace.history(LOADS_PATH)
    ]

    def read_all_loads(table_name: str) -> DataFrame:
        """Read all loads in one scan. File paths follow `<load>/<table_name>/<version>/<file>`."""
        df = workspace.spark.read.parquet(*[load.require(table_name) for load in loads])
        load_id = split_part("_metadata.file_path", lit("/"), lit(-4))
        return df.withColumn("_load", load_id)

    latest_loads = (
        read_all_loads("deliveries")
        .groupBy("delivery_id")
        .agg(F.max("_load").alias("_latest"), F.sum("n_lines").alias("_lines"))
    )
    joined_df = lookup_join(
        read_all_loads(table),
        latest_loads,
        ["delivery_id"],
        "_lines",
        spread_by="line_no",
    )
    return joined_df.filter(col("_load") == col("_latest")).drop(
        "_load", "_latest", "_lines"
    )
