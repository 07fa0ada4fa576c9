"""Parse and aggregate the JSON reports saved by experiments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    parse_json,
    posexplode,
    row_number,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from foldsafe.functions import documents as J
from foldsafe.operators.gates import has_drifted, with_regression_check
from foldsafe.operators.metrics import METRICS
from foldsafe.operators.ordering import with_preceding_max
from foldsafe.settings import DEFAULT_BASELINE, DEFAULT_THRESHOLD
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_table
from foldsafe.sources.workspace import Workspace

MERGED_SUMMARIES_PATH = "reports/merged_summaries"

_ORDER_COLUMNS = ("written_at", "report_id")


def _is_report(report_name: str) -> Column:
    return col("report_name") == report_name


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    J.allow_duplicate_json_keys(spark)
    reports = read_table(spark, data_dir, "run_reports")
    return reports.withColumn("document", J.parse_json_variant(col("report_json")))


def extract_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scores from each experiment's latest valid result reports and flag the best model."""
    document = col("document")

    def build_score_struct(
        source: Column, model_name: Column, path_template: str
    ) -> Column:
        metric_cols = [
            J.get_number(source, path_template.format(metric)).alias(metric)
            for metric in METRICS
        ]
        return struct(model_name.alias("model_name"), *metric_cols)

    cv_scores = transform(
        J.get_array_elements(document),
        lambda x: build_score_struct(
            x, J.get_string(x, "$.model"), "$.metrics.{}.mean"
        ),
    )
    stacking_scores = array(
        build_score_struct(document, lit("stacking"), "$.stacker.{}")
    )
    entries = when(_is_report("cv_results"), cv_scores).when(
        J.members(document).isNotNull(), stacking_scores
    )
    recency_key = when(isnotnull("entries"), struct(*_ORDER_COLUMNS))
    latest_reports = (
        _read_reports(spark, data_dir)
        .filter(_is_report("cv_results") | _is_report("stacking_results"))
        .withColumn("entries", entries)
        .groupBy("experiment_id", "report_name")
        .agg(max_by(struct("report_id", "entries"), recency_key).alias("latest"))
    )
    keys = ["experiment_id", "report_name"]
    exploded_df = latest_reports.select(
        *keys, "latest.report_id", posexplode("latest.entries")
    ).select(*keys, "report_id", "pos", "col.*")

    # Each window partition is bounded by the entries of a single document.
    report_window = Window.partitionBy(*keys)
    is_last = col("pos") == F.max("pos").over(Window.partitionBy(*keys, "model_name"))
    rank_order = [desc("roc_auc"), desc("accuracy"), desc("f1_macro"), "pos"]
    is_best = _is_report("cv_results") & (
        row_number().over(report_window.orderBy(*rank_order)) == 1
    )
    return (
        exploded_df.withColumn("counts", is_last & isnotnull("model_name"))
        .filter("counts")
        .select(*keys, "model_name", "report_id", *METRICS, is_best.alias("is_best"))
    )


def _merge_documents(summaries: DataFrame) -> DataFrame:
    """Build one JSON object per experiment from the latest value of each top-level key."""
    fields_df = summaries.select(
        "experiment_id", *_ORDER_COLUMNS, explode(J.members(col("document")))
    )
    latest_df = fields_df.groupBy("experiment_id", "key").agg(
        max_by(struct(to_json("value").alias("json")), struct(*_ORDER_COLUMNS)).alias(
            "latest"
        )
    )
    entries = array_sort(collect_list(struct("key", "latest.json")))
    merged_map = transform_values(
        map_from_entries(entries), lambda _, json_str: parse_json(json_str)
    )
    return latest_df.groupBy("experiment_id").agg(to_json(merged_map).alias("merged"))


def merge_run_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each experiment's summaries, keeping the latest value per key, and write the result.

    The written documents retain all keys; the returned DataFrame has the known fields, with defaults.
    """
    reports = _read_reports(spark, data_dir)
    is_summary = _is_report("submission_summary")
    is_valid = when(is_summary, J.members(col("document")).isNotNull())
    summary_id = when(is_summary, col("report_id"))
    counts = (
        reports.select("experiment_id", summary_id, is_valid.alias("ok"))
        .distinct()
        .groupBy("experiment_id")
        .agg(
            count_if("ok").alias("n_merged"), count_if(~col("ok")).alias("n_unreadable")
        )
    )
    documents = _merge_documents(reports.filter(is_summary))
    merged_df = materialize(counts.join(documents, "experiment_id", "left"))
    summaries = merged_df.withColumn(
        "summary", parse_json(coalesce("merged", lit("{}")))
    )
    workspace = Workspace(spark, output_dir)
    workspace.write_json_lines(
        MERGED_SUMMARIES_PATH, summaries.select("experiment_id", "summary")
    )

    summary = col("summary")
    threshold = coalesce(
        J.get_number(summary, "$.optimal_threshold"), lit(DEFAULT_THRESHOLD)
    )
    return summaries.select(
        *counts.columns,
        threshold.alias("optimal_threshold"),
        J.get_string(summary, "$.generated_at").alias("generated_at"),
        J.get_integer(summary, "$.rows").alias("n_rows"),
        J.get_string(summary, "$.submissions.final_blend").alias("final_blend_path"),
    )


def baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the release gate over each experiment's stacking runs against a running baseline.

    A regressed run is below the baseline by definition, so the baseline before a run is the maximum
    accuracy of the earlier runs that did not drift. This avoids a sequential replay.
    """
    document = col("document")
    accuracy = zeroifnull(J.get_number(document, "$.stacker.accuracy"))
    runs = (
        _read_reports(spark, data_dir)
        .filter(_is_report("stacking_results"))
        .select(
            "report_id",
            "experiment_id",
            "written_at",
            when(J.members(document).isNotNull(), accuracy).alias("accuracy"),
            J.get_number(document, "$.submission.survival_rate").alias("survival_rate"),
        )
        .distinct()
        .withColumn(
            "eligible", when(~has_drifted(col("survival_rate")), col("accuracy"))
        )
    )
    history_df = with_preceding_max(
        runs, ["experiment_id"], _ORDER_COLUMNS, "eligible", "best_before"
    )
    baseline = greatest("best_before", lit(DEFAULT_BASELINE)).alias("baseline_before")
    return with_regression_check(
        history_df.select(
            "report_id", "experiment_id", "accuracy", "survival_rate", baseline
        )
    )
