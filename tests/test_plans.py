"""Tests for column pruning, predicate pushdown and shuffles on tables too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import col

from foldsafe.jobs import JOBS
from foldsafe.sources.batches import Batch
from foldsafe.sources.keyed_table import KeyedTable


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stratified_folds", "passenger_id survived"),
        ("compare_numeric_distributions", "age fare"),
        ("approx_frequent_cohorts", "ticket full_name"),
        ("leakage_gap_report", "passenger_id fold ticket fare"),
        (
            "error_rates_by_segment",
            "passenger_id survived pclass sex age embarked boost_a",
        ),
        ("resolve_model_files", "file_id experiment_id model_name bag saved_at"),
    ],
)
def test_job_prunes_unused_columns(spark, small_dir, plan_of, name, columns):
    assert get_scanned_columns(plan_of(JOBS[name](spark, small_dir))) == set(
        columns.split()
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("fold_metrics", "LessThanOrEqual(neural,1.0)"),
        ("extract_report_scores", "EqualTo(report_name,cv_results)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(
    spark, small_dir, plan_of, name, condition
):
    assert condition in plan_of(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("top_feature_importances", 0),
        ("survival_by_segment", 1),
        ("cohort_consensus_registry", 1),
        ("cohort_override_rates", 1),
        ("extract_report_scores", 1),
    ],
)
def test_multiple_groupings_use_at_most_one_shuffle(
    spark, small_dir, plan_of, name, n_shuffles
):
    assert count_shuffles(plan_of(JOBS[name](spark, small_dir))) == n_shuffles


def test_small_batch_pushes_down_keys_without_shuffle(spark, workspace, plan_of):
    df = spark.range(100).withColumn("square", col("id") * col("id"))
    table = KeyedTable(workspace, "squares", ["id"], df.schema)
    table.upsert(df, batch=0)

    matched_df = table.read(touched_by=Batch.of(spark.range(98, 102)))

    assert count_shuffles(plan_of(matched_df)) == 0
    assert re.search(r"PushedFilters: .*In\(id, ", plan_of(matched_df))
    assert sorted(matched_df.collect()) == [(98, 9604), (99, 9801)]


def test_large_batch_pushes_down_key_range(spark, workspace, plan_of):
    table = KeyedTable(workspace, "numbers", ["id"], spark.range(0).schema)
    table.upsert(spark.range(1000), batch=0)

    matched_df = table.read(touched_by=Batch.of(spark.range(700, 2000, 2)))

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,700\)", plan_of(matched_df)
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(700, 1000, 2))
