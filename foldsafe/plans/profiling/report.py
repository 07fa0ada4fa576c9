"""Data profiling report for the raw manifests."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct

from foldsafe.functions import passengers as P
from foldsafe.functions.reshape import melt
from foldsafe.operators.categories import count_duplicates
from foldsafe.operators.distributions import (
    correlation_matrix,
    describe,
    outlier_bounds,
)
from foldsafe.plans.profiling.categories import (
    compare_category_shares,
    survival_by_segment,
    top_values,
)
from foldsafe.plans.profiling.distributions import (
    MEASURES,
    NUMERIC_COLUMNS,
    compare_numeric_distributions,
)
from foldsafe.session import run_concurrently
from foldsafe.settings import ID, LABEL
from foldsafe.sources.small import create_local_df
from foldsafe.sources.tables import find_input_dir, read_test, read_train
from foldsafe.sources.workspace import Workspace

REPORT_PATH = "reports/profile"

# A single profile statistic: (section, subject, stat, amount).
ProfileStat = tuple[str, str, str, float | None]

_NUMERIC_STATS = {
    "count": "n_known",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "q25": "q25",
    "q50": "q50",
    "q75": "q75",
    "max": "maximum",
}
_TABLES = {
    "top_values": top_values,
    "category_shares": compare_category_shares,
    "survival_by_segment": survival_by_segment,
    "train_test_comparison": compare_numeric_distributions,
}


def _profile_shape(dataset: str, manifest_df: DataFrame) -> Iterator[ProfileStat]:
    counts = count_duplicates(manifest_df, [ID]).collect()[0]
    yield "shape", dataset, "rows", counts.n_rows
    yield "shape", dataset, "columns", len(manifest_df.columns)
    yield "shape", dataset, "duplicate_rows", counts.duplicate_rows


def _profile_nulls_and_labels(train_df: DataFrame) -> Iterator[ProfileStat]:
    nulls = struct(*[count_if(isnull(name)).alias(name) for name in train_df.columns])
    by_label = (
        train_df.groupBy(LABEL)
        .agg(F.count("*").alias("n"), nulls.alias("nulls"))
        .collect()
    )
    n_rows = sum(row.n for row in by_label)
    null_counts = sum((Counter(row.nulls.asDict()) for row in by_label), Counter())
    for name, n_null in null_counts.most_common():
        yield "missing", name, "count", n_null
        yield "missing", name, "percent", 100 * n_null / n_rows
    for row in by_label:
        yield "target", str(row[LABEL]), "share", row.n / n_rows


def _profile_numeric_columns(train_df: DataFrame) -> Iterator[ProfileStat]:
    lower, upper = outlier_bounds()
    summary_df = describe(
        train_df.select(melt(NUMERIC_COLUMNS, "subject", "value")), ["subject"]
    )
    rows = summary_df.withColumns(
        {"lower_bound": lower, "upper_bound": upper}
    ).collect()
    stats = dict.fromkeys(NUMERIC_COLUMNS, {"n_known": 0}) | {
        r.subject: r.asDict() for r in rows
    }
    for name in NUMERIC_COLUMNS:
        for stat, column in _NUMERIC_STATS.items():
            yield "numeric", name, stat, stats[name].get(column)

    bounds = {
        m: (stats[m].get("lower_bound"), stats[m].get("upper_bound")) for m in MEASURES
    }
    outlier_counts = train_df.agg(
        *[count_if(~col(m).between(*bounds[m])) for m in MEASURES]
    ).collect()[0]
    for name, count in zip(MEASURES, outlier_counts, strict=True):
        n_non_null = stats[name]["n_known"]
        yield "outliers", name, "lower_bound", bounds[name][0]
        yield "outliers", name, "upper_bound", bounds[name][1]
        yield "outliers", name, "count", count
        yield "outliers", name, "percent", (
            100 * count / n_non_null if n_non_null else None
        )


def _profile_correlations(train_df: DataFrame) -> Iterator[ProfileStat]:
    for row in sorted(
        correlation_matrix(train_df, [*NUMERIC_COLUMNS, LABEL]).collect()
    ):
        yield "correlation", row.left, row.right, row.correlation


def _round_report_values(node: Any, name: str = "") -> Any:
    """Recursively round a report's floats: percentages to 2 decimals and all others to 4."""
    if isinstance(node, dict):
        return {key: _round_report_values(value, key) for key, value in node.items()}
    if isinstance(node, list):
        return [_round_report_values(item) for item in node]
    return (
        round(node, 2 if name == "percent" else 4) if isinstance(node, float) else node
    )


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw manifests: shape, nulls, label balance, statistics, outliers, correlations.

    Returns these statistics unrounded. The written JSON report rounds them and adds the column
    types, top values, category shares, survival by segment and the train/test comparison.
    """
    data_dir, workspace = find_input_dir(spark, data_dir), Workspace(spark, output_dir)
    train_df = read_train(spark, data_dir)
    enriched_df = train_df.withColumn("family_size", P.family_size())
    sections = [
        _profile_shape("train", train_df),
        _profile_shape("test", read_test(spark, data_dir)),
        _profile_nulls_and_labels(train_df),
        _profile_numeric_columns(enriched_df),
        _profile_correlations(enriched_df),
    ]

    def embed_table(name: str) -> Any:
        return workspace.embed(f"{REPORT_PATH}_{name}", _TABLES[name](spark, data_dir))

    tasks = [partial(list, section) for section in sections] + [
        partial(embed_table, t) for t in _TABLES
    ]
    results = run_concurrently(spark, *tasks)
    stats = [stat for section in results[: len(sections)] for stat in section]

    report: dict[str, Any] = {
        "columns": train_df.columns,
        "types": dict(train_df.dtypes),
        "missing": {},
    }
    for section, subject, stat, amount in stats:
        report.setdefault(section, {}).setdefault(subject, {})[stat] = amount
    report.update(zip(_TABLES, results[len(sections) :], strict=True))
    workspace.write_json(REPORT_PATH, _round_report_values(report))
    return create_local_df(
        spark, stats, "section string, subject string, stat string, amount double"
    )
