"""Profiles of the manifests' numeric columns, used as data for distribution charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from foldsafe.functions import passengers as P
from foldsafe.functions.reshape import melt, explode_records
from foldsafe.operators.distributions import (
    compute_box_plots,
    correlation_matrix,
    describe,
    compute_histograms,
    estimate_kernel_densities,
)
from foldsafe.session import map_concurrently
from foldsafe.settings import LABEL
from foldsafe.sources.schemas import DATASETS
from foldsafe.sources.small import create_local_df
from foldsafe.sources.tables import read_pooled, read_train
from foldsafe.sources.workspace import Workspace

MEASURES = ("age", "fare")
NUMERIC_COLUMNS = (*MEASURES, "sibsp", "parch", "family_size")
OVERVIEW_COLUMNS = (LABEL, "pclass", "age", "sibsp", "parch", "fare")

# Maps each box plot to its measure and up to two grouping columns.
BOX_PLOTS = {
    "age": ("age", None, None),
    "fare": ("fare", None, None),
    "age_by_survived": ("age", LABEL, None),
    "age_by_sex_survived": ("age", "sex", LABEL),
    "age_by_title_survived": ("age", "title", LABEL),
    "fare_by_pclass": ("fare", "pclass", None),
    "fare_by_pclass_embarked": ("fare", "pclass", "embarked"),
}


def _read_pooled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pooled(spark, data_dir).select(
        "dataset", melt(MEASURES, "column_name", "value")
    )


def compare_numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age and fare between the train and test manifests to detect distribution shift."""
    keys = ["dataset", "column_name"]
    expected_keys = [(dataset, measure) for dataset in DATASETS for measure in MEASURES]
    return (
        create_local_df(spark, expected_keys, "dataset string, column_name string")
        .join(describe(_read_pooled_measures(spark, data_dir), keys), keys, "left")
        .fillna(0, ["n_known", "n_null"])
    )


def density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin age and fare on shared edges and normalize each manifest's histogram to unit area."""
    return compute_histograms(
        _read_pooled_measures(spark, data_dir), "column_name", "dataset"
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for the numeric columns of the train manifest."""
    train_df = read_train(spark, data_dir).withColumn("family_size", P.family_size())
    melted_df = train_df.select(melt(NUMERIC_COLUMNS, "column_name", "value"))
    return estimate_kernel_densities(melted_df, "column_name")


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for age and fare, overall and by group."""
    train_df = read_train(spark, data_dir).withColumn(
        "title", P.extract_raw_title(col("full_name"))
    )
    points = explode_records(
        {
            "plot": plot,
            "group_a": col(group_a).cast("string") if group_a else "(all)",
            "group_b": col(group_b).cast("string") if group_b else "(all)",
            "value": col(measure),
        }
        for plot, (measure, group_a, group_b) in BOX_PLOTS.items()
    )
    return compute_box_plots(
        train_df.select(points).dropna(), ["plot", "group_a", "group_b"]
    )


def overview_figure_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overview chart data: survival by class and sex, and the correlation matrix.

    The correlations use only passengers with non-null values in all six columns.
    """
    workspace = Workspace(spark, output_dir)
    train_df = read_train(spark, data_dir)
    by_class_and_sex = train_df.groupBy(col("pclass").cast("string"), "sex")
    figures = {
        "survival": by_class_and_sex.agg(count("*"), avg(LABEL)),
        "correlation": correlation_matrix(
            train_df.dropna(subset=OVERVIEW_COLUMNS), OVERVIEW_COLUMNS
        ),
    }

    def write_figure_data(name: str) -> DataFrame:
        cells_df = figures[name].toDF("row_label", "column_label", "n_rows", "amount")
        figure_df = cells_df.select(lit(name).alias("figure"), "*")
        return workspace.write_table(f"figures/overview_{name}", figure_df)

    survival_df, correlation_df = map_concurrently(spark, write_figure_data, figures)
    return survival_df.unionByName(correlation_df)
