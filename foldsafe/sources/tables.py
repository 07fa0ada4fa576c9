"""Reading the input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, unix_micros, zeroifnull

from foldsafe.errors import InputError
from foldsafe.settings import ID
from foldsafe.sources import files
from foldsafe.sources.schemas import CSV_HEADERS, DATASETS, MANIFEST_TYPES, SCHEMAS

# A single input directory, or several candidates of which the first valid one is used.
DataDirs = str | Sequence[str]

_CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `InputError` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise InputError(f"{source_name} lacks required columns: {', '.join(missing)}")


def _find_manifest_path(spark: SparkSession, data_dir: str, dataset: str) -> str | None:
    candidates = (
        table_path(data_dir, f"{dataset}_passengers"),
        f"{data_dir}/{dataset}.csv",
    )
    return next((path for path in candidates if files.exists(spark, path)), None)


def find_input_dir(spark: SparkSession, candidates: DataDirs) -> str:
    """Return the first candidate directory that contains both manifests."""
    dirs = [candidates] if isinstance(candidates, str) else list(candidates)
    for input_dir in dirs:
        if all(_find_manifest_path(spark, input_dir, dataset) for dataset in DATASETS):
            return input_dir
    raise InputError(
        f"No folder holds both the train and the test manifest: {', '.join(dirs)}"
    )


def _require_manifest(spark: SparkSession, data_dir: str, dataset: str) -> str:
    path = _find_manifest_path(spark, data_dir, dataset)
    if path is None:
        raise InputError(f"{data_dir} holds no {dataset} manifest")
    return path


def input_fingerprint(spark: SparkSession, data_dir: DataDirs) -> list:
    """Return a JSON-serializable fingerprint that changes whenever either manifest changes."""
    input_dir = find_input_dir(spark, data_dir)
    return [
        files.path_fingerprint(spark, _require_manifest(spark, input_dir, dataset))
        for dataset in DATASETS
    ]


def _read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(path, **_CSV_OPTIONS)
    return spark.read.parquet(path)


def get_stored_columns(spark: SparkSession, data_dir: str, dataset: str) -> list[str]:
    """Return a manifest's column names as stored, in file order."""
    return _read_raw_parquet(spark, _require_manifest(spark, data_dir, dataset)).columns


def read_manifest(
    spark: SparkSession, data_dir: str, dataset: str, check_columns: bool = False
) -> DataFrame:
    """Read the train or test manifest from `<dataset>_passengers.parquet`, else `<dataset>.csv`.

    Parquet gives nulls for a declared column that the files lack; `check_columns` reads a file
    footer first and fails instead. A CSV header is always checked.
    """
    path = _require_manifest(spark, data_dir, dataset)
    dtypes = MANIFEST_TYPES[dataset]
    if path.endswith(".csv"):
        raw_df = _read_raw_parquet(spark, path)
        require_columns(raw_df.columns, CSV_HEADERS[dataset], path)
        renamed_df = raw_df.select(*CSV_HEADERS[dataset]).toDF(*dtypes)
        return renamed_df.select(
            *[col(name).cast(dtype) for name, dtype in dtypes.items()]
        )
    if check_columns:
        require_columns(_read_raw_parquet(spark, path).columns, dtypes, path)
    return read_table(spark, data_dir, f"{dataset}_passengers")


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled train manifest."""
    return read_manifest(spark, data_dir, "train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabeled test manifest."""
    return read_manifest(spark, data_dir, "test")


def union_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test with a leading `dataset` column, filling missing columns with null."""
    return train_df.select(lit("train").alias("dataset"), "*").unionByName(
        test_df.select(lit("test").alias("dataset"), "*"), allowMissingColumns=True
    )


def filter_dataset(pooled_df: DataFrame, dataset: str) -> DataFrame:
    """Filter a pooled DataFrame to the rows of one dataset."""
    return pooled_df.filter(col("dataset") == dataset)


def read_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both manifests as one DataFrame, keyed by `dataset` and `passenger_id`."""
    return union_datasets(read_train(spark, data_dir), read_test(spark, data_dir))


def read_scored_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train passengers held out by an earlier run, with folds and out-of-fold scores."""
    return read_train(spark, data_dir).join(
        read_table(spark, data_dir, "oof_scores"), ID
    )


def read_folded_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train passengers held out by an earlier run, with folds but without scores."""
    folds_df = read_table(spark, data_dir, "oof_scores").select(ID, "fold")
    return read_train(spark, data_dir).join(folds_df, ID)


def split_by_time(df: DataFrame, column: str, n_slices: int) -> list[DataFrame]:
    """Split `df` into equal-length intervals of a timestamp column, in chronological order."""
    micros = unix_micros(column)
    start, end = df.agg(zeroifnull(F.min(micros)), zeroifnull(F.max(micros))).collect()[
        0
    ]
    slice_id = least(
        floor((micros - start) / (end - start + 1) * n_slices), lit(n_slices - 1)
    )
    return [df.filter(slice_id == i) for i in range(n_slices)]
