"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldsafe.errors import InputError

# Intermediate directories for each active `materialize_and_clean_up` call, keyed by computation ID.
# The ID is stored in a Spark local property so that child threads inherit it.
_intermediate_dirs: dict[str, list[str]] = {}
_COMPUTATION_PROPERTY = "foldsafe.computation"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="foldsafe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _track_intermediate_dir(spark: SparkSession, path: str) -> None:
    _intermediate_dirs.get(
        spark.sparkContext.getLocalProperty(_COMPUTATION_PROPERTY), []
    ).append(path)


def _get_checkpoint_dir(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def _delete_dir(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint and return it with its lineage truncated."""
    get_scratch_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if _intermediate_dirs:
        _track_intermediate_dir(df.sparkSession, _get_checkpoint_dir(checkpointed_df))
    return checkpointed_df


def replace_checkpoint(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize `new_df`, then delete the checkpoint of `old_df`, a result of `materialize`.

    Spark would otherwise keep it until the application ends. `old_df` cannot be read afterwards.
    """
    checkpointed_df = materialize(new_df)
    _delete_dir(old_df.sparkSession, _get_checkpoint_dir(old_df))
    return checkpointed_df


def materialize_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as Parquet, so later reads of wide tables can prune columns and partitions.

    The output directory is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_by))
    _track_intermediate_dir(spark, path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate checkpoints and tables."""
    sc = spark.sparkContext
    computation_id = uuid.uuid4().hex
    parent_id, _intermediate_dirs[computation_id] = (
        sc.getLocalProperty(_COMPUTATION_PROPERTY),
        [],
    )
    sc.setLocalProperty(_COMPUTATION_PROPERTY, computation_id)
    try:
        result_df = compute()
    finally:
        sc.setLocalProperty(_COMPUTATION_PROPERTY, parent_id)
        paths = _intermediate_dirs.pop(computation_id)
    result_df = materialize_as_parquet(result_df)
    for path in paths:
        _delete_dir(spark, path)
    # Spark deletes shuffle files only after their plan has been garbage collected.
    gc.collect()
    spark._jvm.System.gc()
    return result_df
