"""Spark session setup, parallelism and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_LIMIT_BYTES = 8000
_HUGE_METHOD_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries accept arbitrarily late rows, so their state may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; `options` override them."""
    builder = SparkSession.builder.appName("foldsafe")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (options or {})).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `ARROW_BATCH_BYTES`, unless the session already sets a limit.

    When rows hold long strings or histograms, default batches use hundreds of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Keep generated methods small enough to JIT-compile, unless the session already sets a limit.

    By default, whole-stage codegen fuses the expressions of a wide row into one huge method, which
    the JVM then runs in interpreted mode.
    """
    if spark.conf.get(_HUGE_METHOD_CONF_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_CONF_KEY, HUGE_METHOD_LIMIT_BYTES)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the cluster's default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Rebalance by `key` only if the input file count would leave at least half the cores idle."""
    has_few_files = (
        2 * len(df.inputFiles()) <= df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance", key) if has_few_files else df


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to every item in a thread pool, so that their Spark jobs run concurrently.

    The threads inherit the caller's job group and scheduler pool. Results preserve input order,
    and the first failure cancels the items that have not started.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
