"""Helpers for running vectorized Python UDFs over text in batches sized by byte count."""

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from foldsafe.llm.ragged import flatten_bytes, to_pylist, iter_row_ranges
from foldsafe.session import ARROW_BATCH_BYTES, limit_arrow_batch_size

Built = TypeVar("Built")


def clean_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = to_pylist(texts.cast(pa.large_binary()).fill_null(b""))
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )
    return texts.cast(pa.string()).fill_null("")


def release_freed_memory() -> None:
    """Return memory freed by Arrow and libc to the operating system.

    Spark reuses Python workers across stages, so each would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to cleaned text in batches of a few megabytes.

    `func` must return one value of the SQL type `return_type` per input text.
    """

    def apply(texts: pa.Array) -> pa.Array:
        texts = clean_texts(texts)
        # Spark only ends a batch after a row exceeds the size limit, so allow some headroom.
        row_ranges = iter_row_ranges(
            flatten_bytes(texts)[1], ARROW_BATCH_BYTES * 5 // 4
        )
        results = pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in row_ranges]
        )
        release_freed_memory()
        return results

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast `factory` and return a getter that lazily initializes its result inside a task.

    Each Python worker creates the object once and reuses it across tasks, along with its caches.
    The caller is responsible for limiting the size of the closure captured by `factory`.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of `struct` into top-level columns, overwriting any of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: col(temp_col)[name] for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from Arrow or NumPy arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
