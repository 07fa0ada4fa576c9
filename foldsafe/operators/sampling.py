"""Reproducible sampling and permutation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from foldsafe.operators.ordering import with_random_row_number
from foldsafe.session import get_parallelism
from foldsafe.settings import ID


def draw_sample(df: DataFrame, size: int, seed: int, id_col: str = ID) -> DataFrame:
    """Sample `size` rows without replacement, numbered from 1 in `draw_no`.

    The rows with the lowest seeded hashes are selected, so each task emits at most `size` rows.
    The input is coalesced so that the number of tasks does not grow with its size.
    """
    sample_df = (
        df.coalesce(get_parallelism(df.sparkSession))
        .withColumn("_draw", xxhash64(lit(seed), id_col))
        .orderBy("_draw", id_col)
        .limit(size)
    )
    entry = struct("_draw", id_col, struct(*df.columns).alias("row"))
    sorted_df = sample_df.agg(array_sort(collect_list(entry)).alias("entries"))
    numbered_df = sorted_df.select(posexplode("entries.row").alias("place", "row"))
    return numbered_df.select((col("place") + 1).alias("draw_no"), "row.*")


def with_permuted_column(
    df: DataFrame,
    keys: Sequence[str],
    input_col: str,
    output_col: str,
    seed: int,
    id_col: str = ID,
) -> DataFrame:
    """Add `output_col` with the values of `input_col` randomly permuted within each group."""
    target_df = with_random_row_number(df, keys, [id_col], lit([seed, 0]), "_place")
    source_df = with_random_row_number(df, keys, [id_col], lit([seed, 1]), "_place")
    permuted_df = source_df.select(*keys, "_place", col(input_col).alias(output_col))
    return target_df.join(permuted_df, [*keys, "_place"]).select(
        *df.columns, output_col
    )
