"""Skew-aware joins that attach per-key statistics to rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from foldsafe.settings import ID, MAX_BROADCAST_ROWS
from foldsafe.sources.batches import Batch
from foldsafe.sources.scratch import materialize

# Any key outside the top HOT_KEYS accounts for less than 1 / HOT_KEYS of the counted rows.
HOT_KEYS = 4096
# Keys with fewer rows cause no significant skew, and filtering them out keeps the top-k cheap.
MIN_HOT_ROWS = 1000

# Joins rows to a lookup table that is unique on the given keys, adding its non-key columns.
LookupJoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str | None = None,
    spread_by: str = ID,
    n_entries: int | None = None,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of `lookup_df`, which must be unique on `keys`, to `rows`.

    This is a null-safe left join. Lookup results for up to `HOT_KEYS` of the most frequent keys
    are broadcast, including misses. Rows with those keys are salted by `spread_by` in the shuffle
    join, so no task receives an entire hot key. Hot keys are found by counting the keys of `rows`,
    unless `size` names a column of `lookup_df` that already holds those counts. `same_keys` is an
    optional DataFrame with the same keys as `rows` that is cheaper to count.

    If `n_entries`, an upper bound on the lookup table's row count, is within the broadcast limit,
    the whole table is broadcast and `rows` is not shuffled.
    """
    value_cols = [column for column in lookup_df.columns if column not in keys]
    lookup_keys = [f"_key_{key}" for key in keys]
    entries = lookup_df.select(*keys, struct(*value_cols)).toDF(*lookup_keys, "_entry")
    key_conditions = [col(key).eqNullSafe(col(f"_key_{key}")) for key in keys]
    if n_entries is not None and n_entries <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(entries), key_conditions, "left").select(
            *rows.columns, "_entry.*"
        )

    if size is None:
        keys_df = rows if same_keys is None else same_keys
        key_counts = keys_df.groupBy(*keys).agg(count("*").alias("_n"))
        hot_keys = materialize(_select_hot_keys(key_counts, col("_n"), keys))
        matched_entries = entries.join(broadcast(hot_keys), key_conditions, "left_semi")
        hot_entries = hot_keys.join(
            broadcast(matched_entries), key_conditions, "left"
        ).select(*keys, "_entry")
    else:
        hot_entries = _select_hot_keys(entries, col("_entry")[size], lookup_keys)
    hot_lookup = hot_entries.toDF(*lookup_keys, "_hot").withColumn("_is_hot", lit(True))
    flagged_df = rows.join(broadcast(hot_lookup), key_conditions, "left")

    salt = when(col("_is_hot"), xxhash64(spread_by)).otherwise(xxhash64(*keys))
    salt_condition = salt == xxhash64(*lookup_keys)
    joined_df = flagged_df.drop(*lookup_keys).join(
        entries, [salt_condition, *key_conditions], "left"
    )
    result_df = joined_df.withColumn("_entry", coalesce("_hot", "_entry"))
    return result_df.select(*rows.columns, "_entry.*")


def _select_hot_keys(
    key_counts: DataFrame, n_rows: Column, keys: Sequence[str]
) -> DataFrame:
    return (
        key_counts.filter(n_rows >= MIN_HOT_ROWS)
        .orderBy(n_rows.desc(), *keys)
        .limit(HOT_KEYS)
    )


def make_batch_lookup(batch: Batch, spread_by: str) -> LookupJoinFn:
    """Return a `lookup_join` function that first filters the lookup table to the batch's keys.

    Each lookup table is scanned once, regardless of how many lookups are chained.
    """

    def join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        matched_df = batch.matches(lookup_df, keys)
        matched_df = matched_df if batch.is_small else materialize(matched_df)
        return lookup_join(
            rows, matched_df, keys, None, spread_by, batch.n_rows, same_keys=batch.rows
        )

    return join
