"""Filtering a large table to the rows affected by a batch of changes."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from foldsafe.settings import MAX_BROADCAST_ROWS
from foldsafe.sources.scratch import materialize

MAX_PUSHED_KEYS = 256


@dataclass(frozen=True)
class Batch:
    """A batch of rows that is cheap to re-read, with its row count."""

    rows: DataFrame
    n_rows: int
    _scan_filters: dict[str, Column] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def of(cls, rows: DataFrame) -> "Batch":
        """Create a batch by materializing and counting `rows`."""
        materialized_df = materialize(rows)
        return cls(materialized_df, materialized_df.count())

    @property
    def is_small(self) -> bool:
        """Whether the batch is small enough to broadcast its keys."""
        return self.n_rows <= MAX_BROADCAST_ROWS

    def matches(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join `df` to the batch on `keys`, broadcasting small batches to avoid a shuffle.

        A predicate on the first key's values, or their range if there are many, is pushed down so
        the scan can skip whole row groups. The predicate is cached and reused across tables.
        """
        if keys[0] not in self._scan_filters:
            self._scan_filters[keys[0]] = self._scan_filter(keys[0])
        df = df.filter(self._scan_filters[keys[0]])
        keys_df = self.rows.select(*keys)
        keys_df = broadcast(keys_df) if self.is_small else keys_df.distinct()
        return df.join(keys_df, list(keys), "left_semi").select(*df.columns)

    def _scan_filter(self, key: str) -> Column:
        if self.n_rows <= MAX_PUSHED_KEYS:
            return col(key).isin(
                {row[0] for row in self.rows.select(key).collect()} - {None}
            )
        return col(key).between(*self.rows.agg(F.min(key), F.max(key)).first())
