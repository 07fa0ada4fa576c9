"""The materialized feature matrix for all splits."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from foldsafe.models.layout import Layout
from foldsafe.operators.splits import IS_FIT, SPLIT
from foldsafe.settings import ID, LABEL
from foldsafe.sources.scratch import materialize_as_parquet

ROW_KEY = ["dataset", ID]

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def features_to_numpy(features: pa.Array) -> np.ndarray:
    """Convert a batch of `features` arrays to a NumPy array of shape (n_rows, n_features)."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def buffer_batches(batches: Iterable[Batch], min_bytes: int) -> Iterator[list[Batch]]:
    """Buffer consecutive batches, flushing once they reach `min_bytes` and at the end."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


@dataclass(frozen=True)
class Matrix:
    """A DataFrame with a `features` array column, plus each split's layout and row counts."""

    rows: DataFrame
    layouts: Mapping[int, Layout]
    n_fitting: Mapping[int, int]
    n_held_out: Mapping[int, int]
    target: str

    @classmethod
    def store(
        cls,
        df: DataFrame,
        layouts: Mapping[int, Layout] | Layout,
        target: str = LABEL,
        carried: Collection[str] = (),
    ) -> "Matrix":
        """Write the model input columns to shared scratch storage; `weight` defaults to 1.

        `layouts` is one layout per split, or one for all. `carried` columns are passed through.
        """
        weight = (col("weight") if "weight" in df.columns else lit(1)).cast("float")
        columns = (
            *ROW_KEY,
            IS_FIT,
            target,
            weight.alias("weight"),
            "features",
            *carried,
            SPLIT,
        )
        # A partitioned write sorts all rows of each task, so skip it if there is only one split.
        partition_cols = (
            [SPLIT] if isinstance(layouts, Layout) or len(layouts) > 1 else []
        )
        return cls.of(
            materialize_as_parquet(df.select(*columns), *partition_cols),
            layouts,
            target,
        )

    @classmethod
    def of(
        cls, df: DataFrame, layouts: Mapping[int, Layout] | Layout, target: str
    ) -> "Matrix":
        """Wrap a DataFrame and count its rows per split.

        `df` must have the columns that `store` writes and should be cheap to rescan.
        """
        counts = df.groupBy(SPLIT, IS_FIT).count().collect()
        n_train = {split: n for split, is_train, n in counts if is_train}
        n_held_out = {split: n for split, is_train, n in counts if not is_train}
        if isinstance(layouts, Layout):
            layouts = dict.fromkeys(n_train, layouts)
        return cls(df, layouts, n_train, n_held_out, target)

    def without(self, features: Collection[str]) -> "Matrix":
        """Drop the given features lazily, at read time."""
        splits_by_indices = defaultdict(list)
        for split, layout in self.layouts.items():
            indices = (i for i, name in enumerate(layout.names) if name not in features)
            splits_by_indices[tuple(indices)].append(split)
        # Spark generates code for an explicit array, but interprets higher-order functions.
        features_col = col("features")
        for indices, splits in splits_by_indices.items():
            selected = array(*[col("features")[i] for i in indices])
            features_col = when(col(SPLIT).isin(*splits), selected).otherwise(
                features_col
            )
        layouts = {
            split: layout.without(features) for split, layout in self.layouts.items()
        }
        return replace(
            self, rows=self.rows.withColumn("features", features_col), layouts=layouts
        )

    def with_indicators(self) -> "Matrix":
        """One-hot encode the category codes lazily, at read time."""
        dfs = [
            self.of_split(split).withColumn("features", layout.indicators())
            for split, layout in self.layouts.items()
        ]
        layouts = {
            split: Layout(layout.indicator_names)
            for split, layout in self.layouts.items()
        }
        return replace(
            self, rows=reduce(DataFrame.union, dfs or [self.rows]), layouts=layouts
        )

    def of_split(self, split: int) -> DataFrame:
        """Return all rows of one split."""
        return self.rows.filter(col(SPLIT) == split)

    def held_out(self, split: int) -> DataFrame:
        """Return the rows of one split that are held out from training."""
        return self.of_split(split).filter(~col(IS_FIT))
