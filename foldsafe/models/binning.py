"""Discretize features into the bin indices that trees split on."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, posexplode, xxhash64

from foldsafe.models.layout import Layout
from foldsafe.models.matrix import ROW_KEY, Matrix
from foldsafe.operators.splits import IS_FIT, SPLIT, lookup_by_split

# A tree split is stored as a single-integer bitmask of the bins that go right.
MAX_BINS = 64
# Numeric bin edges are quantiles of roughly this many training rows, sampled by id.
EDGE_SAMPLE_ROWS = 100_000


@dataclass(frozen=True)
class Binning:
    """Mapping from one split's features to binned columns.

    A numeric feature's level is its position among its `edges` (one row per feature, padded with
    infinity); a categorical feature's level is its category code. Each column encodes the
    `sizes - 1` levels after `first` of feature `source` and maps all other levels to bin 0, so a
    high-cardinality categorical feature spans several columns.
    """

    edges: np.ndarray
    source: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, edges: list[list[float]], layout: Layout) -> "Binning":
        """Build a binning from the bin edges of each numeric feature in the layout."""
        padded = np.full((len(edges), MAX_BINS - 1), np.inf)
        for row, feature_edges in zip(padded, edges, strict=True):
            row[: len(feature_edges)] = feature_edges
        columns = [
            (feature, offset, min(max_level - offset + 1, MAX_BINS))
            for feature, max_level in enumerate(
                map(len, [*edges, *layout.categories.values()])
            )
            for offset in range(0, max(max_level, 1), MAX_BINS - 1)
        ]
        return cls(padded, *np.array(columns).T)

    @property
    def is_unordered(self) -> np.ndarray:
        """Whether each column is categorical with more than one possible split."""
        return (self.source >= len(self.edges)) & (self.sizes > 2)

    def levels(self, features: np.ndarray) -> np.ndarray:
        """Return feature levels with shape (n_features, n_rows)."""
        levels = np.empty(features.shape[::-1], np.int16)
        levels[len(self.edges) :] = features.T[len(self.edges) :]
        for feature, edges in enumerate(self.edges):
            levels[feature] = np.searchsorted(
                edges[np.isfinite(edges)], features[:, feature]
            )
        return levels

    def bins(self, levels: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_columns, n_rows)."""
        shifted = levels[self.source] - self.first[:, None].astype(np.int16)
        in_range = (shifted > 0) & (shifted < self.sizes[:, None].astype(np.int16))
        return (shifted * in_range).astype(np.uint8, order="C")


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints of sorted values, reduced to equal-frequency bins if there are too many."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > n_bins:
        # Cap the counts because even a very frequent value needs only one bin.
        cumulative_counts = np.cumsum(np.minimum(counts, counts.sum() / n_bins))
        cuts = np.searchsorted(
            cumulative_counts, cumulative_counts[-1] * np.arange(1, n_bins) / n_bins
        )
        midpoints = midpoints[np.unique(cuts[cuts < len(midpoints)])]
    return midpoints[np.isfinite(midpoints)]


def fit_binnings(
    matrix: Matrix, splits: Collection[int], n_bins: int
) -> dict[int, Binning]:
    """Fit each split's binning on its training rows, with up to `n_bins` per numeric feature."""
    layouts = {
        split: matrix.layouts[split] for split in splits if split in matrix.n_fitting
    }
    n_numeric = {split: len(layout.numbers) for split, layout in layouts.items()}

    def compute_split_edges(value_counts: pa.Table) -> pa.Table:
        value_counts, split = (
            value_counts.sort_by("value"),
            value_counts[SPLIT][0].as_py(),
        )
        positions, values, counts = (
            value_counts[name].to_numpy() for name in ("place", "value", "count")
        )
        masks = (positions == feature for feature in range(n_numeric[split]))
        edges = [
            _compute_bin_edges(values[mask].astype(float), counts[mask], n_bins)
            for mask in masks
        ]
        edges_array = pa.array([edges], pa.list_(pa.list_(pa.float64())))
        return pa.table({SPLIT: [split], "edges": edges_array})

    stride = lookup_by_split(
        {s: -(-n // EDGE_SAMPLE_ROWS) for s, n in matrix.n_fitting.items()}, "long"
    )
    is_sampled = pmod(xxhash64(*ROW_KEY), stride) == 0
    sample_df = matrix.rows.filter(col(SPLIT).isin(*splits) & col(IS_FIT) & is_sampled)
    numeric_values = posexplode(
        F.slice("features", 1, lookup_by_split(n_numeric, "int"))
    )
    grouped = sample_df.select(SPLIT, numeric_values.alias("place", "value")).groupBy(
        SPLIT, "place", "value"
    )
    schema = f"{SPLIT} long, edges array<array<double>>"
    edges_by_split = dict(
        grouped.count()
        .groupBy(SPLIT)
        .applyInArrow(compute_split_edges, schema)
        .collect()
    )
    return {
        split: Binning.of(edges_by_split.get(split, []), layout)
        for split, layout in layouts.items()
    }
