"""Find near-duplicate vectors by counting collisions in sorted one-dimensional projections.

As in query-aware LSH (Huang et al., 2015), two vectors collide in a random projection if one lies
in a window centred on the other, and a pair is verified if it collides often enough. A window holds
a fixed fraction of all vectors, so counting over the whole table would be quadratic. It therefore
runs within cells: LSH buckets of vectors whose signs agree in some additional projections. The
minimum collision count and the number of such partitions (hash tables) are both calibrated to the
target recall.

Counting only needs a sketch of one byte per projection. A full vector is shuffled only to the cells
in which it belongs to a candidate pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_set,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from foldsafe.errors import InputError
from foldsafe.llm import ragged
from foldsafe.llm.batches import make_struct_array
from foldsafe.llm.classes import assign_clusters, content_hash, deduplicate_by_key
from foldsafe.llm.tiles import Tile, link_in_tiles
from foldsafe.session import limit_arrow_batch_size
from foldsafe.sources.scratch import materialize, materialize_as_parquet

N_PROJECTIONS = 32
# The projection of a unit vector is standard normal, and is quantised with this step size.
QUANTISATION_STEP = 1 / 32
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0
VECTORS_PER_CELL = 512
MIN_SIGNS, MAX_SIGNS = 3, 31
BLOCK_VECTORS = 2000


@dataclass(frozen=True)
class Search:
    """LSH parameters that find a pair at `threshold` with a target recall."""

    threshold: float
    half_window: int
    min_collisions: int
    n_signs: int
    n_partitions: int
    seed: int

    @classmethod
    def calibrated(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "Search":
        """Split the false negative budget evenly between bucketing and collision counting."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise InputError("The threshold and the recall must lie between 0 and 1")
        max_miss_rate = (1 - recall) / 2
        distance = math.sqrt(2 - 2 * threshold)
        half_window = math.ceil(WINDOW_DEVIATIONS * distance / QUANTISATION_STEP)
        p_collision = math.erf(
            half_window * QUANTISATION_STEP / distance / math.sqrt(2)
        )
        binomial_pmf = [
            math.comb(N_PROJECTIONS, k)
            * p_collision**k
            * (1 - p_collision) ** (N_PROJECTIONS - k)
            for k in range(N_PROJECTIONS + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), max_miss_rate, "right")
        )
        n_signs = min(
            max((n_vectors // VECTORS_PER_CELL).bit_length(), MIN_SIGNS), MAX_SIGNS
        )
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** n_signs
        n_partitions = math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_cell))
        return cls(threshold, half_window, min_collisions, n_signs, n_partitions, seed)

    def sketch(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's quantised `projections` and its bit-packed `signs` per partition."""
        values, bounds = ragged.flatten_values(vectors)
        n_directions = N_PROJECTIONS + self.n_partitions * self.n_signs
        projected = np.empty((len(vectors), n_directions), np.float32)
        lengths = np.diff(bounds)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            directions = np.random.default_rng(self.seed).standard_normal(
                (n_directions, length)
            )
            projected[rows] = (
                _l2_normalise(values[bounds[rows, None] + np.arange(length)])
                @ directions.T
            )

        quantised = (
            np.rint(projected[:, :N_PROJECTIONS] / QUANTISATION_STEP)
            .clip(-127, 127)
            .astype(np.int8)
        )
        sign_bits = (projected[:, N_PROJECTIONS:] > 0).reshape(-1, self.n_signs)
        signs = sign_bits @ (1 << np.arange(self.n_signs, dtype=np.int32))
        rows = np.arange(len(vectors) + 1)
        return make_struct_array(
            projections=ragged.from_bytes(
                quantised.ravel(), rows * N_PROJECTIONS, pa.binary()
            ),
            signs=ragged.from_values(signs, rows * self.n_partitions),
        )

    def candidates(self, tile: Tile) -> np.ndarray:
        """Flag the pairs that reach `min_collisions` and share no cell in an earlier partition."""
        quantised = ragged.flatten_bytes(tile.column("projections"))[0].view(np.int8)
        quantised = quantised.reshape(-1, N_PROJECTIONS).astype(np.int16)
        collisions = np.zeros((len(tile.left), len(tile.right)), np.uint8)
        ranks = np.empty(len(tile.right), np.uint16)
        for queries, targets in zip(
            quantised[tile.left].T, quantised[tile.right].T, strict=True
        ):
            order = np.argsort(targets, kind="stable")
            ranks[order] = np.arange(len(order))
            window = [queries - self.half_window, queries + self.half_window + 1]
            start, stop = np.searchsorted(targets[order], window).astype(np.uint16)[
                :, :, None
            ]
            # Ranks below the window wrap around (unsigned), so one comparison checks both bounds.
            collisions += (ranks - start < stop - start).view(np.uint8)

        is_candidate = tile.pairs() & (collisions >= self.min_collisions)
        if is_candidate.any():
            earlier_signs = ragged.flatten_values(tile.column("earlier"))[0].reshape(
                len(quantised), -1
            )
            for signs in earlier_signs.T:
                is_candidate &= signs[tile.left, None] != signs[tile.right]
        return is_candidate

    def links(self, tile: Tile) -> np.ndarray:
        """Flag the candidates whose double-precision cosine similarity reaches the threshold."""
        is_match = self.candidates(tile)
        unit_vectors = _l2_normalise(
            ragged.flatten_values(tile.column("vector"))[0].reshape(
                tile.rows.num_rows, -1
            )
        )
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        similarities = (
            unit_vectors[tile.left[rows]] @ unit_vectors[tile.right[columns]].T
        )
        is_match[np.ix_(rows, columns)] &= similarities >= self.threshold
        return is_match


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _assign_cells(sketches: DataFrame) -> DataFrame:
    """Explode to one row per partition, with its `cell` and the signs of `earlier` partitions."""
    exploded = sketches.select("*", posexplode("signs")).withColumns(
        {
            "cell": xxhash64("length", "pos", "col"),
            "earlier": F.slice("signs", 1, col("pos")),
        }
    )
    return exploded.drop("length", "signs", "pos", "col")


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster by cosine similarity, returning each row's ID, `n_links`, `component_id` and `kept`.

    Rows are linked if their cosine similarity is at least `threshold`. Pairs below it are never
    linked; a pair exactly at it is found with probability `recall`, and more similar pairs with
    higher probability. `n_links` counts the other directly linked rows, `component_id` is the
    smallest ID in the connected component, and `kept` is true if that is the row's own ID.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and
    vectors of different lengths never link. Duplicate rows are treated like any other exact
    duplicates. Rows with a null ID are clustered but never supply the component ID. Other columns
    are ignored, and empty input gives an empty result.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    df = vectors.select(id_column, vector).toDF("id", "vector")
    df = df.withColumn(
        "key", when(_is_finite_nonzero(col("vector")), content_hash("vector"))
    )
    nodes = deduplicate_by_key(df, "vector")
    search = Search.calibrated(nodes.count(), threshold, recall)

    def sketch(batch: pa.Array) -> pa.Array:
        return search.sketch(batch)

    sketch_col = arrow_udf(sketch, "projections binary, signs array<int>")(
        "vector"
    ).alias("sketch")
    sketches = nodes.select(
        "node", "copies", size("vector").alias("length"), sketch_col
    )
    sketches = materialize_as_parquet(
        sketches.select("node", "copies", "length", "sketch.*")
    )
    members = _assign_cells(sketches)
    load = lit(1 / BLOCK_VECTORS).alias("load")
    candidate_links = link_in_tiles(
        members, members.select("cell", load), search.candidates
    )
    # A node is in at most one cell per partition, so the collected set stays small.
    node_cells = materialize(
        candidate_links.groupBy("node").agg(collect_set("cell").alias("cells"))
    )

    candidate_nodes = nodes.select("node", "vector").join(
        sketches.join(node_cells, "node"), "node"
    )
    candidate_members = _assign_cells(candidate_nodes).filter(
        array_contains("cells", col("cell"))
    )
    loads = node_cells.select(explode("cells").alias("cell"), load)
    links = link_in_tiles(candidate_members.drop("cells"), loads, search.links)
    return assign_clusters(df, nodes, links).select(
        col("id").alias(id_column),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )
