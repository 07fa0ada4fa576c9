"""All-pairs comparison of the members of each cell, in tasks of bounded size.

An oversized cell is hash-partitioned into blocks, and each pair of blocks is compared in one tile.
Member pairs exist only as a matrix within a tile. Each tile emits one row per linked member, so a
large cluster of near-duplicates never explodes into one row per pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foldsafe.llm.batches import release_freed_memory
from foldsafe.operators.joins import lookup_join
from foldsafe.session import ARROW_BATCH_BYTES
from foldsafe.sources.scratch import materialize


@dataclass(frozen=True)
class Tile:
    """Two blocks to compare, given as row indices `left` and `right`, which may be the same."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    def column(self, name: str) -> pa.Array:
        """Return the named column for all rows as a contiguous array."""
        return self.rows[name].combine_chunks()

    def pairs(self) -> np.ndarray:
        """Return a mask that selects each unordered pair of distinct members once."""
        if self.left is self.right:
            return self.left[:, None] < self.right
        return np.ones((len(self.left), len(self.right)), bool)


def _find_component_roots(tile: Tile, links: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    n_rows = tile.rows.num_rows
    roots = np.arange(n_rows, dtype=np.int32)
    directions = (tile.left, tile.right, links), (tile.right, tile.left, links.T)
    while True:
        new_roots = roots.copy()
        for src, dst, adjacency in directions:
            np.minimum.at(
                new_roots,
                roots[src],
                np.where(adjacency, roots[dst], n_rows).min(axis=1),
            )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _summarise_links(
    rows: pa.Table, find_links: Callable[[Tile], np.ndarray]
) -> pa.Table:
    rows = rows.sort_by("node")
    blocks, nodes, copies = (
        rows[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = right = np.flatnonzero(blocks == rows["low"][0].as_py())
    if rows["low"][0] != rows["high"][0]:
        right = np.flatnonzero(blocks == rows["high"][0].as_py())
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if len(left) and len(right) and len(nodes) > 1:
        tile = Tile(rows, left, right)
        links = find_links(tile)
        if links.any():
            n_links[left] += np.einsum("ij,j->i", links, copies[right])
            n_links[right] += np.einsum("ij,i->j", links, copies[left])
            roots = _find_component_roots(tile, links)
    columns = {
        "cell": rows["cell"],
        "node": nodes,
        "n_links": n_links,
        "parent": nodes[roots],
    }
    return pa.table(columns).filter(n_links > 0)


def link_in_tiles(
    members: DataFrame, loads: DataFrame, find_links: Callable[[Tile], np.ndarray]
) -> DataFrame:
    """Return `cell`, `node`, `n_links` and `parent` for each linked member of each tile.

    `members` must have `cell`, `node`, `copies` (the number of duplicates the node represents), and
    any columns `find_links` needs to flag which of a tile's `pairs` are linked. `loads` has the
    same rows with only `cell` and `load`, the fraction of a block that the member occupies.
    `n_links` is the sum of `copies` over the node's neighbours. The edges from `node` to `parent`
    form the same connected components as the full set of links.
    """
    cell_sizes = loads.groupBy("cell").agg(
        ceil(F.sum(least("load", lit(1)))).alias("n_blocks"), count("*").alias("n")
    )
    oversized = materialize(cell_sizes.filter(col("n_blocks") > 1))
    n_blocks = coalesce("n_blocks", lit(1))
    replicated = lookup_join(
        members, oversized, ["cell"], "n", "node", oversized.count()
    ).select(
        *members.columns,
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}

    def summarise_tile(rows: pa.Table) -> pa.Table:
        summary = _summarise_links(rows, find_links)
        if rows.nbytes >= ARROW_BATCH_BYTES:
            release_freed_memory()
        return summary

    tiles = (
        replicated.withColumns(tile_keys).drop("other").groupBy("cell", "low", "high")
    )
    return tiles.applyInArrow(
        summarise_tile, "cell long, node long, n_links long, parent long"
    )
