"""Self-join documents on the Jaccard similarity of their word shingles.

The steps are:

1. A single pass computes each text's subtree ID in every tree of the LSH forest. Exact duplicates
   are then collapsed into one node, before any text is shuffled.
2. Subtrees with a single node are dropped. The rest are grouped into cells, so that texts which
   collide in many trees are shuffled about once instead of once per tree.
3. Only those texts are fetched. Each cell, split into tiles if it is oversized, searches its tries
   and verifies the candidate pairs exactly.
4. Connected components turn the links into clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    when,
)

from foldsafe.llm import ragged
from foldsafe.llm.batches import unique_column_name, make_struct_array, make_text_udf
from foldsafe.llm.classes import assign_clusters, content_hash, deduplicate_by_key
from foldsafe.llm.lsh_forest import N_TREES, Forest, shingle_hashes
from foldsafe.llm.tiles import link_in_tiles
from foldsafe.operators.joins import broadcast_if_small, lookup_join
from foldsafe.sources.scratch import materialize, materialize_as_parquet

BLOCK_TEXTS = 1500
SHINGLES_PER_BLOCK = 1_500_000


def _index_documents(
    docs: DataFrame, forest: Forest, id_column: str, text: str
) -> DataFrame:
    """Materialize each row's `id`, `n_shingles`, `subtrees` and `key` (null if it has no words)."""

    def compute_subtrees(texts: pa.Array) -> pa.Array:
        hashes, bounds = shingle_hashes(texts, forest.shingle_words)
        subtree_ids = forest.subtrees(hashes, bounds).ravel()
        subtrees = ragged.from_values(subtree_ids, np.arange(len(texts) + 1) * N_TREES)
        return make_struct_array(n_shingles=np.diff(bounds), subtrees=subtrees)

    index_col = make_text_udf(
        compute_subtrees, "n_shingles long, subtrees array<long>"
    )(text)
    indexed = docs.select(id_column, content_hash(text), index_col).toDF(
        "id", "key", "place"
    )
    key = when(col("place.n_shingles") > 0, col("key")).alias("key")
    return materialize_as_parquet(indexed.select("id", key, "place.*"))


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return each (`cell`, `node`) assignment with a bitmask of the `trees` to search there.

    A node's `home` is the smallest node it shares a subtree with, and each subtree is assigned to
    the smallest `home` among its nodes. These two steps co-locate a group of near-duplicates in one
    cell but, unlike full connected components, cannot chain loosely related texts into a giant cell.
    """
    entries = nodes.select("node", posexplode("subtrees").alias("tree", "subtree"))
    subtree_stats = entries.groupBy("subtree").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    shared_subtrees = materialize(subtree_stats.filter(col("n") > 1))
    members = lookup_join(entries, shared_subtrees, ["subtree"], "n", "node")
    members = materialize_as_parquet(members.filter(col("n").isNotNull()).drop("n"))

    min_neighbours = members.groupBy("node").agg(F.min("lowest").alias("home"))
    by_subtree = members.join(min_neighbours, "node").groupBy("subtree")
    cells = materialize(
        by_subtree.agg(F.min("home").alias("cell"), count("*").alias("n"))
    )
    assigned = lookup_join(members, cells, ["subtree"], "n", "node")
    tree_mask = expr("bit_or(shiftleft(1L, tree))").alias("trees")
    return materialize(assigned.groupBy("cell", "node").agg(tree_mask))


def _cluster_documents(
    docs: DataFrame, forest: Forest, id_column: str, text: str
) -> DataFrame:
    indexed = _index_documents(docs, forest, id_column, text)
    nodes = deduplicate_by_key(indexed, "n_shingles", "subtrees")
    node_cells = _assign_cells(nodes)

    load = greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_TEXTS)).alias(
        "load"
    )
    candidates = nodes.select("node", "key", "first_id", "copies", load)
    candidates = materialize(candidates.join(node_cells, "node", "left_semi"))
    source = docs.select(id_column, content_hash(text), make_valid_utf8(text))
    texts = source.toDF("id", "text_key", "text").join(
        broadcast_if_small(candidates), expr("id <=> first_id AND text_key = key")
    )
    members = (
        texts.select("node", "copies", "text")
        .dropDuplicates(["node"])
        .join(node_cells, "node")
    )
    links = link_in_tiles(members, node_cells.join(candidates, "node"), forest.links)
    return assign_clusters(indexed, nodes, links)


def cluster_by_jaccard(
    docs: DataFrame,
    forest: Forest = Forest(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster by Jaccard similarity, returning each row's ID, `class_id`, `n_links` and `kept`.

    Two rows are linked if the similarity of their shingle sets reaches the forest's threshold, as
    verified on 64-bit hashes of all shingles. `n_links` counts the other directly linked rows,
    `class_id` is the smallest ID in the connected component, and `kept` flags the row with that ID.

    A text shorter than one shingle counts as a single shingle; a null or blank text has no links.
    Duplicate rows are treated like any other exact duplicates and get identical results. Rows with
    a null ID are clustered but never supply the cluster ID. Other input columns are ignored, and
    empty input gives an empty result.
    """
    return _cluster_documents(docs, forest, id_column, text).select(
        col("id").alias(id_column), "class_id", "n_links", col("is_first").alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `cluster_by_jaccard`."""
    row_counts = (
        _cluster_documents(docs, forest, id_column, text)
        .groupBy("id", "key", "is_first")
        .count()
    )
    duplicates = materialize(row_counts.filter("NOT is_first OR count > 1"))

    def join_docs(df: DataFrame, how: str) -> DataFrame:
        right_id = unique_column_name(docs, "id")
        right_key = unique_column_name(docs, "key")
        join_keys = broadcast_if_small(df.select("id", "key").toDF(right_id, right_key))
        condition = [
            col(id_column).eqNullSafe(col(right_id)),
            content_hash(text) == col(right_key),
        ]
        return docs.join(join_keys, condition, how)

    deduplicated = join_docs(duplicates.filter("is_first"), "left_semi").dropDuplicates(
        [id_column, text]
    )
    return join_docs(duplicates, "left_anti").union(deduplicated)
