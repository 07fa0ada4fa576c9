"""Turn similarity links between distinct values into a cluster ID and link count for every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from foldsafe.operators.joins import lookup_join
from foldsafe.sources.scratch import materialize, materialize_as_parquet


def content_hash(content: Column | str) -> Column:
    """Return a 128-bit hash of a value, so duplicates can be matched without shuffling the value."""
    return array(xxhash64(content), xxhash64(lit(1), content))


def deduplicate_by_key(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate rows with an `id` and a non-null `key` into one numbered `node` per key.

    Each node has its row count as `copies`, its smallest ID as `first_id`, and `extra_columns`,
    which must be functionally dependent on the key. The result is materialized so that node IDs
    stay stable if an executor is lost.
    """
    grouped = df.filter(col("key").isNotNull()).groupBy("key", *extra_columns)
    nodes = grouped.agg(count("*").alias("copies"), F.min("id").alias("first_id"))
    return materialize_as_parquet(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def _with_min_neighbour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with `lowest`, the minimum of a node and its neighbours, and per-node stats."""
    min_node = least(F.min("other"), col("node")).alias("lowest")
    per_node = materialize(
        edges.groupBy("node").agg(min_node, count("*").alias("degree"))
    )
    return (
        lookup_join(edges, per_node, ["node"], "degree", "other", per_node.count()),
        per_node,
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either smaller than all its neighbours or has only one neighbour."""
    is_root_or_leaf = (F.min("other") > col("node")) | (count("*") == 1)
    per_node = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(is_root_or_leaf.alias("is_settled"))
    )
    return per_node.filter("NOT is_settled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest node of its component as `root`.

    The two columns of `edges` are a node and a smaller node. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until only stars remain, in roughly logarithmically many rounds.
    Adjacency lists are never collected: each step joins the edges to a per-node minimum.
    """
    edges = materialize(edges.toDF("node", "other").filter("node != other").distinct())
    while not _is_star_forest(edges):
        with_min, _ = _with_min_neighbour(_symmetrise_edges(edges))
        large_star = (
            with_min.filter("other > node")
            .select("other", "lowest")
            .toDF("node", "other")
        )
        with_min, per_node = _with_min_neighbour(large_star)
        small_star = per_node.select("node", "lowest").union(
            with_min.select("other", "lowest")
        )
        edges = materialize(
            small_star.toDF("node", "other").filter("node != other").distinct()
        )
    return edges.toDF("node", "root")


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row's `n_links`, `class_id`, and an `is_first` flag for cluster representatives.

    `nodes` holds the deduplicated rows of `df`, and `links` is the output of `link_in_tiles` for
    them. Exact duplicates link to each other; a row with a null key has no links. `class_id` is the
    smallest ID in the cluster. Null IDs sort last, and ties are broken by the smaller key.
    """
    links = materialize(links)
    roots = connected_components(links.select("node", "parent"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    n_links = (zeroifnull("to_others") + col("copies") - 1).alias("n_links")
    linked = materialize(
        nodes.join(link_counts.join(roots, "node", "left"), "node", "left")
        .select(
            "key", "copies", "first_id", n_links, coalesce("root", "node").alias("root")
        )
        .filter(col("n_links") > 0)
    )
    sort_key = struct(col("first_id").isNull().alias("is_null"), "first_id", "key")
    clusters = linked.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_nodes")
    )
    n_linked = linked.count()
    assignments = materialize(
        lookup_join(linked, clusters, ["root"], "n_nodes", "key", n_linked)
    )
    representative = col("first")
    is_first = col("id").eqNullSafe(representative.first_id) & (
        col("key") == representative.key
    )
    return lookup_join(
        df.select("id", "key"), assignments, ["key"], "copies", "id", n_linked
    ).select(
        "id",
        "key",
        zeroifnull("n_links").alias("n_links"),
        coalesce(representative.first_id, "id").alias("class_id"),
        (representative.isNull() | is_first).alias("is_first"),
    )
