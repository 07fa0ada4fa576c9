"""Test Jaccard and embedding deduplication against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldsafe.errors import InputError
from foldsafe.llm import embedding_dedup, jaccard_join
from foldsafe.llm.classes import connected_components
from foldsafe.llm.lsh_forest import TREE_HEIGHT, Forest, shingle_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    read_sample_texts,
)


def compute_expected_clusters(ids, adjacency):
    """Return a Counter of (id, link count, minimum id in the connected component) tuples."""
    np.fill_diagonal(adjacency, False)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        reachable, expanded := reachable.astype("f") @ reachable.astype("f") > 0
    ):
        reachable = expanded
    cluster_ids = [
        min({ids[i] for i in np.flatnonzero(row)} - {None}, default=None)
        for row in reachable
    ]
    return Counter(zip(ids, adjacency.sum(axis=1).tolist(), cluster_ids, strict=True))


def compute_jaccard_adjacency(texts):
    shingle_sets = []
    for words in ((text or "").lower().split() for text in texts):
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    intersection = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    union = intersection.diagonal() + intersection.diagonal()[:, None] - intersection
    return (intersection > 0) & (5 * intersection >= 4 * union)


def make_near_duplicate_texts():
    rng = random.Random(0)

    def replace_random_word(text):
        words = text.split()
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
        return " ".join(words)

    base_text = generate_text(rng, 90)
    shared_prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 70)]
    for _ in range(40):
        chain.append(replace_random_word(chain[-1]))
    rng.shuffle(chain)
    return [
        *chain,
        *[replace_random_word(base_text) for _ in range(70)],
        *[base_text] * 100,
        base_text.upper().replace(" ", "\n"),
        *[
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 30))}"
            for _ in range(50)
        ],
    ]


def make_near_duplicate_vectors():
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    basis = np.linalg.qr(rng.normal(size=(32, 2)))[0]
    arc = [
        basis @ [np.cos(angle), np.sin(angle)] * (1 + angle)
        for angle in np.arange(20) * 0.2
    ]
    cluster = centre + rng.normal(size=(80, 32)) * 0.19
    regular = [*arc, *cluster, *[centre] * 100, *rng.normal(size=(150, 32))]
    invalid = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    low_dim = [[3.0, 4.0], [6e30, 8e30], [3e-30, 4e-30], [-3.0, -4.0], [3.0, 4.0, 0.0]]
    return [vector.astype("f").tolist() for vector in regular] + invalid + low_dim


def cosine_similarity(a, b):
    if (
        not a
        or not b
        or len(a) != len(b)
        or None in a + b
        or not np.isfinite(a + b).all()
    ):
        return 0.0
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1)


@pytest.mark.usefixtures("as_on_a_cluster")
class TestOversizedBuckets:
    def test_jaccard_links_and_clusters_match_brute_force(
        self, spark, small_dir, monkeypatch
    ):
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
        texts = (
            make_near_duplicate_texts() + EDGE_CASE_TEXTS + read_sample_texts(small_dir)
        )
        rows = [
            *enumerate(texts),
            (0, texts[0]),
            (None, texts[1]),
            (None, "alone"),
            (5, "same id"),
        ]
        docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
            "key", lit(1)
        )

        actual = jaccard_join.cluster_by_jaccard(docs_df).collect()

        ids, texts = zip(*rows, strict=True)
        expected = compute_expected_clusters(ids, compute_jaccard_adjacency(texts))
        assert (
            Counter((row.doc_id, row.n_links, row.class_id) for row in actual)
            == expected
        )
        assert all(row.kept == (row.doc_id == row.class_id) for row in actual)

    def test_embedding_links_and_clusters_match_brute_force(self, spark, monkeypatch):
        monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 30)
        vectors = make_near_duplicate_vectors()
        rows = [*enumerate(vectors), (3, vectors[3]), (None, vectors[4])]
        vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")

        actual = embedding_dedup.cluster_by_embedding(
            vectors_df.withColumn("key", lit(1))
        ).collect()

        adjacency = np.array(
            [[cosine_similarity(a, b) >= 0.95 for _, b in rows] for _, a in rows]
        )
        assert Counter(row[:3] for row in actual) == compute_expected_clusters(
            [vec_id for vec_id, _ in rows], adjacency
        )
        assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_links_texts_at_jaccard_threshold_but_not_below(spark):
    rng, texts = random.Random(2), []
    for _ in range(300):
        words = generate_text(rng, 104, "bb").split()
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]

    actual = collect_sorted(
        jaccard_join.cluster_by_jaccard(make_documents_df(spark, texts))
    )

    assert [row.n_links for row in actual] == [1, 1, 0] * 300


def test_links_vectors_above_cosine_threshold_but_not_below(spark):
    rng, vectors = np.random.default_rng(1), []
    for i in range(600):
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        similarity = 0.9501 if i % 2 else 0.9499
        vectors += [
            a.tolist(),
            (similarity * a + np.sqrt(1 - similarity**2) * b).tolist(),
        ]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )

    link_counts = dict(
        embedding_dedup.cluster_by_embedding(vectors_df)["vec_id", "n_links"].collect()
    )

    assert [link_counts[i] for i in range(1200)] == [0, 0, 1, 1] * 300


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(3), 200)
    expected = [(1, text, "a"), (4, "twice", "b"), (5, None, "c"), (None, "no id", "d")]
    duplicates = [
        (1, text, "a"),
        (2, text, "x"),
        (3, text + " more", "x"),
        (4, "twice", "b"),
    ]
    docs_df = spark.createDataFrame(
        duplicates + expected, "doc_id long, text string, key string"
    )

    actual = jaccard_join.drop_near_duplicates(docs_df).collect()

    assert Counter(map(tuple, actual)) == Counter(expected)


def test_stopping_depth_depends_on_minhash_values_and_recall():
    rng, forest = random.Random(4), Forest()
    hashes, bounds = shingle_hashes(
        pa.array([generate_text(rng, 100) for _ in range(200)]), 5
    )
    labels = forest.labels(hashes, bounds, TREE_HEIGHT)

    depths = forest.stopping_depths(labels, np.diff(bounds))

    assert (
        set(depths) == {5, 6}
        and labels[depths == 5].mean() > labels[depths == 6].mean()
    )
    assert (
        Forest(recall=0.9).stopping_depths(labels, np.diff(bounds)).min() == TREE_HEIGHT
    )
    with pytest.raises(InputError, match="cannot reach"):
        Forest(threshold=0.05)


def test_long_shuffled_path_is_one_component(spark):
    nodes = random.Random(5).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (51, 50),
        (52, 52),
    ]

    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )

    assert actual == dict.fromkeys(range(1, 40), 0) | {51: 50}
