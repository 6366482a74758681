"""Tests for embedding near-duplicate detection and nearest-neighbour search."""

import numpy as np
import pytest

from caretime.llm import neighbours, queries
from caretime.llm.embedding_dedup import near_duplicate_vectors, compute_required_passes
from caretime.llm.hnsw import Graph
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.helpers import read_column_by_id, create_embeddings_df


def make_invalid_vectors(dim):
    padding = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        *([invalid, *padding] for invalid in (None, np.nan, np.inf, -np.inf)),
    ]


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_vectors_by_dimension():
    """Return an id-to-vector dict per dimension: random vectors, near duplicates and an exact duplicate."""
    rng, vector_sets = np.random.default_rng(5), []
    for dim, n_rows in [(8, 40), (12, 25), (3, 2)]:
        rows = list(rng.normal(size=(n_rows, dim)))
        rows += [
            rows[0],
            *(make_vector_at_cosine(rows[1], 0.97, rng) for _ in range(n_rows)),
        ]
        vector_sets.append(dict(enumerate((row.tolist() for row in rows), 1000 * dim)))
    return vector_sets


def share_found(result_df, expected):
    retrieved = {
        (query_id, vec_id) for query_id, _, vec_id, _ in collect_rows(result_df)
    }
    return np.mean(
        [
            (query_id, pair[0]) in retrieved
            for query_id, top_k in expected.items()
            for pair in top_k
        ]
    )


def test_finds_duplicates_near_threshold_and_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(1)
    rows = list(rng.normal(size=(400, 24)))
    rows += [
        5 * make_vector_at_cosine(rows[n], 0.9001 if n % 2 else 0.8999, rng)
        for n in range(60)
    ]
    rows += [
        make_vector_at_cosine(rows[60], rng.uniform(0.92, 1), rng) for _ in range(220)
    ]
    rows += [rows[60]] * 40 + [rows[61]] * 3
    for _ in range(15):
        rows.append(make_vector_at_cosine(rows[-1], 0.93, rng))
    rows = [row.tolist() for row in rows] + make_invalid_vectors(24) * 2
    vectors = dict(zip(rng.permutation(len(rows)).tolist(), rows))
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, vectors.items()), window=32
    )
    assert_same_rows(result_df, brute_force.cluster_by_cosine(vectors))


def test_finds_outlier_matches_in_cluster_much_larger_than_window(spark):
    rng = np.random.default_rng(4)
    centre = np.eye(64)[0]
    cluster = [make_vector_at_cosine(centre, 0.99, rng) for _ in range(900)]
    outliers = [make_vector_at_cosine(member, 0.9001, rng) for member in cluster[:60]]
    rows = [*cluster, *outliers, *rng.normal(size=(60, 64))]
    vectors = dict(enumerate(row.tolist() for row in rows))
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, vectors.items()), window=16
    )
    assert_same_rows(result_df, brute_force.cluster_by_cosine(vectors))


def test_handles_null_ids_duplicate_ids_and_mixed_dimensions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (None, [1.0, 0.0]),
        (3, [1.0]),
    ]
    assert_same_rows(
        near_duplicate_vectors(create_embeddings_df(spark, rows)),
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False), (None, 0, None, True), (3, 0, 3, True)],
    )


def test_finds_duplicates_per_embedding_dimension(spark):
    vector_sets = make_vectors_by_dimension()
    embeddings_df = create_embeddings_df(
        spark, [row for vectors in vector_sets for row in vectors.items()]
    )
    assert_same_rows(
        near_duplicate_vectors(embeddings_df, window=32),
        [
            row
            for vectors in vector_sets
            for row in brute_force.cluster_by_cosine(vectors)
        ],
    )


def test_finds_neighbours_per_embedding_dimension(spark):
    vector_sets = make_vectors_by_dimension()
    rows = [row for vectors in vector_sets for row in vectors.items()]
    index_df = neighbours.build_index(create_embeddings_df(spark, rows))
    result_df = neighbours.search(
        index_df, create_embeddings_df(spark, [*rows, (1, [1.0] * 5)]), k=3
    )
    assert_same_rows(
        result_df.drop("score"),
        [
            (query_id, rank, vec_id)
            for vectors in vector_sets
            for query_id, top_k in brute_force.find_nearest_neighbours(
                vectors, vectors, 3
            ).items()
            for rank, (vec_id, _) in enumerate(top_k, 1)
        ],
    )


def test_required_passes_increase_with_vector_count():
    counts = [
        compute_required_passes(n, 0.9, 1024, 1e-4) for n in (0, 10**3, 10**5, 10**9)
    ]
    assert counts[:2] == [1, 1] and 1 < counts[2] < counts[3]


def test_sample_duplicates_match_brute_force(spark, sources):
    result_df = queries.embedding_duplicates(spark, sources["sample"])
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    vectors = read_column_by_id(sources["sample"], "embeddings", "embedding")
    assert_same_rows(result_df, brute_force.cluster_by_cosine(vectors))


def test_sample_neighbours_have_high_recall_and_exact_scores(spark, sources):
    result_df = queries.nearest_neighbours(spark, sources["sample"])
    assert result_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    vectors = read_column_by_id(sources["sample"], "embeddings", "embedding")
    assert (
        share_found(
            result_df,
            brute_force.find_nearest_neighbours(
                vectors, range(0, len(vectors), 20), 20
            ),
        )
        > 0.99
    )
    for query_id, _, vec_id, score in collect_rows(result_df):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


@pytest.mark.parametrize("shape", ["unit", "lengths", "clusters"])
def test_large_hnsw_graph_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 48))
    if shape == "clusters":
        vectors[::3] = vectors[rng.integers(4, size=1334)] + 0.05 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "lengths":
        vectors *= rng.lognormal(0, 1, (len(vectors), 1))
    retrieved = Graph.build(vectors[200:].astype("f4"), 32, 64).search(
        vectors[:200].astype("f4"), 128
    )
    assert all(len(set(nodes)) == 128 for nodes in retrieved)
    ground_truth = np.argsort(-vectors[:200] @ vectors[200:].T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, retrieved)
            ]
        )
        >= 0.9
    )


def test_persisted_index_supports_batched_search_and_recall_measurement(
    spark, tmp_path
):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(3000, 32)).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    neighbours.build_index(embeddings_df, shard_rows=1500, min_shards=1).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index_df.count() == 2
    result_df = neighbours.search(index_df, queries_df, beam=32, block_rows=60)
    recall = share_found(
        result_df, brute_force.find_nearest_neighbours(vectors, range(0, 3000, 20), 20)
    )
    assert 0.9 <= recall < 1
    assert neighbours.compute_recall(index_df, queries_df, beam=32) == pytest.approx(
        recall
    )


@pytest.mark.parametrize("k", [3, 500])
def test_breaks_ties_by_lowest_id_and_returns_all_candidates_when_fewer_than_k(
    spark, k
):
    rows = [[1.0, 0.0]] * 60 + [
        [0.0, 2.0],
        [0.0, -2.0],
        [-1.0, 0.0],
        [3.0, 1.0],
        *make_invalid_vectors(2),
    ]
    vectors = dict(enumerate(rows))
    embeddings_df = create_embeddings_df(
        spark, [*vectors.items(), (0, rows[0]), (None, [9.0, 9.0])]
    )
    assert_same_rows(
        neighbours.search(neighbours.build_index(embeddings_df), embeddings_df, k),
        [
            (query_id, rank, *pair)
            for query_id, top_k in brute_force.find_nearest_neighbours(
                vectors, vectors, k
            ).items()
            for rank, pair in enumerate(top_k, 1)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).isEmpty()
