import numpy as np
import pytest

from marketpanel.llm.hnsw import Graph
from marketpanel.llm.neighbours import build_index, search_index
from tests.llm.corpus import table, collect_sorted_tuples, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "tight clusters"])
def test_single_hnsw_graph_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if shape == "tight clusters":
        vectors[::3] = (
            rng.normal(size=(4, 48))[rng.integers(4, size=2000)] + vectors[::3] / 100
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    approximate_ids = Graph.build(vectors, 16, 100).search(vectors[-200:], 256)[:, :20]
    exact_ids = np.argsort(-vectors[-200:] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([len(set(a) & set(b)) / 20 for a, b in zip(approximate_ids, exact_ids)])
        >= 0.95
    )


def test_sharded_search_matches_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32)).astype(np.float32)
    vectors[::3] = vectors[0] * 2
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, shard_vectors=1000)
    results = search_index(
        index_df, vectors_df.filter("vec_id % 20 = 0"), 20, query_block=64
    ).collect()

    vectors_f64 = vectors.astype(float)
    scores = {
        query_id: (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        for query_id in range(0, 3000, 20)
    }
    exact_ids = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-query_scores, kind="stable")
            if vec_id != query_id
        ][:20]
        for query_id, query_scores in scores.items()
    }
    assert index_df.count() == 3 and len(results) == 20 * len(scores)
    assert all(
        row.score == pytest.approx(scores[row.query_id][row.vec_id], 1e-12)
        for row in results
    )
    assert (
        np.mean(
            [exact_ids[row.query_id][row.rank - 1] == row.vec_id for row in results]
        )
        >= 0.98
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [(2, [-2.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0, 1.0])]
    vectors_df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted_tuples(
        search_index(build_index(vectors_df), vectors_df, 20)
    ) == [
        *[(1, 1, 3, 0.0), (1, 2, 2, -2.0)],
        *[(2, 1, 3, 0.0), (2, 2, 1, -2.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


def test_empty_table(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df, 5).isEmpty()
    assert search_index(build_index(single_row_df), empty_df, 5).isEmpty()
