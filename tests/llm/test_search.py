"""Tests that k-d tree top-k search matches brute-force inner product search."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm import queries, search
from skerry.llm.kdtree import NO_SCORE, TopKSearch, build_kdtree
from skerry.llm.search import quantize, top_k
from tests.helpers import rows, table_rows
from tests.llm.corpora import doc_table

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def run_search(
    vectors: np.ndarray, n_queries: int, k: int, floor: int = NO_SCORE
) -> TopKSearch:
    ids = np.arange(len(vectors))
    lower_bounds = np.full(n_queries, floor), np.zeros(n_queries, int)
    searcher = TopKSearch(ids[:n_queries], vectors[:n_queries], *lower_bounds, k)
    searcher.run(build_kdtree(ids, vectors, leaf_rows=4))
    return searcher


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    width=st.integers(1, 6),
    spread=st.sampled_from([1, 3, 100]),
)
def test_kdtree_finds_top_k_and_breaks_ties_by_lowest_id(seed, width, spread):
    vectors = np.random.default_rng(seed).integers(-spread, spread, (50, width))
    actual = run_search(vectors, 10, 3)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), range(10), 3)
    assert list(zip(actual.ids.ravel(), actual.scores.ravel())) == [
        row[2:] for row in expected
    ]


def test_bounding_boxes_and_score_lower_bounds_prune_candidates():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (4000, 3))
    assert run_search(vectors, 20, 5).n_scored < 0.05 * 20 * 4000
    assert run_search(np.ones((4000, 3)), 20, 5).n_scored < 0.05 * 20 * 4000
    assert run_search(vectors, 20, 5, floor=4 * 10**6).n_scored == 0


def test_sharded_search_handles_many_duplicate_vectors(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 500)
    samples = np.random.default_rng(0).integers(-9, 9, (300, 4)).tolist()
    vectors = {vec_id: samples[vec_id if vec_id % 3 else 0] for vec_id in range(300)}
    vectors_df = doc_table(spark, vectors.items(), SCHEMA)
    top_k_df = top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 4)
    assert rows(top_k_df) == brute_force_top_k(vectors, range(0, 300, 10), 4)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors = {
        -1: [],
        1: [1, 2],
        2: [3],
        3: [0, 0, 0],
        4: [2**31 + 1, 1],
        5: [2**31 - 1, -5],
    }
    invalid_rows = [(6, None), (7, [1, None]), (None, [1])]
    vectors_df = doc_table(
        spark, [*vectors.items(), *invalid_rows, (1, [1, 2])], SCHEMA
    )
    assert rows(top_k(vectors_df, vectors_df, 9)) == brute_force_top_k(
        vectors, vectors, 9
    )


def test_scores_saturate_on_overflow(spark):
    vectors_df = doc_table(
        spark, [(1, [2**40]), (2, [2**41]), (3, [3]), (4, [-(2**63)])], SCHEMA
    )
    actual = rows(top_k(vectors_df, vectors_df.filter("vec_id = 1"), 3))
    assert actual == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 3 * 2**40),
        (1, 3, 4, NO_SCORE + 1),
    ]


def test_handles_empty_input(spark):
    single_row_df = doc_table(spark, [(1, [1])], SCHEMA)
    empty_df = doc_table(spark, [], SCHEMA)
    assert (
        rows(top_k(empty_df, single_row_df, 1))
        == rows(top_k(single_row_df, empty_df, 1))
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector_expr = (
        "array(0.5D, -0.001D, double('nan'), double('-inf'), null, 1e30D) AS v"
    )
    (actual,) = (
        spark.range(1).selectExpr(vector_expr).select(quantize("v", 256)).first()
    )
    assert actual == [128, -1, None, None, None, 2**63 - 1]


def test_query_matches_brute_force_search(spark, small_crawl):
    embeddings = table_rows(small_crawl, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in embeddings
    }
    top_k_df = queries.nearest_embeddings(spark, small_crawl)
    assert [dtype for _, dtype in top_k_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows(top_k_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
