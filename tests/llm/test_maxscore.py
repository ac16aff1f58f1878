import math
import random

import numpy as np
import pytest

from fieldtally.llm import queries, queries_sql
from fieldtally.llm.maxscore import Postings, SparseVectors, quantize, find_top_k
from tests.compare import assert_matches_sql

VECTOR_SCHEMA = "id long, weights map<int, long>"


def brute_force_top_k(query_rows, rows, k, skip_own_id):
    hits = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(weight * row.get(term, 0) for term, weight in query.items()), row_id)
            for row_id, row in rows
            if row_id != query_id or not skip_own_id
        )
        hits += [
            (query_id, rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def test_query_matches_sql(spark, small_dir):
    result = queries.nearest_embeddings(spark, small_dir)
    assert_matches_sql(result, queries_sql.NEAREST_EMBEDDINGS, small_dir)


@pytest.mark.parametrize(
    "vocabulary, most_terms, weights",
    [(200, 12, range(1, 99)), (8, 8, range(-1, 2)), (16, 16, range(-(10**8), 10**8))],
    ids=["sparse", "tied", "large"],
)
def test_top_k_matches_brute_force_across_shards_and_blocks(
    spark, vocabulary, most_terms, weights
):
    rng = random.Random(vocabulary)

    def random_vector():
        terms = rng.sample(range(vocabulary), rng.randint(0, most_terms))
        return {term: rng.choice(weights) for term in terms}

    rows = [(n, random_vector()) for n in range(-50, 850)]
    query_rows = rows[::2]
    input_dfs = (
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (query_rows, rows)
    )
    actual = find_top_k(*input_dfs, k=5, skip_own_id=True, tile_size=300)
    assert sorted(actual.collect()) == brute_force_top_k(
        query_rows, rows, 5, skip_own_id=True
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [0.5, -0.01]),
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    dense = spark.createDataFrame(rows, "n long, vector array<float>")
    vectors = quantize(
        dense.selectExpr("*", "1 AS id", "2 AS weights"), "n", "vector", 64
    )
    vectors = vectors.selectExpr("*", "0 AS shard", "0 AS score")
    actual = find_top_k(vectors.filter("id = 0"), vectors, k=20).collect()
    assert actual == [(0, 1, 1, 2048), (0, 2, 0, 1025), (0, 3, 2, 0), (0, 4, 3, -2048)]


def test_returns_empty_result_without_candidates_or_queries(spark):
    empty_df, single_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(1, {1: None})])
    )
    assert (
        find_top_k(single_df, empty_df, 3).collect()
        == find_top_k(empty_df, single_df, 3).collect()
        == []
    )
    assert find_top_k(single_df, single_df, 3, skip_own_id=True).collect() == []


def test_non_essential_term_is_only_probed_for_competitive_rows():
    calls = []

    class PostingsSpy(Postings):
        def traverse(self, term, weight, scores):
            calls.append(("traversed", term))
            super().traverse(term, weight, scores)

        def probe(self, term, candidates):
            calls.append(("probed", term, candidates.tolist()))
            return super().probe(term, candidates)

    # Every row has term 0 with weight 1; the last also has term 1 with weight 50.
    terms = np.array([0] * 100 + [1])
    weights = np.array([1] * 100 + [50])
    rows = SparseVectors(np.arange(100), np.array([*range(100), 101]), terms, weights)
    query = SparseVectors(
        np.array([0]), np.array([0, 2]), np.array([0, 1]), np.array([1, 1])
    )
    ids, scores = PostingsSpy(rows, np.dtype(np.int32)).above(query, threshold=1)
    assert (ids.tolist(), scores.tolist()) == ([99], [51])
    assert calls == [("traversed", 1), ("probed", 0, [99])]


def test_scores_support_int64_range_and_raise_on_overflow(spark):
    vectors = spark.createDataFrame(
        [(1, {0: 2**31, 1: 2**31}), (2, {0: 1, 2: 2**62})], VECTOR_SCHEMA
    )
    in_range_query = spark.createDataFrame(
        [(7, {0: 2**31, 1: 2**31 - 1})], VECTOR_SCHEMA
    )
    assert find_top_k(in_range_query, vectors, 1).collect() == [
        (7, 1, 1, 2**63 - 2**31)
    ]
    with pytest.raises(Exception, match="Query 1 scores beyond 64 bits"):
        find_top_k(vectors.filter("id = 1"), vectors, 1).collect()
