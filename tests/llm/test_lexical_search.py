import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import lexical_search
from fieldtally.llm.block_postings import Shard, compress_postings, compute_impact
from fieldtally.llm.lexical_search import (
    InvertedIndex,
    BM25Params,
    build_index,
    rank_documents,
    search,
)
from fieldtally.llm.queries import benchmark_matches
from fieldtally.llm.queries_sql import BENCHMARK_MATCHES
from fieldtally.workspace import scratch_scope
from tests.compare import assert_matches_sql
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents, generate_text


def tokenize_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(docs, queries, k, k1=8, b=90):
    """Return the top ``k`` hits for each query by exhaustively scoring every document."""
    doc_tfs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text, *_ in docs
        if tokenize_terms(text)
    ]
    num_docs = len(doc_tfs)
    total_length = sum(tf.total() for _, tf in doc_tfs)
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)
    length_norms = [
        k1 * (100 - b + b * tf.total() * num_docs // total_length) for _, tf in doc_tfs
    ]
    results = Counter()
    for query_id, text in queries:
        idf_ratios = {
            term: (2 * num_docs + 2) / (2 * doc_freqs[term] + 1)
            for term in tokenize_terms(text)
        }
        weights = {
            term: math.floor(1000 * math.log(ratio))
            for term, ratio in idf_ratios.items()
        }
        hits = [
            (
                sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + norm))
                    for t, w in weights.items()
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_tfs, length_norms)
        ]
        top_k = sorted(hits, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))[:k]
        results.update(
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )
    return results


def make_queries(spark, queries):
    return documents(spark, queries).withColumnRenamed("doc_id", "query_id")


def random_shard(seed, num_rows, terms):
    """Return a random shard and its impacts. Higher term ids are rarer, and lengths vary in runs."""
    rng = np.random.default_rng(seed)
    counts = rng.poisson(4 / np.arange(1, terms + 1)[:, None] ** 1.2, (terms, num_rows))
    counts[:, -1] += rng.choice([1, 200, 70_000], terms)
    length_norms = rng.choice([80, 800, 16_000, 16_000], num_rows).repeat(400)[
        :num_rows
    ]
    *_, posting_lists = compress_postings(
        *counts.nonzero(), counts[counts > 0], length_norms
    )
    return Shard(posting_lists, length_norms), compute_impact(counts, length_norms)


def test_blocks_decompress_to_original_postings():
    shard, impacts = random_shard(0, 40_000, 50)
    block_ids, rows, decoded_impacts = shard.decompress(np.arange(len(shard.keys)))
    assert np.array_equal((shard.terms[block_ids], rows), impacts.nonzero())
    assert (
        np.array_equal(decoded_impacts, impacts[impacts > 0])
        and (decoded_impacts <= shard.highest[block_ids]).all()
    )


@pytest.mark.parametrize("rows", [1, 40, 513, 9000])
def test_shard_top_k_matches_exhaustive_scoring(rows):
    shard, impacts = random_shard(rows, rows, 200)
    rng = np.random.default_rng(1)
    for k in (1, 3, 10, 700) * 15:
        terms = rng.choice(200, rng.integers(1, 40), replace=False)
        weights = rng.integers(0, 4, len(terms))
        scores = weights @ impacts[terms]
        expected = [
            (row, scores[row])
            for row in np.argsort(-scores, kind="stable")[:k]
            if scores[row]
        ]
        assert sorted(shard.best_rows(terms, weights, k)) == sorted(expected)


def test_block_max_pruning_decompresses_fewer_blocks():
    def search_and_count_blocks(shard):
        decompress, block_counts = shard.decompress, []
        shard.decompress = lambda blocks: block_counts.append(
            len(blocks)
        ) or decompress(blocks)
        hits = shard.best_rows(
            terms, np.array([900, 1000, 1100, 1200, 9000, 9500, 9900]), 10
        )
        return sorted(hits), sum(block_counts)

    terms = np.array([0, 1, 2, 3, 60, 80, 99])
    (tight_shard, _), (loose_shard, _) = random_shard(2, 50_000, 100), random_shard(
        2, 50_000, 100
    )
    loose_shard.highest = loose_shard.bounds[loose_shard.terms]
    (tight_hits, tight_reads), (loose_hits, loose_reads) = search_and_count_blocks(
        tight_shard
    ), search_and_count_blocks(loose_shard)
    assert (
        tight_hits == loose_hits
        and tight_reads < loose_reads < np.isin(tight_shard.terms, terms).sum() / 2
    )


def test_search_across_multiple_shards_and_query_blocks(spark, without_broadcasts):
    rng = random.Random(3)
    docs = [
        (n, generate_text(n % 2500, rng.randint(1, 30)))
        for n in rng.sample(range(9000), 4000)
    ]
    queries = [(n, generate_text(n, 12)) for n in range(40)]
    index = build_index(documents(spark, docs).repartition(3), BM25Params(k1=12, b=75))
    ranked = search(index, make_queries(spark, queries), 5, query_block=7)
    assert row_multiset(ranked) == brute_force_bm25(docs, queries, 5, 12, 75)


@pytest.mark.parametrize("k1, b", [(1.2, 0.75), (-1, 90), (8, 101)])
def test_rejects_invalid_bm25_params(k1, b):
    with pytest.raises(ValueError, match="k1"):
        BM25Params(k1, b)


def test_handles_ties_case_folding_and_zero_weight_terms(spark):
    docs = [(n, "every_one") for n in range(2000, 9, -1)] + [
        (2, "Été every"),
        (1, "every éTé"),
    ]
    docs += [
        (None, "every twin"),
        (7, "twin, EVERY"),
        (3, "every twin"),
        (3, "every twin"),
    ]
    queries = [(0, "every"), (1, "été"), (2, "TWIN twin"), (3, "unheard")]
    ranked = rank_documents(documents(spark, docs), make_queries(spark, queries), 3)
    assert row_multiset(ranked) == brute_force_bm25(docs, queries, 3)
    assert set(row_multiset(ranked.drop("score"))) == {
        (1, 1, 1),
        (2, 1, 3),
        (2, 2, 3),
        (2, 3, 7),
    }


@pytest.mark.parametrize("vocabulary_bytes", [0, 1 << 20])
def test_handles_edge_case_rows(spark, odd_docs, monkeypatch, vocabulary_bytes):
    monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", vocabulary_bytes)
    merged_queries = {}
    for query_id, text, *_ in EDGE_CASE_ROWS:
        merged_queries[query_id] = f"{merged_queries.get(query_id, '')} {text or ''}"
    del merged_queries[None]
    ranked = rank_documents(
        odd_docs, odd_docs.withColumnRenamed("doc_id", "query_id"), 20
    )
    assert row_multiset(ranked) == brute_force_bm25(
        EDGE_CASE_ROWS, merged_queries.items(), 20
    )


def test_empty_corpus_or_queries_return_no_results(spark, odd_docs, no_docs):
    assert not row_multiset(
        rank_documents(no_docs, make_queries(spark, [(1, "word")]), 1)
    )
    assert not row_multiset(
        rank_documents(
            documents(spark, [(1, "?!")]), make_queries(spark, [(1, "word")]), 1
        )
    )
    assert not row_multiset(rank_documents(odd_docs, make_queries(spark, []), 1))


def test_query_matches_brute_force_and_sql(spark, small_dir, given_docs):
    items = pq.read_table(
        f"{small_dir}/benchmark.parquet", columns=["item_id", "text"]
    ).to_pylist()
    docs = [(doc["doc_id"], doc["text"]) for doc in given_docs]
    matches = benchmark_matches(spark, small_dir)
    assert row_multiset(matches) == brute_force_bm25(
        docs, [item.values() for item in items], 10
    )
    assert_matches_sql(matches, BENCHMARK_MATCHES, small_dir)


@pytest.mark.parametrize("docs", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_saved_index_is_usable_after_scratch_cleanup(spark, tmp_path, docs):
    folder = f"{tmp_path}/index [1]"
    queries = [(n, generate_text(n, 12)) for n in range(5)]
    with scratch_scope():
        build_index(documents(spark, docs), BM25Params(k1=12, b=75)).save(folder)
    index = InvertedIndex.load(spark, folder)
    assert row_multiset(
        search(index, make_queries(spark, queries), 4)
    ) == brute_force_bm25(docs, queries, 4, 12, 75)
    with pytest.raises(FileExistsError):
        index.save(folder)


def test_rejects_partially_saved_index(spark, tmp_path):
    for name in ("lists", "frequencies", "corpus/_temporary"):
        (tmp_path / name).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no complete index"):
        InvertedIndex.load(spark, str(tmp_path))
