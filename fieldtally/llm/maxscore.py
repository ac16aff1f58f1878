"""Exact top-k inner product search using MaxScore over sharded impact posting lists.

A vector is a map from term to integer weight, so the search supports both sparse text models and
quantised dense embeddings. Each task runs one block of queries against one shard of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.batches import prepare_executors

# Approximate number of rows, and maximum number of queries, per task. Each row is shuffled once per
# block and each query once per shard, so larger tiles reduce shuffle volume.
TILE_SIZE = 32768

# Indexing a shard costs about as much as running this many queries against it.
_MIN_QUERIES_PER_BLOCK = 128

# A shard is searched in spans ending at these fractions of its rows. Each span raises the pruning
# threshold but adds a call per term. On dense vectors, a third span would cost more than it saves.
_SPAN_ENDS = (1 / 16, 1)

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Quantise dense vectors to ``id`` and ``weights``, mapping each dimension to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    weights = F.map_from_arrays(
        F.transform(vector, lambda _, dimension: dimension),
        F.transform(vector, lambda x: F.floor(x * scale)),
    )
    return vectors.filter(is_finite).select(
        F.col(id_column).alias("id"), weights.alias("weights")
    )


def find_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs must have an integer ``id`` and ``weights``. Missing terms and null weights count as
    zero, so vectors may differ in length or be empty. Ties are broken by ascending id. Rows with a
    null id or vector are dropped, and the rest are deduplicated by id. A score that overflows 64
    bits raises an error naming the query. Other columns are ignored, and empty input gives empty
    output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_executors(corpus.sparkSession)
    queries = _to_sparse_lists(queries)
    corpus = _to_sparse_lists(corpus)
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks, num_shards = _compute_grid_shape(
        queries.count(), corpus.count(), tile_size, num_cores
    )

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    query_tiles = queries.withColumn("block", hash_bucket(num_blocks)).withColumn(
        "shard", explode_buckets(num_shards)
    )
    corpus_tiles = corpus.withColumn("shard", hash_bucket(num_shards)).withColumn(
        "block", explode_buckets(num_blocks)
    )
    hits = (
        query_tiles.groupBy("block", "shard")
        .cogroup(corpus_tiles.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own_id),
            "query_id long, id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout, sorted by id. Row ``i`` spans ``starts[i]:starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> SparseVectors:
        order = np.lexsort((table["version"].to_numpy(), table["id"].to_numpy()))
        ids, first_indices = np.unique(table["id"].to_numpy()[order], return_index=True)
        deduplicated = table.take(order[first_indices])
        terms = deduplicated["terms"].combine_chunks()
        weights = deduplicated["weights"].combine_chunks()
        return cls(
            ids, *(np.asarray(a) for a in (terms.offsets, terms.values, weights.values))
        )

    def part(self, start: int, stop: int) -> SparseVectors:
        offsets = self.starts[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseVectors(
            self.ids[start:stop],
            offsets - offsets[0],
            self.terms[entries],
            self.weights[entries],
        )

    def magnitude(self) -> int:
        return max(int(self.weights.max(initial=1)), -int(self.weights.min(initial=0)))


class Postings:
    """An inverted index mapping each term to the rows that contain it and their weights (impacts).

    Terms that occur in most rows also get a dense impact array indexed by row, which speeds up
    score accumulation and lookups.
    """

    def __init__(self, vectors: SparseVectors, score_dtype: np.dtype) -> None:
        self.ids = vectors.ids
        term_order = np.argsort(vectors.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(vectors.starts))[
            term_order
        ]
        self.impacts = vectors.weights[term_order].astype(score_dtype)
        self.terms, offsets = np.unique(vectors.terms[term_order], return_index=True)
        self.starts = np.append(offsets, len(term_order))
        # Rows without the term have zero impact, so both bounds must include zero.
        self.highest = np.maximum(np.maximum.reduceat(self.impacts, offsets), 0)
        self.lowest = np.minimum(np.minimum.reduceat(self.impacts, offsets), 0)
        self.by_row: dict[int, np.ndarray] = {}
        for term in np.flatnonzero(2 * np.diff(self.starts) > len(self.ids)).tolist():
            rows, impacts = self._posting(term)
            self.by_row[term] = np.zeros(len(self.ids), score_dtype)
            self.by_row[term][rows] = impacts

    def above(
        self, query: SparseVectors, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all rows that score above ``threshold``.

        The terms with the smallest upper bounds are non-essential as long as those bounds sum to at
        most the threshold. Their posting lists are only probed for rows that can still exceed it.
        """
        terms, is_indexed = _search_sorted(self.terms, query.terms)
        terms = terms[is_indexed]
        weights = query.weights[is_indexed].astype(self.impacts.dtype)
        upper_bounds = np.maximum(
            weights * self.highest[terms], weights * self.lowest[terms]
        )
        order = np.argsort(upper_bounds)
        cumulative_bounds = np.cumsum(upper_bounds[order])
        sorted_terms = list(
            zip(
                terms[order].tolist(),
                weights[order].tolist(),
                cumulative_bounds.tolist(),
            )
        )
        num_non_essential = np.count_nonzero(cumulative_bounds <= threshold)

        scores = np.zeros(len(self.ids), self.impacts.dtype)
        for term, weight, _ in sorted_terms[num_non_essential:]:
            self.traverse(term, weight, scores)
        rows = np.arange(len(self.ids))
        for term, weight, remaining_bound in reversed(sorted_terms[:num_non_essential]):
            candidates = np.flatnonzero(scores > threshold - remaining_bound)
            rows = rows[candidates]
            scores = scores[candidates]
            if not len(rows):
                break
            scores += weight * self.probe(term, rows)
        above_threshold = scores > threshold
        return self.ids[rows[above_threshold]], scores[above_threshold]

    def traverse(self, term: int, weight: int, scores: np.ndarray) -> None:
        """Add the weighted impacts of a term's entire posting list to ``scores`` in place."""
        if term in self.by_row:
            scores += weight * self.by_row[term]
        else:
            rows, impacts = self._posting(term)
            scores[rows] += weight * impacts

    def probe(self, term: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Look up a term's impacts for ``candidate_rows`` only."""
        if term in self.by_row:
            return self.by_row[term][candidate_rows]
        rows, impacts = self._posting(term)
        positions, found = _search_sorted(rows, candidate_rows)
        return impacts[positions] * found

    def _posting(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.starts[term], self.starts[term + 1])
        return self.rows[entries], self.impacts[entries]


def _compute_grid_shape(
    num_queries: int, num_rows: int, tile_size: int, num_cores: int
) -> tuple[int, int]:
    """Return the block and shard counts. Blocks are only made smaller to avoid idle cores."""
    num_shards = max(math.ceil(num_rows / tile_size), 1)
    blocks_for_parallelism = min(
        math.ceil(num_cores / num_shards), num_queries // _MIN_QUERIES_PER_BLOCK
    )
    return (
        max(math.ceil(num_queries / tile_size), blocks_for_parallelism, 1),
        num_shards,
    )


def _to_sparse_lists(vectors: DataFrame) -> DataFrame:
    """Convert vectors to parallel term and weight arrays, with a hash tiebreaker for duplicate ids."""
    weights = F.transform(
        F.map_values("weights"), lambda weight: F.coalesce(weight, F.lit(0))
    )
    sparse_vectors = vectors.filter("id IS NOT NULL AND weights IS NOT NULL").select(
        F.col("id").cast("long").alias("id"),
        F.map_keys("weights").cast("array<long>").alias("terms"),
        weights.cast("array<long>").alias("weights"),
    )
    return sparse_vectors.withColumn("version", F.xxhash64("terms", "weights"))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    queries = SparseVectors.of(block)
    vectors = SparseVectors.of(shard)
    max_query_terms = int(np.diff(queries.starts).max(initial=1))
    score_dtype = np.min_scalar_type(
        -1 - max_query_terms * queries.magnitude() * vectors.magnitude()
    )
    spans = pairwise(
        [0, *(int(fraction * len(vectors.ids)) for fraction in _SPAN_ENDS)]
    )
    span_postings = [Postings(vectors.part(*span), score_dtype) for span in spans]
    query_vectors = (queries.part(row, row + 1) for row in range(len(queries.ids)))
    hits = [
        _top_k_rows(span_postings, query, k, skip_own_id) for query in query_vectors
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _top_k_rows(
    span_postings: list[Postings], query: SparseVectors, k: int, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` hits for one query.

    Later spans have larger ids and so lose ties. Their rows must exceed the current k-th score.
    """
    ids = scores = np.empty(0, np.int64)
    for postings in span_postings:
        hits = postings.above(query, int(scores[-1]) if len(scores) == k else -math.inf)
        ids = np.append(ids, hits[0])
        scores = np.append(scores, hits[1])
        order = np.lexsort((ids, -scores))
        if skip_own_id:
            order = order[ids[order] != query.ids[0]]
        ids, scores = ids[order[:k]], scores[order[:k]]
    if len(scores) and not -(1 << 63) <= scores[-1] <= scores[0] < 1 << 63:
        raise OverflowError(
            f"Query {query.ids[0]} scores beyond 64 bits; use smaller weights"
        )
    return np.repeat(query.ids, len(ids)), ids, scores


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning each target's position and whether it was found."""
    if not len(sorted_values):
        return np.zeros(len(targets), int), np.zeros(len(targets), bool)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets
