"""Exact BM25 top-k search with integer scores over a sharded inverted index.

Documents are indexed within their input partitions, so no text is shuffled. Scores use corpus-wide
statistics. Each task runs one block of queries against one shard (see ``block_postings``), and the
per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from numbers import Integral

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
)
from fieldtally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    slice_text_batches,
)
from fieldtally.llm.block_postings import BLOCKS_SCHEMA, Shard, compress_postings
from fieldtally.llm.corpus import text_or_empty
from fieldtally.operators.joins import lookup_join
from fieldtally.paths import escape_glob, find_paths
from fieldtally.workspace import materialize, materialize_with_metrics

QUERY_BLOCK_SIZE = 4096
MAX_VOCABULARY_BYTES = 8 << 20

# Number of text slices per shard. This bounds the memory used by each task.
SLICES_PER_SHARD = 6

# Terms are runs of digits, letters and non-ASCII bytes. All other bytes map to zero.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()

# Sentinel for the row that stores a shard's document list. Real terms are never empty.
_DOC_LIST_TERM = b""


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: saturation ``k1`` in tenths and length normalisation ``b`` in hundredths."""

    k1: int = 8
    b: int = 90

    def __post_init__(self) -> None:
        # Values outside these ranges can give negative impacts, which invalidate the score bounds.
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must be at least 0, and b between 0 and 100")
        if not isinstance(self.k1, Integral) or not isinstance(self.b, Integral):
            raise ValueError(
                "k1 and b are whole tenths and hundredths: 12 and 75 for 1.2 and 0.75"
            )

    def damping(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean length)`` in thousandths."""
        scaled_lengths = (
            self.b * doc_lengths.astype(object) * documents // max(terms, 1)
        )
        return self.k1 * (100 - self.b + scaled_lengths.astype(np.int64))


@dataclass(frozen=True)
class InvertedIndex:
    """A reusable inverted index and its corpus statistics.

    ``lists`` has one posting list per ``shard`` and ``term``, plus one document list per shard.
    ``frequencies`` has each ``term`` and its document frequency ``df`` across all shards.
    ``documents`` is the number of documents with at least one term.
    """

    lists: DataFrame
    frequencies: DataFrame
    documents: int

    def save(self, folder: str) -> None:
        """Write the index to a new or empty folder so that later applications can ``load`` it."""
        spark = self.lists.sparkSession
        if find_paths(spark, f"{escape_glob(folder)}/*"):
            raise FileExistsError(f"{folder} is not empty, and is left as it is")
        self.lists.write.parquet(f"{folder}/lists")
        self.frequencies.write.parquet(f"{folder}/frequencies")
        # Written last as a commit marker, so an interrupted save cannot be loaded.
        corpus_stats = spark.range(1, numPartitions=1).select(
            F.lit(self.documents).alias("documents")
        )
        corpus_stats.write.parquet(f"{folder}/corpus")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> InvertedIndex:
        """Load a saved index. Searching it does not reread the corpus or recompute frequencies."""
        root = escape_glob(folder)
        if not find_paths(spark, f"{root}/corpus/part-*"):
            raise FileNotFoundError(f"{folder} holds no complete index")
        posting_lists, frequencies, corpus_stats = (
            spark.read.parquet(f"{root}/{name}")
            for name in ("lists", "frequencies", "corpus")
        )
        return cls(posting_lists, frequencies, corpus_stats.first()["documents"])


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int, params: BM25Params = BM25Params()
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``query_id`` and ``text`` columns. Only positive scores are returned, and
    ties are broken by ascending id, nulls last. Terms are deduplicated within a query. Rows with
    the same query id form one query, and rows with a null query id are dropped.

    A text with no terms, including a null or empty one, never matches and is excluded from the
    document count. Duplicate rows are separate documents, each with its own rank. Other columns
    are ignored, and empty input gives empty output. Long texts are never truncated.
    """
    query_terms, metrics = materialize_with_metrics(
        _extract_query_terms(queries).select("term").distinct(),
        size=F.sum(F.length("term") + 4),
    )
    # If the query vocabulary is small enough, skip building posting lists that no query reads.
    can_broadcast = (metrics["size"] or 0) <= MAX_VOCABULARY_BYTES
    vocabulary = (
        query_terms.toArrow()["term"].combine_chunks() if can_broadcast else None
    )
    return search(_build_index_for_vocabulary(vocabulary, docs, params), queries, k)


def build_index(docs: DataFrame, params: BM25Params = BM25Params()) -> InvertedIndex:
    """Build an index over all terms of all documents, so that it can serve any query."""
    return _build_index_for_vocabulary(None, docs, params)


def _build_index_for_vocabulary(
    vocabulary: pa.Array | None, docs: DataFrame, params: BM25Params
) -> InvertedIndex:
    """Build an index. With a ``vocabulary``, it is only valid for queries limited to those terms."""
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    doc_lengths = map_text_column(
        texts.select("text"), lambda text: [_find_terms(text)[0]], "n long"
    )
    num_docs, total_terms = doc_lengths.selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    ).first()
    index_partition = partial(
        _build_shards,
        damping=partial(params.damping, documents=num_docs, terms=total_terms),
        vocabulary=docs.sparkSession.sparkContext.broadcast([vocabulary]),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns_ddl = f"term binary, df long, blocks {BLOCKS_SCHEMA}, ids array<{id_type}>, damping array<long>"
    posting_lists = materialize(
        map_batches(texts, index_partition, f"shard long, {columns_ddl}")
    )
    return InvertedIndex(
        posting_lists,
        posting_lists.groupBy("term").agg(F.sum("df").alias("df")),
        num_docs,
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Search an index like ``rank_documents``, with up to about ``query_block`` queries per task."""
    if k < 1 or query_block < 1:
        raise ValueError("k and query_block must be at least 1")
    num_blocks = max(math.ceil(queries.count() / query_block), 1)
    query_terms = (
        _extract_query_terms(queries)
        .groupBy(F.pmod(F.xxhash64("query_id"), num_blocks).alias("block"), "term")
        .agg(F.collect_set("query_id").alias("askers"))
    )
    idf = F.floor(1000 * F.log((2 * index.documents + 2) / (2 * F.col("df") + 1)))
    weights = index.frequencies.select("term", idf.alias("weight"))
    doc_list_keys = (
        queries.sparkSession.range(num_blocks)
        .toDF("block")
        .withColumn("term", F.lit(_DOC_LIST_TERM))
    )
    term_lookup = materialize(
        query_terms.join(weights, "term").unionByName(
            doc_list_keys, allowMissingColumns=True
        )
    )

    query_id_type = queries.schema["query_id"].dataType.simpleString()
    doc_id_type = index.lists.schema["ids"].dataType.elementType.simpleString()
    tiles = lookup_join(index.lists, term_lookup, ["term"], "inner").groupBy(
        "shard", "block"
    )
    hits = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k),
        f"query_id {query_id_type}, doc_id {doc_id_type}, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize_to_lists(texts: pa.Array) -> Columns:
        lengths, terms = _tokenize(texts)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), terms
            )
        ]

    texts = queries.select(
        "query_id", text_or_empty().cast("binary").alias("text")
    ).dropna()
    tokenized = map_text_column(texts, tokenize_to_lists, "terms array<binary>")
    return tokenized.select("query_id", F.explode("terms").alias("term"))


def _find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term count per text, the case-folded bytes and a mask of term start positions."""
    data, offsets = flatten_binary_array(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    follows_boundary = np.append(True, case_folded == 0)
    follows_boundary[offsets] = True
    is_start = follows_boundary[:-1] & (case_folded > 0)
    return (
        np.diff(np.flatnonzero(is_start).searchsorted(offsets)),
        case_folded,
        is_start,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the term count per text and a flat array of all terms in input order."""
    lengths, case_folded, is_start = _find_terms(texts)
    in_term = case_folded > 0
    return lengths, build_binary_array(
        case_folded[in_term], np.flatnonzero(np.append(is_start[in_term], True))
    )


def _build_shards(
    batches: Batches, damping: partial, vocabulary: Broadcast
) -> Iterator[Columns]:
    slice_postings = (
        _count_terms(batch, *vocabulary.value) for batch in slice_text_batches(batches)
    )
    shard_id_counter = count(TaskContext.get().partitionId() << 32)
    for shard_id, slices in zip(
        shard_id_counter, batched(slice_postings, SLICES_PER_SHARD)
    ):
        ids, doc_lengths, terms, rows, term_freqs = zip(*slices)
        row_offsets = lengths_to_offsets(np.array(list(map(len, ids))))
        ids = pa.concat_arrays(ids)
        terms = pa.chunked_array(terms).combine_chunks()
        # Sort by document id so that ties can be broken by row index.
        order = pc.sort_indices(ids).to_numpy()
        rows = order.argsort()[
            np.concatenate(
                [indices + offset for indices, offset in zip(rows, row_offsets)]
            )
        ]
        length_norms = damping(np.concatenate(doc_lengths)[order])
        as_list = partial(pa.ListArray.from_arrays, [0, len(ids)])
        yield [shard_id], [_DOC_LIST_TERM], [0], [[]], as_list(
            ids.take(order)
        ), as_list(length_norms)

        term_ids = terms.indices.to_numpy()
        term_order = (term_ids.astype(np.int64) * len(ids) + rows).argsort()
        postings = (
            term_ids[term_order],
            rows[term_order],
            np.concatenate(term_freqs)[term_order],
        )
        term_ids, doc_freqs, blocks = compress_postings(*postings, length_norms)
        shard_ids = np.full(len(term_ids), shard_id)
        nulls = pa.nulls(len(term_ids))
        yield shard_ids, terms.dictionary.take(
            term_ids
        ), doc_freqs, blocks, nulls, nulls


def _count_terms(batch: pa.RecordBatch, vocabulary: pa.Array | None) -> tuple:
    """Return a slice's document ids and lengths, and each posting's term, row and term frequency."""
    doc_lengths, terms = _tokenize(batch["text"])
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys = term_ids.astype(np.int64) * len(batch) + np.arange(len(batch)).repeat(
        doc_lengths
    )
    keys, term_freqs = np.unique(keys[term_ids >= 0], return_counts=True)
    term_ids, rows = np.divmod(keys, len(batch))
    encoded_terms = pa.DictionaryArray.from_arrays(
        term_ids.astype(np.int32), vocabulary
    )
    return (
        batch["doc_id"].take(np.arange(len(batch))),
        doc_lengths,
        encoded_terms,
        rows,
        term_freqs,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("term")
    doc_ids = tile["ids"][0].values
    length_norms = tile["damping"][0].values
    posting_lists = tile[1:]
    shard = Shard(posting_lists["blocks"].combine_chunks(), length_norms.to_numpy())
    query_ids = posting_lists["askers"].combine_chunks()
    weights = posting_lists["weight"].to_numpy()
    query_term_pairs = pa.table(
        {"query": query_ids.flatten(), "term": pc.list_parent_indices(query_ids)}
    )
    queries = query_term_pairs.group_by("query", use_threads=False).aggregate(
        [("term", "list")]
    )
    hits = [
        (query_index, *hit)
        for query_index, term_ids in enumerate(queries["term_list"].to_numpy())
        for hit in shard.best_rows(term_ids, weights[term_ids], k)
    ]
    query_indices, rows, scores = np.array(hits, np.int64).reshape(-1, 3).T
    columns = [queries["query"].take(query_indices), doc_ids.take(rows), scores]
    return pa.table(columns, names=["query_id", "doc_id", "score"])
