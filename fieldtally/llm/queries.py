"""Queries that apply the operators to a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). See each operator's docstring
for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.corpus import held_out, read_corpus
from fieldtally.llm.exact_dedup import find_exact_duplicate_groups
from fieldtally.llm.language import fit_language_model, identify_languages
from fieldtally.llm.lexical_search import rank_documents
from fieldtally.llm.license_templates import CORE_PHRASES, TEMPLATES
from fieldtally.llm.licenses import find_licenses
from fieldtally.llm.maxscore import quantize, find_top_k
from fieldtally.llm.mixing import assign_cyclic_weights, mix_sources
from fieldtally.llm.packing import pack_chunks
from fieldtally.llm.quality import score_quality
from fieldtally.llm.secret_scan import PATTERNS, find_secrets
from fieldtally.llm.sequences import chunk_with_checksums
from fieldtally.llm.simhash import find_near_duplicate_groups
from fieldtally.llm.substring_dedup import remove_repeated_passages
from fieldtally.llm.token_counts import count_tokens
from fieldtally.llm.tokenizer import tokenizer_path

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
EMBEDDING_SCALE = 64
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
NUM_SEARCH_RESULTS = 10


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of 4-word shingles and group within Hamming distance 4."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(read_corpus(spark, data_dir)).select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "group_size", "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, find the top 20 others by inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = quantize(embeddings, "vec_id", "embedding", EMBEDDING_SCALE)
    query_vectors = vectors.filter(F.col("id") % QUERY_ID_STRIDE == 0)
    matches = find_top_k(query_vectors, vectors, NUM_NEIGHBOURS, skip_own_id=True)
    return matches.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus(spark, data_dir)
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predicted.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as ``kept``."""
    return find_exact_duplicate_groups(read_corpus(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without the labels of the 20% ``held_out`` split."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    scores = score_quality(read_corpus(spark, data_dir), labels, *document_site())
    return scores.withColumn("held_out", held_out()).select(
        "doc_id", "kept", "score", "text_score", "host_prior", "path_prior", "held_out"
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks = chunk_with_checksums(docs, tokenizer_path(), CONTEXT_TOKENS)
    return pack_chunks(chunks.drop("ids"), CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into context-length sequences."""
    return packing_layout(read_corpus(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_corpus(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and highest containment score.

    The ``base`` columns cover only matches of the core phrases.
    """
    core_ids = [TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    core_matches = F.filter("matches", lambda match: match["template"].isin(core_ids))
    positions = F.flatten(core_matches["places"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing previously seen 100-byte substrings."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = read_corpus(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    ranked = rank_documents(read_corpus(spark, data_dir), items, NUM_SEARCH_RESULTS)
    return ranked.withColumnRenamed("query_id", "item_id")
