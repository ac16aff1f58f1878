"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_MATCHES = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n) AS terms FROM lengths),
norms AS (SELECT doc_id, 10 + 90 * n * docs // terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, docs
),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} FROM benchmark WHERE item_id IS NOT NULL)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""
