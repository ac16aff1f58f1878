import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldtally.llm import queries
from fieldtally.llm.quality import (
    drop_low_quality,
    score_quality,
    extract_shape_features,
    parse_host_and_path,
)
from fieldtally.llm.site_priors import estimate_variance_components, with_site_priors
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
SCORES_SCHEMA = "host string, path string, text_score double"


def generate_spam(seed):
    """Generate synthetic, deliberately corrupted text for testing."""
    return generate_text(seed).upper().replace(" ", "!! ")


def test_query_is_accurate_on_held_out_labels(spark, small_dir, given_docs):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["quality"]))
    result = queries.document_quality(spark, small_dir).collect()
    assert len(result) == len(given_docs)
    for label in (0, 1):
        correct = [
            r.kept == label
            for r in result
            if r.held_out and ground_truth.get(r.doc_id) == label
        ]
        assert len(correct) > 5 and sum(correct) >= 0.95 * len(correct)


def test_site_prior_determines_outcome_for_borderline_text(spark):
    borderline = generate_text(0, 60) + " " + generate_spam(0)[:500]
    rows = [(n, generate_text(n), "en", "good") for n in range(10, 40)]
    rows += [(n, generate_spam(n), "en", "bad") for n in range(40, 70)]
    labels = [(n, int(n < 40)) for n, *_ in rows] + [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
    ]
    rows += [
        (1, borderline, "en", "good"),
        (2, borderline, "en", "bad"),
        (3, borderline, "en", "new"),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    scores = score_quality(docs, labels, *queries.document_site())
    good_site_doc, bad_site_doc, new_site_doc = sorted(
        scores.filter("doc_id < 10").collect()
    )
    assert (
        good_site_doc.text_score
        == bad_site_doc.text_score
        == pytest.approx(new_site_doc.score)
    )
    assert good_site_doc.kept and not bad_site_doc.kept


def test_sparse_site_priors_shrink_towards_parent_level(spark):
    rng = random.Random(0)
    rows = []
    for host in range(40):
        host_mean = rng.gauss(0.5, 0.15)
        for path in range(4):
            path_effect = rng.gauss(0, 0.08)
            rows += [
                (f"h{host}", f"p{path}", rng.gauss(host_mean + path_effect, 0.2))
                for _ in range(12)
            ]
    rows += (
        [("large", "a", 0.9)] * 200 + [("small", "a", 0.9)] * 2 + [("single", "a", 0.9)]
    )
    rows += [("large", "unseen", None)]
    priors = with_site_priors(spark.createDataFrame(rows, SCORES_SCHEMA)).filter(
        "host NOT LIKE 'h%'"
    )
    priors_by_site = {(row.host, row.path): row for row in priors.collect()}
    large, small, single = (
        priors_by_site[host, "a"] for host in ("large", "small", "single")
    )
    assert single.path_prior == pytest.approx(single.global_prior)
    assert single.path_prior < small.host_prior < small.path_prior < 0.75
    assert large.host_prior < large.path_prior == pytest.approx(0.9, abs=0.01)
    unseen = priors_by_site["large", "unseen"]
    assert (
        unseen.path_prior
        == unseen.host_prior
        == pytest.approx(large.host_prior, abs=0.01)
    )


def test_recovers_variance_components(spark):
    rng = random.Random(1)
    path_stats = []
    for host in range(1500):
        host_mean = rng.gauss(0.6, 0.2)
        for _ in range(rng.randint(1, 6)):
            path_mean = rng.gauss(host_mean, 0.1)
            scores = [rng.gauss(path_mean, 0.3) for _ in range(rng.randint(1, 20))]
            path_stats.append(
                (host, float(len(scores)), sum(scores), sum(x * x for x in scores))
            )
    stats_df = spark.createDataFrame(
        path_stats, "host int, n double, total double, squares double"
    )
    actual = estimate_variance_components(stats_df)
    expected = pytest.approx((0.6, 0.04, 0.01, 0.09), rel=0.15)
    assert (actual.mean, actual.host, actual.path, actual.document) == expected


def test_scores_edge_case_rows_with_small_training_limit(spark, odd_docs):
    labels = spark.createDataFrame(
        [(n, 1) for n in (1, 2, 3, 6, 7, 7, 8, None)], LABELS_SCHEMA
    )
    labels = labels.selectExpr("*", "'x' AS host", "'x' AS row_key")
    site_columns = queries.document_site()
    scores = score_quality(
        odd_docs, labels, *site_columns, max_training_rows=4
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in scores if row.score == 0} == {3, 4, 5}
    assert len({row.score for row in scores if row.doc_id == 7}) == 1


def test_without_labels_only_texts_without_words_are_dropped(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    filtered_docs = drop_low_quality(odd_docs, labels, *queries.document_site())
    assert row_multiset(filtered_docs) == row_multiset(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (3, 4, 5)")
    )
    assert drop_low_quality(no_docs, labels, *queries.document_site()).collect() == []


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/blog/2024/a?b=c",
        "http://example.org/a.html",
        "no url",
        None,
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    sites = urls_df.select(*parse_host_and_path(F.col("url"))).collect()
    assert sites == [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_drops_gibberish_formatted_like_prose(spark, small_dir, given_docs):
    rng = random.Random(0)

    def randomize_letters(text, letters):
        """Deliberately corrupt test text by replacing its letters at random, preserving case."""
        replacements = (rng.choice(letters) if old.isalpha() else old for old in text)
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(text, replacements)
        )

    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    positive_ids = {row.doc_id for row in labels.filter("quality = 1").collect()}
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in given_docs
    ]
    for doc_id, text, *site in [
        row for row in rows if row[0] in positive_ids and len(row[1]) > 200
    ]:
        doc_letters = [letter for letter in text.lower() if letter.isalpha()]
        letters = ("qxzkjw", "abcdefghijklmnopqrstuvwxyz", doc_letters)[doc_id % 3]
        rows.append((-1 - doc_id, randomize_letters(text, letters), *site))
    scores = score_quality(
        documents(spark, rows), labels, *queries.document_site()
    ).collect()
    assert [row.kept for row in scores if row.doc_id < 0] == [False] * (
        len(rows) - len(given_docs)
    )
    assert sum(row.kept for row in scores if row.doc_id in positive_ids) >= 0.99 * len(
        positive_ids
    )


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def reference_logistic_regression(design, targets):
    """Fit weights by gradient descent on log-loss plus an L2 penalty of half the squared norm."""
    weights = np.zeros(design.shape[1])
    learning_rate = 1 / (1 + np.linalg.norm(design, 2) ** 2 / 4)
    for _ in range(30_000):
        weights -= learning_rate * (
            design.T @ (sigmoid(design @ weights) - targets) + weights
        )
    return weights


def reference_char_log_odds(texts, positive_texts):
    def hash_ngrams(text):
        for word in re.findall("[a-z]+", text.lower()):
            for pos in range(len(word) - 1):
                ngram_hash = 0
                for letter in f"\0{word}\0"[pos : pos + 4]:
                    ngram_hash = (ngram_hash ^ ord(letter)) * 0x9E3779B1 % 2**32
                yield ngram_hash >> 14

    def shuffle_letters(text):
        rng = np.random.default_rng(zlib.crc32(text.encode()))
        letters = iter(rng.permutation(re.findall("[a-z]", text.lower())))
        return re.sub("[a-z]", lambda _: next(letters), text.lower())

    def extract_features(text, counts):
        ngram_scores = [
            counts[bucket] / (counts[bucket] + half_saturation)
            for bucket in hash_ngrams(text)
        ]
        return (
            np.array([1, 10 * (np.mean(ngram_scores) - 0.5)])
            * len(ngram_scores)
            / (len(ngram_scores) + 20)
        )

    counts = Counter(bucket for text in positive_texts for bucket in hash_ngrams(text))
    half_saturation = 0.1 * counts.total() / 2**18
    design = [
        extract_features(e, counts - Counter(hash_ngrams(t)))
        for t in positive_texts
        for e in (t, shuffle_letters(t))
    ]
    weights = reference_logistic_regression(
        np.array(design), np.array([1, 0] * len(positive_texts))
    )
    return np.array([3 + extract_features(text, counts) @ weights for text in texts])


def test_scores_match_numpy_reference_model(spark):
    rng, rows, quality = random.Random(2), [], []
    for n in range(150):
        host, path = n % 5, rng.randrange(3)
        quality.append(int(rng.random() < (host + 2 * ((host + path) % 3)) / 8))
        text = generate_text(n, 30 + n) if quality[n] else generate_spam(n)
        rows.append((n, text[::-1] if n > 140 else text, f"p{path}", f"h{host}"))
    texts = [row[1] for row in rows]
    labels = list(enumerate(quality[:90]))

    features = np.array(list(map(extract_shape_features, texts)), np.float32).astype(
        float
    )
    scaled = (features - features[:90].mean(axis=0)) / features[:90].std(axis=0).clip(
        min=0.05
    )
    design = np.column_stack([np.ones(150), scaled])
    shape_log_odds = design @ reference_logistic_regression(design[:90], quality[:90])
    log_odds = np.minimum(
        shape_log_odds,
        reference_char_log_odds(texts, [texts[n] for n, q in labels if q]),
    )
    text_scores = sigmoid(log_odds)

    # The priors are conditional means of a Gaussian, given the scores of all other documents.
    scores_df = spark.createDataFrame(
        [(r[3], r[2], float(s)) for r, s in zip(rows, text_scores)], SCORES_SCHEMA
    )
    agg_exprs = (
        "double(count(*)) n",
        "sum(text_score) total",
        "sum(text_score * text_score) squares",
    )
    variances = estimate_variance_components(
        scores_df.groupBy("host", "path").agg(*map(F.expr, agg_exprs))
    )
    host_cov = variances.host * np.array([[a[3] == b[3] for a in rows] for b in rows])
    path_cov = host_cov + variances.path * np.array(
        [[a[2:] == b[2:] for a in rows] for b in rows]
    )
    covariance = path_cov + variances.document * np.eye(150)
    assert variances.host > 0 < variances.path

    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    for row in score_quality(
        documents(spark, rows), labels_df, *queries.document_site()
    ).collect():
        n, others = row.doc_id, np.arange(150) != row.doc_id
        weighted_residuals = np.linalg.solve(
            covariance[others][:, others], text_scores[others] - text_scores.mean()
        )
        host, path = (
            text_scores.mean() + cov[n, others] @ weighted_residuals
            for cov in (host_cov, path_cov)
        )
        site_log_odds, corpus_log_odds = (
            np.log(p / (1 - p)) for p in np.clip([path, text_scores.mean()], 0.01, 0.99)
        )
        expected = (
            text_scores[n],
            host,
            path,
            sigmoid(log_odds[n] + site_log_odds - corpus_log_odds),
        )
        assert row[1:5] == pytest.approx(expected, abs=1e-5)
