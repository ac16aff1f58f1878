"""Score document quality by combining text classifiers with site priors.

One logistic classifier uses text shape features and another uses character n-grams (see
``letter_model``). The lower of the two log-odds is then adjusted by how other documents with the
same host and path score relative to the corpus; see ``site_priors``.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.batches import Columns, map_text_column
from fieldtally.llm.characters import CharClass, to_code_points, classify_code_points
from fieldtally.llm.corpus import valid_utf8_text, row_key
from fieldtally.llm.letter_model import CharNgramModel, fit_char_ngram_model
from fieldtally.llm.logistic import fit_ridge_logistic
from fieldtally.llm.selection import ensure_addressable, drop_rows, row_address
from fieldtally.llm.site_priors import with_site_priors
from fieldtally.workspace import materialize

MAX_TRAINING_ROWS = 200_000
MAX_CHAR_NGRAM_ROWS = 20_000
THRESHOLD = 0.5

FEATURE_NAMES = (
    *(
        f"{char_class.name.lower()}_{position}"
        for position in ("anywhere", "starting_words", "ending_words")
        for char_class in CharClass
        if char_class != CharClass.SPACE
    ),
    "log_words",
    "log_word_length",
    "distinct_words",
    "stuttered_words",
    "distinct_lines",
)

# Clip priors so that even a uniformly good or bad site has a bounded effect on a document's odds.
_MIN_PRIOR = 0.01


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on the features in ``FEATURE_NAMES``."""

    intercept: float
    weights: tuple[float, ...]

    def log_odds(self) -> Column:
        terms = (
            F.col(name) * weight for name, weight in zip(FEATURE_NAMES, self.weights)
        )
        return sum(terms, F.lit(self.intercept))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the host without ``www.`` and the first path directory, or nulls for invalid URLs."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_ngram_rows: int = MAX_CHAR_NGRAM_ROWS,
    key: Column | None = None,
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1) and score every document.

    Returns ``doc_id``, ``text_score`` (classifiers only), ``host_prior``, ``path_prior``, the
    combined ``score``, ``kept`` (``score >= threshold``) and ``row_key`` (``key``, if given). The
    shape classifier trains on at most ``max_training_rows`` labelled rows and the n-gram model on
    at most ``max_ngram_rows`` positive examples; site priors use all documents. A language with no
    positive examples is scored as gibberish, so the labels must cover every language to be kept.

    Text with no words scores 0 and does not affect site priors. A null host or path is treated as
    empty. Null labels are ignored and duplicate labels are averaged; with no labels, any text with
    words scores 0.5. Duplicate rows get the same score, and each counts towards its site's priors.
    Other columns are ignored, and empty input gives empty output. Long texts are never truncated.
    """
    rows = docs.select(
        (row_key() if key is None else key).alias("row_key"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        valid_utf8_text().alias("text"),
    )
    targets = materialize(_sample_training_labels(labels, max_training_rows))
    positives = (
        targets.filter("quality > 0.5")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_ngram_rows)
    )
    examples = docs.join(F.broadcast(positives), "doc_id", "semi").select(
        valid_utf8_text().alias("text")
    )
    ngram_model = fit_char_ngram_model(materialize(examples), max_ngram_rows)
    ngram_model = docs.sparkSession.sparkContext.broadcast(ngram_model)

    schema = ", ".join(f"{name} float" for name in (*FEATURE_NAMES, "by_letters"))
    features = materialize(
        map_text_column(
            rows, lambda texts: _extract_features(texts, ngram_model.value), schema
        )
    )
    shape_logit = fit_text_classifier(features, targets, max_training_rows).log_odds()
    scored = features.withColumn("log_odds", F.least(shape_logit, "by_letters")).drop(
        *FEATURE_NAMES
    )
    scored = with_site_priors(
        scored.withColumn("text_score", _sigmoid(F.col("log_odds")))
    )

    site_effect = _logit(F.col("path_prior")) - _logit(F.col("global_prior"))
    score = F.coalesce(_sigmoid(F.col("log_odds") + site_effect), F.lit(0.0))
    return scored.select(
        "row_key.doc_id",
        F.coalesce("text_score", F.lit(0.0)).alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, including duplicates."""
    docs = ensure_addressable(docs)
    scores = score_quality(docs, labels, host, path, threshold, key=row_address(docs))
    return drop_rows(docs, scores.filter("NOT kept"))


def fit_text_classifier(
    features: DataFrame, targets: DataFrame, max_rows: int
) -> TextClassifier:
    """Fit the classifier on up to ``max_rows`` rows that have a ``quality`` label in ``targets``.

    ``targets`` is broadcast and should also have at most ``max_rows`` rows.
    """
    examples = features.dropna(subset=FEATURE_NAMES).withColumn(
        "doc_id", F.col("row_key.doc_id")
    )
    # Document ids may not be unique, so the limit is also applied after the join.
    sort_key = F.xxhash64("doc_id", "row_key.text_hash")
    sample = (
        examples.join(F.broadcast(targets), "doc_id").orderBy(sort_key).limit(max_rows)
    )
    table = sample.select("quality", *FEATURE_NAMES).toArrow()
    if not len(table):
        return TextClassifier(0.0, (0.0,) * len(FEATURE_NAMES))

    values = np.column_stack([table[name].to_numpy() for name in FEATURE_NAMES]).astype(
        float
    )
    mean = values.mean(axis=0)
    std = values.std(axis=0).clip(min=0.05)
    design_matrix = np.column_stack([np.ones(len(values)), (values - mean) / std])
    coefficients = fit_ridge_logistic(design_matrix, table["quality"].to_numpy())
    weights = coefficients[1:] / std
    return TextClassifier(
        float(coefficients[0] - weights @ mean), tuple(weights.tolist())
    )


def _sample_training_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` document ids by hash and return the mean ``quality`` of each."""
    non_null = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    sampled = non_null.filter(
        F.pmod(F.xxhash64("doc_id"), max(non_null.count(), 1)) < max_rows
    )
    targets = sampled.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return targets.orderBy(F.xxhash64("doc_id")).limit(max_rows)


def _extract_features(texts: pa.Array, ngram_model: CharNgramModel) -> Columns:
    """Compute the shape features and n-gram log-odds; all are null for text with no words."""
    rows = [
        [*extract_shape_features(text), ngram_model.log_odds(text)]
        for text in texts.to_pylist()
    ]
    values = np.array(rows, np.float32).T
    return [pa.array(column, mask=np.isnan(values[0])) for column in values]


def extract_shape_features(text: str) -> list[float]:
    """Return feature values in ``FEATURE_NAMES`` order; all are NaN for text with no words."""
    words = text.split()
    if not words:
        return [np.nan] * len(FEATURE_NAMES)
    lines = [line for line in text.splitlines() if line]
    classes = classify_code_points(to_code_points(f" {text} "))
    # Character-class bigrams give both the overall and the word-boundary counts in one pass.
    bigrams = np.bincount(
        classes[:-1] * len(CharClass) + classes[1:], minlength=len(CharClass) ** 2
    )
    bigrams = bigrams.reshape(len(CharClass), len(CharClass))
    non_space_counts = bigrams[: CharClass.SPACE].sum(axis=1)
    return [
        *non_space_counts / non_space_counts.sum(),
        *bigrams[CharClass.SPACE, : CharClass.SPACE] / len(words),
        *bigrams[: CharClass.SPACE, CharClass.SPACE] / len(words),
        np.log(len(words)),
        np.log(non_space_counts.sum() / len(words)),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prior: Column) -> Column:
    clipped = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clipped / (1 - clipped))
