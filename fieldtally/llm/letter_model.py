"""Gibberish detection using hashed character n-grams.

Gibberish can have the same surface features as prose and is rare in labelled low-quality data, so
both classes are derived from clean texts. Their n-gram counts define familiarity (a saturating
frequency score), and shuffling the letters of each text produces a negative example.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.batches import Batches, Columns, map_batches, slice_text_batches
from fieldtally.llm.characters import CharClass, to_code_points, classify_code_points
from fieldtally.llm.logistic import fit_ridge_logistic

NGRAM_ORDER = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

# Prior odds of about 20:1 that a text is real words rather than gibberish.
PRIOR_LOG_ODDS = 3.0

# Familiarity is 0.5 at this fraction of the mean count; evidence weight is 0.5 at this many n-grams.
FAMILIARITY_HALF_SATURATION = 0.1
EVIDENCE_HALF_SATURATION = 20

# 2 ** 32 / golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramModel:
    """Per-bucket familiarity in [0, 1] and coefficients that map a text's mean to log-odds."""

    familiarity: np.ndarray
    intercept: float
    slope: float

    def log_odds(self, text: str) -> float:
        """Return the log-odds that the text is real words rather than gibberish."""
        weight, weighted_score = _compute_evidence(
            self.familiarity.take(ngram_buckets(encode_letters(text)))
        )
        return PRIOR_LOG_ODDS + self.intercept * weight + self.slope * weighted_score


def fit_char_ngram_model(clean_docs: DataFrame, max_rows: int) -> CharNgramModel:
    """Count the n-grams of every ``text``, then calibrate on up to ``max_rows`` of the texts."""

    def count_buckets(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(NUM_BUCKETS, np.int64)
        for text in _iter_texts(batches):
            buckets, text_counts = np.unique(
                ngram_buckets(encode_letters(text)), return_counts=True
            )
            totals[buckets] += text_counts
        yield np.flatnonzero(totals), totals[totals > 0]

    bucket_totals = (
        map_batches(clean_docs, count_buckets, "bucket int, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        bucket_totals[0].to_numpy(), bucket_totals[1].to_numpy(), NUM_BUCKETS
    ).astype(float)
    half_saturation = FAMILIARITY_HALF_SATURATION * max(counts.sum(), 1) / NUM_BUCKETS
    broadcast_counts = clean_docs.sparkSession.sparkContext.broadcast(counts)

    def score_pairs(batches: Batches) -> Iterator[Columns]:
        local_counts = broadcast_counts.value.copy()
        yield [
            [
                _score_real_and_shuffled(text, local_counts, half_saturation)
                for text in _iter_texts(batches)
            ]
        ]

    pairs = map_batches(clean_docs, score_pairs, "evidence array<double>")
    sample = pairs.orderBy(F.xxhash64("evidence")).limit(max_rows).toArrow()
    features = np.array(sample["evidence"].to_pylist()).reshape(-1, 2)
    coefficients = fit_ridge_logistic(features, np.resize([1.0, 0.0], len(features)))
    return CharNgramModel(counts / (counts + half_saturation), *coefficients.tolist())


def encode_letters(text: str) -> np.ndarray:
    """Return lowercased code points, with non-letters set to zero and zero padding at both ends."""
    code_points = to_code_points(f" {text.lower()} ".ljust(NGRAM_ORDER))
    return code_points * (classify_code_points(code_points) <= CharClass.UPPER.value)


def ngram_buckets(letters: np.ndarray) -> np.ndarray:
    """Hash each within-word n-gram to a bucket. Either end of an n-gram may be a word boundary."""
    first, *inner, last = (
        letters[offset : len(letters) - NGRAM_ORDER + 1 + offset]
        for offset in range(NGRAM_ORDER)
    )
    hashes = first * _HASH_MULTIPLIER
    for letter in (*inner, last):
        hashes ^= letter
        hashes *= _HASH_MULTIPLIER
    return hashes[np.logical_and.reduce(inner)] >> (32 - BUCKET_BITS)


def _score_real_and_shuffled(
    text: str, counts: np.ndarray, half_saturation: float
) -> list[float]:
    """Compute evidence features for a text and its shuffled copy using leave-one-out counts."""
    letters = encode_letters(text)
    text_buckets = ngram_buckets(letters)
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    letter_positions = np.flatnonzero(letters > 0)
    letters[letter_positions] = letters[rng.permutation(letter_positions)]
    unique_buckets, text_counts = np.unique(text_buckets, return_counts=True)
    counts[unique_buckets] -= text_counts
    pair_freqs = counts.take(text_buckets), counts.take(ngram_buckets(letters))
    counts[unique_buckets] += text_counts
    return [
        value
        for freqs in pair_freqs
        for value in _compute_evidence(freqs / (freqs + half_saturation))
    ]


def _compute_evidence(familiarity: np.ndarray) -> tuple[float, float]:
    """Return the evidence weight and the score ``weight * 10 * (mean familiarity - 0.5)``."""
    smoothed_count = len(familiarity) + EVIDENCE_HALF_SATURATION
    return (
        len(familiarity) / smoothed_count,
        float(10 * familiarity.sum() - 5 * len(familiarity)) / smoothed_count,
    )


def _iter_texts(batches: Batches) -> Iterator[str]:
    return (
        text
        for batch in slice_text_batches(batches)
        for text in batch["text"].to_pylist()
    )
