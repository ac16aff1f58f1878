"""Language identification: multinomial naive Bayes over hashed character n-grams.

The features are n-grams of one to ``order`` characters within a lowercased word, including the word
boundaries. Digits, punctuation and symbols only act as word separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    slice_text_batches,
)
from fieldtally.llm.characters import CharClass, to_code_points, classify_code_points
from fieldtally.llm.corpus import valid_utf8_text

UNDETERMINED = "und"

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

# At four bytes per bucket, this keeps the broadcast matrix within 256 MB.
MAX_LANGUAGES = 256

# 2 ** 32 / golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_CHARACTERS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language classifier. ``log_probabilities`` has shape (languages, buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    order: int

    def predict(self, texts: list[str]) -> Columns:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = np.tile(self.log_priors[:, None], len(texts))
        has_letters = np.zeros(len(texts), bool)
        for rows, buckets, counts in count_ngrams(texts, self.order):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            has_letters[rows[starts]] = True
            for lang_scores, weights in zip(scores, self.log_probabilities):
                lang_scores[rows[starts]] += np.add.reduceat(
                    weights.take(buckets) * counts, starts
                )
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return np.where(has_letters, predictions, UNDETERMINED), posterior * has_letters


def fit_language_model(
    labelled_docs: DataFrame, order: int = 4, smoothing: float = 0.1
) -> LanguageModel:
    """Fit on the n-gram counts of every ``text`` with a non-null ``lang``, including duplicates.

    Counts are pre-aggregated within each task, so only one matrix per task is shuffled.
    """
    df = labelled_docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    df = df.filter("lang IS NOT NULL")
    lang_counts = sorted(df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in lang_counts)

    def count_by_language(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(len(languages) * NUM_BUCKETS, np.int64)
        for batch in slice_text_batches(batches):
            offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * NUM_BUCKETS
            )
            for rows, buckets, counts in count_ngrams(batch["text"].to_pylist(), order):
                np.add.at(totals, offsets[rows] + buckets, counts)
        cells = np.flatnonzero(totals)
        yield cells, totals[cells]

    partial_counts = map_batches(df, count_by_language, "cell int, count long")
    cell_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    matrix = np.full((len(languages), NUM_BUCKETS), smoothing, np.float32)
    for batch in cell_counts.to_batches():
        matrix.reshape(-1)[batch["cell"].to_numpy()] += batch["count"].to_numpy()
    matrix /= matrix.sum(axis=1, keepdims=True)
    doc_counts = np.array([count for _, count in lang_counts], float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, np.log(matrix, out=matrix), order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score``, predicted from text only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the language whose name sorts first. Duplicate rows are preserved. Other
    columns are ignored, and empty input produces empty output. Texts are scored in full, regardless
    of length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_column(
        docs.select("doc_id", valid_utf8_text().alias("text")),
        lambda texts: broadcast_model.value.predict(texts.to_pylist()),
        "lang_pred string, score double",
    )


def count_ngrams(texts: list[str], order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield partial (row, bucket, count) arrays that sum to the sparse text-by-bucket matrix."""
    padded = [f" {text.lower()} " for text in texts]
    ends = np.cumsum([len(text) for text in padded])
    code_points = to_code_points("".join(padded) + " " * order)
    key_type = np.min_scalar_type(len(texts) * NUM_BUCKETS)
    row_keys = np.arange(len(texts), dtype=key_type) * NUM_BUCKETS
    for start in range(0, ends[-1], _CHARACTERS_AT_ONCE):
        size = min(_CHARACTERS_AT_ONCE, ends[-1] - start)
        rows = np.repeat(
            row_keys, np.diff(ends.clip(start, start + size), prepend=start)
        )
        ngrams = _hash_ngrams(code_points[start : start + size + order], size, order)
        keys = np.concatenate(
            [(rows | buckets)[in_word] for buckets, in_word in ngrams]
        )
        keys, counts = np.unique(keys, return_counts=True)
        yield (keys >> BUCKET_BITS).astype(np.intp), (keys % NUM_BUCKETS).astype(
            np.intp
        ), counts


def _hash_ngrams(
    code_points: np.ndarray, size: int, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram length, yield the bucket at every position and a within-word mask."""
    is_letter = classify_code_points(code_points) <= CharClass.UPPER.value
    code_points = code_points * is_letter + np.uint32(1)
    hashes = np.zeros(size, np.uint32)
    interior_mask = np.ones(size, bool)
    for offset in range(order):
        hashes = (hashes ^ code_points[offset : offset + size]) * _HASH_MULTIPLIER
        if offset < 2:
            in_word = is_letter[:size] | is_letter[offset : offset + size]
        else:
            in_word = interior_mask = (
                interior_mask & is_letter[offset - 1 : offset - 1 + size]
            )
        yield hashes >> (32 - BUCKET_BITS), in_word
