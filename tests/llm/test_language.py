import math
import re
import zlib
from collections import Counter

import pytest

from fieldtally.llm import language, queries
from fieldtally.llm.language import fit_language_model, identify_languages, count_ngrams
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
)

LABELLED_DOCS = [
    (1, "The weather is fine and the children are playing in the garden.", "en"),
    (2, "Das Wetter ist schön und die Kinder spielen draußen im Garten.", "de"),
    (3, "Погода хорошая, и дети играют в саду.", "ru"),
    (4, "xyzzy " * 50, None),
]


def test_query_is_accurate_on_held_out_documents(spark, small_dir, given_docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in given_docs}
    result = queries.document_languages(spark, small_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (n, generate_text(n), "seen" if zlib.crc32(b"%d" % n) % 5 else "unseen")
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_languages(spark, str(tmp_path)).collect()
    assert any(row.held_out for row in result) and {
        row.lang_pred for row in result
    } == {"seen"}


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    model = fit_language_model(documents(spark, LABELLED_DOCS))
    mostly_german = "the children " * 6_000 + "die Kinder spielen " * 20_000
    texts = [
        "THE GARDEN",
        "schöne Kinder",
        "дети",
        mostly_german,
        None,
        "",
        "12 + 34 😀 ½",
    ]
    predictions = sorted(
        identify_languages(make_numbered_documents(spark, texts), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in predictions] == [1, 1, 1, 1, 0, 0, 0]


def test_handles_edge_case_rows(odd_docs):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in ("en", "de")} == {
        3,
        4,
        5,
    }


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}


def test_handles_empty_input(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).collect() == []
    assert identify_languages(
        make_numbered_documents(spark, ["words"]), model
    ).collect() == [(0, "und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    docs = documents(
        spark, [(n, "a", f"l{n}") for n in range(language.MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(docs)


def test_ngrams_respect_word_boundaries_regardless_of_chunk_size(monkeypatch):
    def collect_ngram_counts(texts):
        counts = Counter()
        for rows, buckets, frequencies in count_ngrams(texts, order=3):
            counts.update(
                dict(zip(zip(rows.tolist(), buckets.tolist()), frequencies.tolist()))
            )
        return counts

    texts = ["Ab, c", "", generate_text(1), "c 7 aB"]
    unchunked_counts = collect_ngram_counts(texts)
    first, last = (
        {b: n for (r, b), n in unchunked_counts.items() if r == row} for row in (0, 3)
    )
    # Unigrams: a b c. Bigrams: _a ab b_ _c c_. Trigrams: _ab ab_ _c_.
    assert first == last and sum(first.values()) == len(first) == 11
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert collect_ngram_counts(texts) == unchunked_counts


def test_labels_and_scores_match_reference_naive_bayes(spark):
    def hash_ngrams(text):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            padded = f"\0{word}\0"
            higher_order_ngrams = (
                padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
            )
            for ngram in (*word, *higher_order_ngrams):
                bucket = 0
                for char in ngram:
                    bucket = (bucket ^ ord(char) + 1) * 0x9E3779B1 % 2**32
                yield bucket >> 14

    training_rows = [*LABELLED_DOCS[:3], (5, "In the winter, the wind is wild.", "en")]
    counts = {lang: Counter() for *_, lang in training_rows}
    for _, text, lang in training_rows:
        counts[lang].update(hash_ngrams(text))

    def compute_joint_probability(text, lang):
        prior = sum(row[2] == lang for row in training_rows) / len(training_rows)
        smoothed_total = counts[lang].total() + 0.1 * language.NUM_BUCKETS
        return prior * math.prod(
            (counts[lang][bucket] + 0.1) / smoothed_total
            for bucket in hash_ngrams(text)
        )

    texts = ["Wind", "in", "Garten", "is im", "и x", "q", "e 7 n"]
    model = fit_language_model(documents(spark, training_rows))
    for row in identify_languages(
        make_numbered_documents(spark, texts), model
    ).collect():
        joint_probs = {
            lang: compute_joint_probability(texts[row.doc_id], lang)
            for lang in sorted(counts)
        }
        best_lang = max(joint_probs, key=joint_probs.get)
        assert row[1:] == (
            best_lang,
            pytest.approx(joint_probs[best_lang] / sum(joint_probs.values()), rel=1e-4),
        )
