import random
import re
from collections import Counter

import pytest

from fieldtally.llm import queries
from fieldtally.llm.license_templates import NOTICES, TEMPLATES, Template
from fieldtally.llm.licenses import find_licenses
from tests.compare import capture_physical_plans
from tests.llm.samples import EDGE_CASE_ROWS, make_numbered_documents, generate_text

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_matches(text, templates, threshold):
    words = tokenize_words(text)
    tokenized_templates = [tokenize_words(template.text) for template in templates]
    stride = max(map(len, tokenized_templates))
    matches = []
    for start in range(0, len(words), stride):
        block = set(words[start : start + 2 * stride])
        for template_index, (template, template_words) in enumerate(
            zip(templates, tokenized_templates)
        ):
            containment = len(block & set(template_words)) / len(set(template_words))
            starts = range(start, start + stride) if containment == 1 else ()
            positions = [
                pos
                for pos in starts
                if words[pos : pos + len(template_words)] == template_words
            ]
            if positions if template.verbatim else containment >= threshold:
                reported_positions = positions if template.verbatim else None
                matches.append(
                    (
                        start,
                        template_index,
                        template.label,
                        containment,
                        reported_positions,
                    )
                )
    return matches


def test_query_matches_brute_force_search(spark, small_dir, given_docs):
    actual = {
        row.doc_id: row for row in queries.document_licenses(spark, small_dir).collect()
    }
    for doc in given_docs:
        words = tokenize_words(doc["text"])
        base_matches = [
            (pos, PHRASES[phrase])
            for size in (3, 4)
            for pos in range(len(words) - size + 1)
            if (phrase := " ".join(words[pos : pos + size])) in PHRASES
        ]
        matches = brute_force_matches(doc["text"], TEMPLATES, 0.85)
        assert actual[doc["doc_id"]][1:] == (
            len(words),
            len(base_matches),
            min(base_matches, default=[None])[0],
            max(base_matches, default=[None])[0],
            ",".join(sorted({label for _, label in base_matches})),
            ",".join(sorted({match[2] for match in matches})),
            max((match[3] for match in matches), default=0),
        )
    assert {"mit", "apache-2", "cc-by-nc", "gpl"} <= {
        row.labels for row in actual.values()
    }


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def random_text(size):
        vocabulary = range(1, 26)
        return " ".join(
            map(str, rng.choices(vocabulary, [1 / n for n in vocabulary], k=size))
        )

    templates = [
        Template(f"t{size}", random_text(size), size < 4)
        for size in (1, 2, 2, 3, 5, 8, 10, 14)
    ]
    texts = [random_text(rng.randrange(90)) for _ in range(150)]
    actual = sorted(
        find_licenses(
            make_numbered_documents(spark, texts), templates, threshold
        ).collect()
    )
    expected = [brute_force_matches(text, templates, threshold) for text in texts]
    assert [row.matches for row in actual] == expected


def test_matches_reworded_notices_and_ignores_scattered_phrases_without_python_udfs(
    spark,
):
    reworded = NOTICES[0].text.replace("person", "party").replace(" hereby", "\n * ")
    texts = [
        f"{generate_text(1, 20_000)} {reworded}",
        "The license is under review mit uns.",
        "UNDER-THE_MIT\nLicense; under the mit license",
        "under the mit\xa0license",
    ]
    actual = []
    plans = capture_physical_plans(
        spark,
        lambda: actual.extend(
            find_licenses(make_numbered_documents(spark, texts)).collect()
        ),
    )
    last_matches = [
        [(m.label, m.places) for m in row.matches][-1:] for row in sorted(actual)
    ]
    assert last_matches == [[("mit", None)], [], [("mit", [0, 4])], []]
    assert "BroadcastHashJoin" in str(plans)
    assert not re.search("EvalPython|InPandas|InArrow|NestedLoop|Cartesian", str(plans))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = find_licenses(odd_docs).collect()
    expected = Counter(
        (doc_id, len(tokenize_words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter(row[:2] for row in actual) == expected
    assert all(row.matches == [] for row in actual)
    assert find_licenses(no_docs).collect() == []


def test_spdx_tags_and_full_names_add_labels_but_no_base_matches(spark, tmp_path):
    labels = {
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "A creative attribution of the commons, 4.0": "",
    }
    make_numbered_documents(spark, labels).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(queries.document_licenses(spark, str(tmp_path)).collect())
    assert [(row.labels, row.n_base) for row in actual] == [
        (label, 0) for label in labels.values()
    ]
