import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import edit_scan, spelling
from fieldtally.llm.arrays import lengths_to_offsets
from fieldtally.llm.characters import to_code_points
from fieldtally.llm.edit_scan import SortedWordLists
from fieldtally.llm.spelling import extract_words, group_spellings
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, make_numbered_documents


def is_within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    if shorter == longer or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(counts, min_length=7, min_count=2, dominance=10):
    """Compute the expected spelling groups by brute-force pairwise comparison."""
    counts = {
        w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best_matches = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(
        pa.table({"w": list(counts), "n": list(counts.values())})
    )
    return counts_df.selectExpr("explode(array_repeat(w, int(n))) AS word")


def build_sorted_lists(lists):
    words = [word for word_list in lists for word in word_list]
    lengths = np.array(list(map(len, words)))
    offsets = lengths_to_offsets(np.array(list(map(len, lists))))
    return words, SortedWordLists(to_code_points("".join(words)), lengths, offsets)


@st.composite
def word_lists(draw):
    word_length = draw(st.integers(1, 6))
    words = st.text("ab😀", min_size=word_length, max_size=word_length + 1)
    return word_length, sorted(draw(st.sets(words, min_size=1, max_size=40)))


@settings(deadline=None)
@given(st.lists(word_lists(), min_size=1, max_size=4))
def test_near_pairs_match_brute_force_within_each_list(lists):
    words, sorted_lists = build_sorted_lists([word_list for _, word_list in lists])
    list_ids = [
        list_id for list_id, (_, word_list) in enumerate(lists) for _ in word_list
    ]
    query_indices = [
        i for i, word in enumerate(words) if len(word) == lists[list_ids[i]][0]
    ]
    assert sorted(zip(*sorted_lists.near_pairs(np.array(query_indices, int)))) == [
        (query, candidate)
        for query, candidate in product(query_indices, range(len(words)))
        if list_ids[query] == list_ids[candidate]
        and is_within_one_edit(words[query], words[candidate])
    ]


def test_scan_prunes_most_edit_distance_rows(monkeypatch):
    words, sorted_lists = build_sorted_lists(
        [["".join(word) for word in product("abcd", repeat=7)]]
    )
    transition_table = edit_scan._next_rows()
    calls = []
    monkeypatch.setattr(
        edit_scan, "_next_rows", lambda: calls.append(1) or transition_table
    )
    _, matches = sorted_lists.near_pairs(np.array([words.index("abcdcba")]))
    assert len(matches) == 7 * 3 and len(calls) < len(words) / 20


def test_group_spellings_resolves_dominant_forms_ties_and_chains(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "sepperat": 2,
        "recieve": 3,
        "recieves": 29,
        "colours": 2,
        "colourz": 20,
        "colouré": 20,
        "colour": 900,
        "solitary": 1,
    }
    assert row_multiset(group_spellings(make_occurrences_df(spark, counts))) == Counter(
        [
            ("separate", None, "separate", 2000, 1, None),
            ("seperate", "separate", "separate", 200, 2, 2000),
            ("seperat", "seperate", "separate", 20, 2, 200),
            ("sepperat", "seperat", "separate", 2, 1, 20),
            ("recieve", None, "recieve", 3, 1, None),
            ("recieves", None, "recieves", 29, 1, None),
            ("colours", "colourz", "colourz", 2, 2, 20),
            ("colourz", None, "colourz", 20, 2, None),
            ("colouré", None, "colouré", 20, 2, None),
        ]
    )


@pytest.mark.parametrize("block_letters", [10, 10_000])
def test_dense_vocabulary_with_common_prefix_matches_reference(spark, block_letters):
    rng = random.Random(block_letters)
    stems = ("".join(rng.choices("ab 1é", k=rng.randint(1, 5))) for _ in range(1500))
    counts = {rng.choice(["", "unabashed"]) + s: 2 ** rng.randint(0, 7) for s in stems}
    grouped_df = group_spellings(
        make_occurrences_df(spark, counts), 1, 1, 2, block_letters
    )
    assert row_multiset(grouped_df) == reference_groups(counts, 1, 1, 2)


def test_assign_blocks_splits_oversized_blocks(spark):
    words_df = spark.range(10_000, 30_000).selectExpr(
        "concat('international', id) AS word", "2L AS n"
    )
    blocks_df = spelling._assign_blocks(words_df, 600).selectExpr(
        f"{spelling._BLOCK_KEY_SQL} AS block"
    )
    assert blocks_df.groupBy("block").count().agg({"count": "max"}).first()[0] <= 600


def test_extract_words_matches_full_letter_runs_and_lowercases_only_ascii(spark):
    docs = make_numbered_documents(
        spark, ["ÉTRANGER, short 12letters3\nWord×Word Œuvrettes", None]
    )
    expected_words = ["Étranger", "letters", "word×word", "uvrettes"]
    assert row_multiset(extract_words(docs)) == Counter(
        (0, word) for word in expected_words
    )


def test_group_spellings_handles_very_long_words(spark):
    word = "abc" * 7000
    counts = {
        word: 20,
        word[:-1]: 2,
        f"{word[:9000]}x{word[9000:]}": 2,
        f"xy{word[2:]}": 2,
    }
    assert row_multiset(
        group_spellings(make_occurrences_df(spark, counts))
    ) == reference_groups(counts)


def test_group_spellings_handles_edge_cases(spark, odd_docs, no_docs):
    words_per_doc = (
        re.findall("[A-Za-zÀ-ÿ]+", text or "") for _, text, *_ in EDGE_CASE_ROWS
    )
    counts = Counter(
        word.encode().lower().decode() for words in words_per_doc for word in words
    )
    words_df = extract_words(odd_docs, 11).selectExpr(
        "*", "0 AS n", "'x' AS form", "1 AS size"
    )
    with_nulls_df = words_df.unionByName(
        spark.sql("SELECT string(NULL) AS word FROM range(3)"), True
    )
    assert row_multiset(group_spellings(with_nulls_df, 11)) == reference_groups(
        counts, 11
    )
    assert not row_multiset(group_spellings(extract_words(no_docs)))
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(words_df, dominance=1)
