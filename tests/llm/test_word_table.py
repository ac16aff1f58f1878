"""Tests that ``WordTable`` lookups match Python dict lookups."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import word_table
from fieldtally.llm.word_table import WordTable

WORDS = st.text("a\0é", max_size=3) | st.text("ab", min_size=7, max_size=25)


def make_word_table(words):
    return WordTable(
        pa.array(words, pa.string()), np.arange(len(words), dtype=np.int32)
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_lookups_match_dict(monkeypatch, colliding):
    monkeypatch.setattr(word_table, "_HASHED_AT_ONCE", 4)
    if colliding:
        monkeypatch.setattr(
            word_table, "_sum_of_chunks", lambda _, offsets: np.diff(offsets) % 3
        )

    @settings(deadline=None, database=None, derandomize=True)
    @given(st.lists(WORDS, unique=True), st.lists(WORDS))
    def check_lookups(vocab, extra_words):
        lookup_keys = [*extra_words, *vocab[::2]]
        index_by_word = {word: i for i, word in enumerate(vocab)}
        actual = make_word_table(vocab).get(
            pa.array(["skipped", *lookup_keys])[1:], default=-1
        )
        assert actual.tolist() == [index_by_word.get(word, -1) for word in lookup_keys]

    check_lookups()


def test_single_byte_difference_changes_hash_at_any_position():
    words = {f"{'x' * i}{byte}{'x' * (60 - i)}" for i in range(61) for byte in "\0abx"}
    assert len(set(word_table._hashes(pa.array(words)))) == len(words)


def test_unpickled_table_builds_index_once(monkeypatch):
    table = pickle.loads(pickle.dumps(make_word_table(list(map(str, range(1000))))))
    batch_sizes = []
    original_hashes = word_table._hashes
    monkeypatch.setattr(
        word_table,
        "_hashes",
        lambda w: batch_sizes.append(len(w)) or original_hashes(w),
    )
    for _ in range(3):
        assert table.get(pa.array(["7", "seven"]), default=-1).tolist() == [7, -1]
    assert batch_sizes == [1000, 2, 2, 2]
