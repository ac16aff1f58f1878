"""Tests for token counting and sequence packing, using full-text tokenization as the reference."""

import math
import random
import re
import struct
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fieldtally.llm import queries, tokenizer
from fieldtally.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from fieldtally.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    solve_configuration_lp,
)
from fieldtally.llm.token_counts import count_tokens
from fieldtally.llm.tokenizer import TokenizerSpec, WordEncoder, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_numbered_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> 's 'LL ' Σ İ J e 12 . … 中文 😀".split(),
    *"     \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u2003\u200b\u0301\u030c\u0338\ufeff",
]


def make_reference_encoder(name):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder("word_bpe_49k.json")


def assert_contiguous_packing(packed_rows, capacity):
    """Assert each sequence is contiguous from offset 0 and within capacity; return their count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        end = 0
        for offset, length in sorted(chunks):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_matches_reference_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 2000)
    encoder = WordEncoder(TokenizerSpec.load(tokenizer_path(name)))
    reference_encode = make_reference_encoder(name)
    texts = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=4))
    def check_batch(batch):
        offsets, ids = encoder.encode(pa.array(["skipped", *batch]).slice(1))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, batch)
        )

    check_batch()
    assert 0 < sum(batch.nbytes for batch in encoder.memory) <= 2000


@pytest.mark.parametrize(
    "odd_word", ["", "aİb", "it's", "\u0301", "\xa0", "<|endoftext|>"]
)
def test_batch_encoding_preserves_per_word_token_ids(ids_of, odd_word):
    encoder = WordEncoder(TokenizerSpec.load(tokenizer_path()))
    words = [odd_word, *generate_text(1, 2500).split(), odd_word]
    assert encoder.count(pa.array(words)).to_pylist() == [
        len(ids_of(word)) for word in words
    ]
    assert encoder.count(pa.array([], pa.string())).to_pylist() == []
    text = " ".join(words)
    assert encoder.encode(pa.array([text]))[1].tolist() == ids_of(text)


def test_plain_words_have_at_least_one_end_token_per_run(ids_of):
    encoder = WordEncoder(TokenizerSpec.load(tokenizer_path()))
    words = [
        chr(code) * 2 + punctuation
        for code in range(0x500)
        for punctuation in ("", "!,.:;?")
    ]
    for word in filter(re.compile(tokenizer._PLAIN_WORD_PATTERN).match, words):
        assert encoder.ends_run[ids_of(word)].sum() >= 2 - word.isalpha()
    assert encoder.count(pa.array(words)).to_pylist() == [
        len(ids_of(word)) for word in words
    ]


def test_worker_encoder_is_cached_for_broadcast_lifetime():
    class FakeBroadcast:
        value = TokenizerSpec.load(tokenizer_path())

    broadcast = FakeBroadcast()
    encoder_ref = weakref.ref(tokenizer.get_worker_encoder(broadcast))
    assert tokenizer.get_worker_encoder(broadcast) is encoder_ref()
    del broadcast
    assert encoder_ref() is None


def test_document_tokens_query_matches_reference(spark, small_dir, given_docs, ids_of):
    expected = Counter()
    for doc in given_docs:
        token_count = len(ids_of(doc["text"]))
        expected[
            doc["doc_id"], len(doc["text"].encode()), token_count, token_count > 2048
        ] += 1
    assert row_multiset(queries.document_tokens(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "name, broadcast_bytes",
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 3000),
        ("byte_bpe_50k.json", 3000),
    ],
)
def test_count_tokens_handles_edge_cases(
    odd_docs, without_broadcasts, name, broadcast_bytes
):
    reference_encode = make_reference_encoder(name)
    expected = (
        (doc_id, len((text or "").encode()), len(reference_encode(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert row_multiset(
        count_tokens(odd_docs, tokenizer_path(name), broadcast_bytes)
    ) == Counter(expected)


def test_rejects_tokenizer_whose_tokens_span_words(no_docs, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        f"{tmp_path}/whole_texts.json"
    )
    with pytest.raises(ValueError, match="span words"):
        count_tokens(no_docs, f"{tmp_path}/whole_texts.json")


def test_counting_and_packing_handle_empty_input(no_docs):
    assert count_tokens(no_docs, tokenizer_path()).collect() == []
    assert queries.packing_layout(no_docs).collect() == []


def expected_pieces(rows, reference_encode):
    chunks = Counter()
    for doc_id, text, *_ in rows:
        ids = [*reference_encode(text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks[doc_id, chunk_index, start, len(chunk), checksum] += 1
    return chunks


def test_packing_query_is_within_one_sequence_of_lower_bound(
    spark, small_dir, given_docs, ids_of
):
    packed_rows = queries.packed_documents(spark, small_dir).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in given_docs]
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, ids_of)
    assert (
        assert_contiguous_packing(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


def test_packing_handles_edge_cases(odd_docs, ids_of):
    packed_rows = queries.packing_layout(odd_docs).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(
        EDGE_CASE_ROWS, ids_of
    )
    assert_contiguous_packing(packed_rows, 2048)


def test_token_ids_round_trip_through_packed_sequences(spark, ids_of):
    # With the EOS token, the first text fills a sequence exactly and the second overflows by one.
    texts = ["a " * 7, "b " * 8, "c d", "", *["e f g"] * 30]
    chunks_df = chunk_documents(
        make_numbered_documents(spark, texts),
        tokenizer_path(),
        capacity=8,
        end_id=49407,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS row"), capacity=8
    )
    packed_rows = packed_df.collect()
    assert_contiguous_packing(packed_rows, 8)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in sorted(packed_rows):
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert ids_by_doc == {
        doc_id: [*ids_of(text), 49407] for doc_id, text in enumerate(texts)
    }
    assert len(packed_rows) == len(texts) + 1


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


@pytest.mark.parametrize(
    "histogram, optimum",
    [
        # Greedy longest-first packing needs 1,100 sequences here.
        ({1030: 600, 530: 600, 520: 600, 490: 1200}, 900),
        ({1100: 10**12, 400: 2 * 10**12}, 10**12),
        # Each long chunk must pair with its exact complement, which also fits many other sequences.
        (dict.fromkeys(range(1, 2048), 100), 102_350),
        ({2048: 7, 1025: 5, 1: 3}, 12),
    ],
)
def test_plans_are_within_one_percent_of_optimum(histogram, optimum):
    assert optimum <= plan_sequences(histogram, 2048).total() <= 1.01 * optimum


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**6), max_size=12))
def test_plans_assign_every_chunk_exactly_once(histogram):
    lp_plan = solve_configuration_lp(histogram, 40)
    for plan, tolerance in ((lp_plan, 1e-9), (plan_sequences(histogram, 40), 0)):
        assigned_counts = Counter()
        for configuration, count in plan.items():
            assert (
                count > 0
                and sum(length * n_chunks for length, n_chunks in configuration) <= 40
            )
            for length, n_chunks in configuration:
                assigned_counts[length] += count * n_chunks
        assert assigned_counts == pytest.approx(histogram, rel=tolerance)


def test_knapsack_matches_reference_recurrence():
    rng = random.Random(3)
    prices = [0.0] + [rng.choice([0, n * rng.uniform(0.5, 1.5)]) for n in range(1, 90)]
    expected = [0.0]
    for capacity in range(1, len(prices)):
        expected.append(
            max(prices[n] + expected[capacity - n] for n in range(1, capacity + 1))
        )
    assert solve_knapsack(np.array(prices))[0] == pytest.approx(expected)


def test_plans_are_near_optimal_for_small_histograms():
    def compute_optimum(lengths):
        """Solve bin packing by bitmask DP, minimising (sequence count, last sequence's fill)."""
        dp = [(1, 0)]
        for subset in range(1, 1 << len(lengths)):
            members = (i for i in range(len(lengths)) if subset >> i & 1)
            candidates = ((*dp[subset ^ 1 << i], lengths[i]) for i in members)
            dp.append(
                min(
                    (k, fill + n) if fill + n <= 30 else (k + 1, n)
                    for k, fill, n in candidates
                )
            )
        return dp[-1][0]

    rng = random.Random(5)
    cases = [rng.choices(rng.sample(range(3, 22), 5), k=11) for _ in range(60)]
    optimality_gaps = [
        plan_sequences(Counter(lengths), 30).total() - compute_optimum(lengths)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= len(cases) / 10
