import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import substring_dedup
from fieldtally.llm.anchors import find_anchor_runs
from fieldtally.llm.arrays import flatten_binary_array
from fieldtally.llm.queries import repeated_passages
from fieldtally.llm.substring_dedup import (
    remove_repeated_passages,
    trim_repeated_passages,
)
from fieldtally.llm.suffix_array import suffix_array
from tests.llm.samples import (
    row_multiset,
    documents,
    make_numbered_documents,
    generate_text,
)


def reference_substring_dedup(docs, width=100):
    """Scan documents in order and remove every ``width``-byte window already seen."""
    texts_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    rows = texts_df.selectExpr("*", "xxhash64(text) AS tie").orderBy("tie").collect()
    seen, results = set(), {}
    for row in sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id)):
        if row not in results:
            data = row.text.encode()
            removal_mask = bytearray(len(data))
            for offset in range(len(data) - width + 1):
                if data[offset : offset + width] in seen:
                    removal_mask[offset : offset + width] = b"\1" * width
                seen.add(data[offset : offset + width])
            spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
            kept_bytes = bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
            results[row] = (row.doc_id, len(data), spans, kept_bytes)
    return Counter(results[row] for row in rows)


def run_substring_dedup(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def byte_chunk_lists(alphabet):
    chunk = st.lists(st.sampled_from(alphabet), max_size=25).map(bytes)
    return st.lists(st.builds(bytes.__mul__, chunk, st.integers(1, 4)), max_size=20)


@settings(deadline=None)
@given(st.one_of(*map(byte_chunk_lists, (b"a", b"ab", b"\0\xffabc"))))
def test_suffix_array_sorts_suffixes_within_each_bucket(buckets):
    text, offsets = flatten_binary_array(pa.array(buckets, pa.binary()))
    expected = [
        offset + start
        for offset, bucket in zip(offsets, buckets)
        for start in sorted(range(len(bucket)), key=lambda i: bucket[i:])
    ]
    assert suffix_array(text, offsets).tolist() == expected


@pytest.mark.parametrize(
    "width, choices", [(100, 66), (100, 1), (9, 6), (3, 2), (1, 1)]
)
def test_identical_windows_share_an_anchor(width, choices):
    long_text = generate_text(1, 4000).encode()
    texts = [long_text, long_text[7:207], b"a" * 300, long_text[16_000:17_000]]
    anchor_by_window, coverage = {}, Counter()
    for anchor, row, start, stop in zip(
        *find_anchor_runs(pa.array(texts), width, choices)
    ):
        for offset in range(start, stop):
            coverage[row, offset] += 1
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + width], anchor)
                == anchor
            )
    assert set(coverage.values()) == {1}
    assert len(coverage) == sum(len(text) - width + 1 for text in texts)


@settings(deadline=None)
@given(byte_chunk_lists(b"ab"), st.integers(1, 8))
def test_unique_anchors_cover_no_duplicate_windows(texts, choices):
    texts = [text.ljust(8, b"a") for text in (b"", *texts)]
    runs = list(zip(*find_anchor_runs(pa.array(texts), 8, choices)))
    window_counts = Counter(
        text[i : i + 8] for text in texts for i in range(len(text) - 7)
    )
    anchor_counts = Counter(anchor for anchor, *_ in runs)
    for anchor, row, start, stop in runs:
        has_duplicates = any(
            window_counts[texts[row][i : i + 8]] > 1 for i in range(start, stop)
        )
        assert anchor_counts[anchor] > 1 or not has_duplicates


def test_removal_requires_full_window_and_earlier_occurrence(spark):
    shared = generate_text(1)[:100]
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"({shared[:99]})",
        shared[:50],
        shared[50:],
        "ab" * 80,
    ]
    spans = {
        row[0]: row[2]
        for row in run_substring_dedup(make_numbered_documents(spark, texts))
    }
    assert spans == {0: (), 1: ((1, 101),), 2: (), 3: (), 4: (), 5: ((2, 160),)}


@pytest.mark.parametrize("width", [1, 7, 30])
def test_small_alphabet_with_small_buckets_matches_reference(spark, width):
    rng = random.Random(width)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 25))) for _ in range(12)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)]
    docs = make_numbered_documents(spark, texts)
    assert run_substring_dedup(
        docs, min_bytes=width, lane_bytes=300
    ) == reference_substring_dedup(docs, width)


def test_skewed_duplicate_groups_are_split_across_small_buckets(
    spark, without_broadcasts, monkeypatch
):
    rng = random.Random(0)
    words = generate_text(0, 200).split()
    shared_line = generate_text(1, 10)

    def make_near_duplicate():
        return " ".join(w if rng.random() > 0.02 else str(rng.random()) for w in words)

    texts = (
        [generate_text(2)] * 400
        + [make_near_duplicate() for _ in range(300)]
        + ["z" * 70_000]
    )
    texts += [
        f"{generate_text(n, 20)}\n{shared_line}\n{generate_text(-n, 20)}"
        for n in range(3, 400)
    ]
    rng.shuffle(texts)
    max_bucket_sizes = []
    assign_buckets = substring_dedup._deal

    def assign_buckets_spy(*args):
        bucketed_df = assign_buckets(*args)
        sizes_df = (
            bucketed_df.selectExpr("lane", "length(text) AS n").groupBy("lane").sum("n")
        )
        max_bucket_sizes.append(max(size for _, size in sizes_df.collect()))
        return bucketed_df

    monkeypatch.setattr(substring_dedup, "_deal", assign_buckets_spy)
    docs = make_numbered_documents(spark, texts)
    assert run_substring_dedup(docs, lane_bytes=4000) == reference_substring_dedup(docs)
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) < 100_000


def test_dedup_handles_edge_cases(odd_docs, no_docs):
    assert run_substring_dedup(odd_docs) == reference_substring_dedup(odd_docs)
    assert not run_substring_dedup(no_docs)
    with pytest.raises(ValueError, match="at least 1"):
        remove_repeated_passages(no_docs, min_bytes=0)


def test_dedup_handles_duplicate_and_null_doc_ids(spark):
    text = generate_text(1)
    docs = documents(
        spark, [(None, text), *[(5, text)] * 50, (5, f"{text}!"), (None, text[9:])]
    )
    assert run_substring_dedup(docs) == reference_substring_dedup(docs)


def test_window_is_not_flagged_as_its_own_duplicate():
    text = np.frombuffer(b"abcabcabc", np.uint8)
    ranks = np.array([4, -1, -1, 4, -1, -1, 5, -1, -1])
    is_duplicate = substring_dedup.flag_duplicate_windows(
        text, np.array([0, 9]), ranks, 3
    )
    assert is_duplicate.nonzero()[0].tolist() == [6]


def test_repeated_passages_query_matches_reference(spark, small_dir):
    expected = reference_substring_dedup(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert row_multiset(repeated_passages(spark, small_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    )


def reference_char_dedup(docs, width=100):
    """Return all rows, dropping characters that ``reference_substring_dedup`` removes in full."""
    removed_spans = {
        (doc_id, size): spans
        for doc_id, size, spans, _ in reference_substring_dedup(docs, width)
    }

    def trim_text(doc_id, text):
        spans, kept_chars, offset = removed_spans[doc_id, len(text.encode())], [], 0
        for character in text:
            char_start, offset = offset, offset + len(character.encode())
            if not any(start <= char_start and offset <= end for start, end in spans):
                kept_chars.append(character)
        return "".join(kept_chars)

    rows = docs.collect()
    return Counter(
        (doc_id, text and trim_text(doc_id, text), *rest)
        for doc_id, text, *rest in rows
    )


@pytest.mark.parametrize("width", [2, 13])
def test_trimming_respects_utf8_character_boundaries(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("aéèĩ中丮😀😁🙀", k=rng.randint(0, 60))) for _ in range(80)
    ]
    docs = make_numbered_documents(spark, texts)
    assert row_multiset(trim_repeated_passages(docs, width)) == reference_char_dedup(
        docs, width
    )


def test_trimming_preserves_all_rows_and_other_columns(odd_docs, no_docs):
    trimmed_df = trim_repeated_passages(odd_docs)
    assert trimmed_df.dtypes == odd_docs.dtypes and row_multiset(
        trimmed_df
    ) == reference_char_dedup(odd_docs)
    assert not row_multiset(trim_repeated_passages(no_docs))
