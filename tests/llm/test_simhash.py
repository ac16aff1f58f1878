import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from fieldtally.llm import queries, simhash
from fieldtally.llm.components import connected_components
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    find_connected_components,
    documents,
    make_numbered_documents,
    generate_text,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def brute_force_clusters(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    expected = Counter()
    for cluster in brute_force_clusters([value for _, value in fingerprints]):
        members = [row for row in fingerprints if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*row, min_doc_id, len(members)) for row in members)
    return expected


def test_near_duplicates_query_matches_brute_force(spark, small_dir, given_docs):
    result = queries.near_duplicates(spark, small_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in result)
    actual = Counter((r.doc_id, int(r.fingerprint, 16), *r[2:4]) for r in result)
    assert actual == expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in given_docs]
    )
    assert len({row.fingerprint for row in result}) > len(
        {row.component_id for row in result}
    )


def test_groups_match_reference_on_edge_cases(odd_docs):
    result = simhash.find_near_duplicate_groups(odd_docs).collect()
    actual = Counter((r.doc_id, r.fingerprint & UINT64_MASK, *r[2:4]) for r in result)
    assert actual == expected_groups(EDGE_CASE_ROWS)


def test_fingerprints_handle_short_texts_mixed_case_and_bit_ties(spark):
    texts = ["One", "one\ttwo  THREE", "a b c d", "a b c d e", "É é", "x " * 9]
    actual = sorted(
        simhash.compute_fingerprints(make_numbered_documents(spark, texts)).collect()
    )
    assert [row.fingerprint & UINT64_MASK for row in actual] == list(
        map(reference_fingerprint, texts)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, odd_docs):
    near_duplicate_df = documents(
        spark, [(60, generate_text(6, 40_000) + " Postscript.")]
    )
    docs = odd_docs.unionByName(near_duplicate_df, allowMissingColumns=True)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (1, 3, 6, 7, 8, 8, None, -9)
    )


def test_drop_near_duplicates_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("max_distance, blocks", [(4, 5), (4, 7), (2, 4)])
def test_skewed_buckets_preserve_connected_components(
    spark, without_broadcasts, max_distance, blocks
):
    rng = random.Random(blocks)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), n % 7)) for n in range(500)
    )
    fingerprints = list({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance, blocks, cell_size=8
    ).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, max_distance
    )


def test_block_count_grows_with_corpus_size():
    block_counts = [
        simhash.choose_block_count(10**power, 4) for power in (3, 7, 10, 11)
    ]
    assert block_counts == [5, 6, 7, 8]


def test_connected_components_of_chain_and_star_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(600)]
        + [(-1, -n) for n in range(2, 900)]
        + [(5000, 5001)]
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        edges_df = spark.createDataFrame(edges, "a long, b long").repartition(
            8, "a", "b"
        )
        roots = connected_components(edges_df).collect()
    finally:
        spark.conf.unset(conf_key)
    groups = defaultdict(list)
    for node, root in roots:
        groups[root].append(node)
    assert sorted(map(sorted, groups.values())) == [
        [*range(-899, 0)],
        [*range(601)],
        [5000, 5001],
    ]
