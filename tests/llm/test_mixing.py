from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import mixing, queries
from fieldtally.llm.mixing import assign_cyclic_weights, mix_sources, resample
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_query_meets_every_source_target(spark, small_dir, given_docs):
    result = {row.doc_id: row for row in queries.source_mix(spark, small_dir).collect()}
    by_source = defaultdict(list)
    for doc in given_docs:
        assert result[doc["doc_id"]].size == len(doc["text"].encode().split())
        by_source[doc["source"]].append(result[doc["doc_id"]])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(row[2:4] == (sizes[source], pytest.approx(target)) for row in rows)
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_shortfall_of_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 860, "a": 1, "b": 130, "é": 9, None: 0}
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    actual = sorted(mix_sources(docs, weights).collect())
    assert [row.target for row in actual] == [580, 3, 390, 27, 0]
    assert [row.copies for row in actual] == [1, 3, 3, 3, 0]


def test_samples_nest_across_budgets_and_multi_pass_search_is_exact(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "_BITS_PER_HISTOGRAM", 6)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 3 > 0, 'a', 'b') AS source"
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    budgets = (0.1, 0.5, 1.5)
    copies = defaultdict(dict)
    sampled_sizes = Counter()
    for row in mix_sources(docs, weights, budgets, size=F.lit(1)).collect():
        copies[row.doc_id][row.budget] = row.copies
        sampled_sizes[row.budget, row.doc_id % 3 > 0] += row.taken
    assert sampled_sizes == {
        (budget, is_a): 4500 * budget for budget in budgets for is_a in (False, True)
    }
    assert all(
        by_budget[0.1] <= by_budget[0.5] <= by_budget[1.5]
        for by_budget in copies.values()
    )


def test_resampling_edge_case_rows_matches_copy_counts_after_repartition(
    spark, odd_docs
):
    weights = spark.createDataFrame(
        [("web", 1.0), (None, 2.0), ("books", None)], WEIGHTS_SCHEMA
    )
    counts = mix_sources(odd_docs, weights, [0.02]).collect()
    assert Counter(row.doc_id for row in counts) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    expected = Counter((row.doc_id,) for row in counts for _ in range(row.copies))
    mixed = resample(odd_docs.repartition(5), weights, 0.02)
    assert (
        row_multiset(mixed, "doc_id") == expected
        and expected[7,] == 5
        and not expected[6,]
    )
    assert (
        mixed.columns == odd_docs.columns
        and row_multiset(mixed).keys() <= row_multiset(odd_docs).keys()
    )


def test_handles_empty_input(no_docs):
    assert resample(no_docs, assign_cyclic_weights(no_docs, (1, 2))).collect() == []


def test_meets_target_when_cutoff_falls_among_duplicate_rows(spark, without_broadcasts):
    rows = [(1, "w " * 10, f"l{n % 7}", "a") for n in range(600)] + [
        (2, "w " * 4000, "en", "b")
    ]
    docs = documents(spark, rows)
    reversed_docs = documents(spark, rows[::-1])
    weights = assign_cyclic_weights(docs, (1, 2))
    duplicates = mix_sources(docs, weights, [1.0, 2.5]).filter("doc_id = 1")
    assert dict(duplicates.groupBy("budget").sum("taken").collect()) == {
        1.0: 3330,
        2.5: 13_000,
    }
    mixed = row_multiset(resample(docs, weights))
    assert (
        mixed == row_multiset(resample(reversed_docs, weights))
        and mixed.total() == 333 + 2
    )


def test_threshold_selection_matches_sorting_by_sample_hash(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BITS_PER_HISTOGRAM", 4)
    rows = [(n, "w " * (n * n % 41 + 1), "en", "abc"[n % 5 % 3]) for n in range(900)]
    docs = documents(spark, rows)
    result = sorted(mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect())
    sorted_by_hash = docs.select(
        "doc_id", "source", *mixing._source_and_sample_hash(None, 0)
    ).orderBy("draw")
    remaining_quota = {}
    for doc_id, source, *_ in sorted_by_hash.collect():
        row = result[doc_id]
        epochs, remainder = divmod(round(row.target), row.source_size)
        assert row.copies == epochs + (
            2 * remaining_quota.setdefault(source, remainder) >= row.size
        )
        remaining_quota[source] -= row.size
