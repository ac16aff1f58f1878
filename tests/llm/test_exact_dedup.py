import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import queries, queries_sql
from fieldtally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    sha256,
)
from fieldtally.operators.bitmaps import flag_candidate_matches
from tests.compare import assert_matches_sql, capture_physical_plans
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, documents

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    results = Counter()
    for doc_id, text, *_ in rows:
        group = [row[0] for row in rows if (row[1] or "") == (text or "")]
        keep_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        results[doc_id, keep_id, len(group), doc_id == keep_id] += 1
    return results


def test_query_matches_sql(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, small_dir)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 3], ids=["sha", "weak"]
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(odd_docs, digest):
    groups = find_exact_duplicate_groups(odd_docs, digest=digest)
    assert row_multiset(groups, *RESULT_COLUMNS) == brute_force_dedup(EDGE_CASE_ROWS)


def test_salts_skewed_group_without_python_udfs(spark, without_broadcasts):
    rows = [
        (n, "same" if n % 3 == 0 else f"Text {n % 140}" + " " * (n % 2))
        for n in range(400)
    ]
    result = []
    docs = documents(spark, rows, partitions=8)
    plans = capture_physical_plans(
        spark,
        lambda: result.extend(find_exact_duplicate_groups(docs, salts=3).collect()),
    )
    assert Counter(row[:4] for row in result) == brute_force_dedup(rows)
    assert {row.digest for row in result if row.doc_id == 0} == {
        hashlib.sha256(b"same").digest()
    }
    assert "salt" in str(plans) and not re.search(
        "EvalPython|InPandas|InArrow", str(plans)
    )


def test_drop_duplicates_keeps_one_original_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert row_multiset(deduplicated) <= row_multiset(odd_docs)
    assert row_multiset(deduplicated, "doc_id") == Counter(
        (n,) for n in (2, 4, 5, 6, 7, 8, 8, None, -9)
    )


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("max_bytes, most_suspects", [(1 << 20, 21_000), (1, 60_000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_suspects
):
    df = spark.range(60_000)
    flagged = flag_candidate_matches(
        df, df.where("id % 3 = 0"), "id", 20_000, max_bytes
    )
    num_matches, num_candidates = (
        flagged.where("suspect").selectExpr("count_if(id % 3 = 0)", "count(*)").first()
    )
    assert num_matches == 20_000 and num_candidates < most_suspects
