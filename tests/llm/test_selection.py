import re

import pytest

from fieldtally.llm.exact_dedup import drop_exact_duplicates
from fieldtally.llm.selection import ensure_addressable, drop_rows, row_address
from fieldtally.llm.simhash import drop_near_duplicates
from fieldtally.paths import escape_glob
from tests.compare import capture_physical_plans
from tests.llm.samples import row_multiset, documents, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    df = spark.range(160_000, numPartitions=4)
    df = df.selectExpr("id AS doc_id", "string(id) AS text", "map(1, 2) AS _metadata")
    df.write.parquet(f"{tmp_path}/odd [name] 5%")
    return escape_glob(f"{tmp_path}/odd [name] 5%")


@pytest.mark.parametrize("max_bytes, turns", [(1 << 20, False), (16_384, True)])
def test_rows_are_dropped_without_shuffling_any_text(
    spark, folder, without_broadcasts, max_bytes, turns
):
    docs = spark.read.parquet(folder)
    retained_rows = []
    keys_to_drop = docs.filter("doc_id % 7 > 0").select(
        row_address(docs).alias("row_key")
    )
    plans = capture_physical_plans(
        spark,
        lambda: retained_rows.extend(
            drop_rows(docs, keys_to_drop, max_bytes).collect()
        ),
    )
    assert sorted(retained_rows) == [(n, str(n), {1: 2}) for n in range(0, 160_000, 7)]
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert exchange_inputs and not re.search(r"\b(text|row)#", str(exchange_inputs))
    assert (sum("BroadcastHashJoin" in plan for plan in plans) > 1) == turns


def test_ensure_addressable_materializes_only_rows_without_unique_file_addresses(
    spark, folder
):
    scan = spark.read.parquet(folder)
    projected = scan.filter("doc_id < 3").selectExpr("doc_id", "upper(text) AS text")
    assert (
        ensure_addressable(scan) is scan and ensure_addressable(projected) is projected
    )
    duplicate_scan = spark.read.parquet(folder, folder).filter("doc_id < 3")
    for docs in (
        projected,
        duplicate_scan,
        projected.selectExpr("*", "explode(array(1, 1))"),
    ):
        addressable = ensure_addressable(docs)
        assert (
            addressable.select(row_address(addressable)).distinct().count()
            == docs.count()
        )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_keeps_same_rows_regardless_of_input_order(spark, drop):
    rows = [
        (1, generate_text(1), lang, source)
        for lang in ("en", None)
        for source in ("web", "books")
    ]
    rows += [
        (None, None, "en", "web"),
        (None, "", "en", "web"),
        *[(2, generate_text(2), "de", "web")] * 2,
    ]
    result, reversed_result = (
        row_multiset(drop(documents(spark, data))) for data in (rows, rows[::-1])
    )
    assert (
        result == reversed_result and result.total() == 3 and result.keys() <= set(rows)
    )


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = (
        "NULL AS nothing",
        "map('a', array(1)) AS tags",
        "INTERVAL 1 DAY AS age",
    )
    docs = documents(spark, [(1, "same"), (2, "same")]).selectExpr("*", *extra_columns)
    assert drop_exact_duplicates(docs).collect() == docs.filter("doc_id = 2").collect()
