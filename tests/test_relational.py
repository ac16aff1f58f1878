import random

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import ordering, relational
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.joins import salted_join
from tests.compare import assert_rows, collect_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(make, without_broadcasts, how):
    keys = [None, "hot", "hot", *"abcdefghijklmnop"]
    left_df = make.frame(
        "key string, n int", [(keys[n % len(keys)], n % 50) for n in range(900)]
    )
    right_df = make.frame(
        "key string, v int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    )
    assert_rows(
        salted_join(left_df, right_df, ["key"], how),
        collect_rows(left_df.join(right_df, ["key"], how)),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, without_broadcasts, hot_key
):
    key = (
        F.when(F.col("id") % 10 > 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    skewed_df = spark.range(200_000).select(
        key, F.sha2(F.col("id").cast("string"), 512).alias("load")
    )
    joined_df = salted_join(skewed_df, spark.range(1000).toDF("key"), ["key"], "left")
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("load").alias("rows"))
        .collect()
    )
    assert sum(partition["rows"] for partition in partitions) == 200_000
    assert max(partition["rows"] for partition in partitions) < 100_000


def test_salted_join_matches_int_and_long_keys(spark, without_broadcasts):
    df = spark.range(100).selectExpr("int(id % 2) AS key", "id")
    assert salted_join(df, spark.range(2).toDF("key"), ["key"], "inner").count() == 100


def test_keep_latest_by_key_preserves_nulls_in_latest_row(make):
    versions = [(1, "a", "x"), (2, "a", None), (3, None, "y")]
    df = make.frame("id int, key string, v string", versions)
    assert_rows(
        relational.keep_latest_by_key(df, ["key"], "id"),
        [(2, "a", None), (3, None, "y")],
    )


def test_merge_metrics_includes_keys_from_all_inputs(make):
    left_df = make.frame("key string, a long", [("x", 1), ("y", -2)])
    right_df = make.frame("key string, b double", [("y", 0.5), ("z", None)])
    merged_df = relational.merge_metrics(["key"], left_df, right_df)
    assert_rows(merged_df, [("x", 1, None), ("y", -2, 0.5), ("z", None, None)])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    names_df = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("name")
    )
    numbered_df = ordering.with_global_row_number(names_df, ["name"], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert [position for _, position in sorted(collect_rows(numbered_df))] == list(
        range(1, 60_001)
    )


def test_rank_within_group_matches_brute_force_ranking(make):
    rng = random.Random(1)
    randint = rng.randint
    rows = [(n, rng.choice("aab"), randint(0, 5), randint(0, 3)) for n in range(200)]
    expected = []
    for row in rows:
        group_rows = [other for other in rows if other[1] == row[1]]
        expected.append(
            (
                *row,
                1 + sum(other[2:] > row[2:] for other in group_rows),
                len(group_rows),
            )
        )
    ranked_df = ordering.rank_within_group(
        make.frame("id int, g string, x int, y int", rows), "g", "x", "y"
    )
    assert_rows(ranked_df.select("id", "g", "x", "y", "rank", "group_size"), expected)


def test_quantile_returns_observed_value_without_interpolation(make):
    counts = [
        ("a", 1, 19),
        ("a", 9, 1),
        ("a", None, 50),
        ("b", 1, 18),
        ("b", 9, 1),
        ("c", None, 1),
    ]
    histogram_df = ordering.with_cumulative_counts(
        make.frame("g string, v int, count long", counts), ["g"], "v"
    )
    result_df = histogram_df.groupBy("g").agg(ordering.quantile("v", 95))
    assert_rows(result_df, [("a", 1), ("b", 9), ("c", None)])


def test_pivot_rejects_high_cardinality_column(spark):
    kinds_df = spark.range(10_001).selectExpr("string(id) AS kind")
    with pytest.raises(ValueError, match="too many"):
        PivotColumns.of(kinds_df, "kind")
