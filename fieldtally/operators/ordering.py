"""Row numbers, ranks and quantiles that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup_join
from fieldtally.workspace import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``.

    Rows are numbered within their range partition, then offset by the row count of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_part")
    return sorted_df.withColumn(name, F.col("_id") + offset).drop(*helper_cols)


def rank_within_group(
    df: DataFrame, group_col: str, primary_col: str, secondary_col: str
) -> DataFrame:
    """Add ``rank`` and ``group_size``, ordered by descending ``primary_col``, ``secondary_col``.

    Ties share a rank. The windows run over counts of distinct scores, one score column at a time,
    rather than over a group's rows. With scores rounded to two decimals they stay small regardless
    of group size. ``df`` is read more than once and must have no nulls in the three columns.
    """
    score_counts = df.groupBy(group_col, primary_col, secondary_col).count()
    primary_counts = score_counts.groupBy(group_col, primary_col).agg(
        F.sum("count").alias("count")
    )

    def count_higher_scores(partition_cols: Sequence[str], score_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(score_col))
        return F.sum("count").over(window) - F.col("count")

    secondary_offsets = score_counts.select(
        group_col,
        primary_col,
        secondary_col,
        count_higher_scores([group_col, primary_col], secondary_col).alias("in_band"),
    )
    primary_offsets = primary_counts.select(
        group_col,
        primary_col,
        count_higher_scores([group_col], primary_col).alias("above_band"),
        F.sum("count").over(Window.partitionBy(group_col)).alias("group_size"),
    )
    ranks = secondary_offsets.join(
        primary_offsets, [group_col, primary_col]
    ).selectExpr(
        group_col,
        primary_col,
        secondary_col,
        "above_band + in_band + 1 AS rank",
        "group_size",
    )
    return lookup_join(df, ranks, [group_col, primary_col, secondary_col])


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that ``quantile`` needs to a histogram.

    The histogram has a ``count`` per key and value, so the window processes one row per distinct
    value. Rows with null values are kept but excluded from the counts.
    """
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("count")))
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "at_or_below": non_null_count.over(window.orderBy(value_col)),
            "in_group": non_null_count.over(window),
        }
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the nearest-rank ``percentile`` (0-100)."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("in_group") * percentile,
            F.col(value_col),
        )
    )
