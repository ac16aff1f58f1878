"""Diff published metrics between two versions of the same datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_metric_snapshot(df: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """Convert rows to ``dataset``, ``subject`` (concatenated keys) and ``figures`` (metric map)."""
    metric_cols = [
        name for name, dtype in df.drop(*keys).dtypes if dtype in ("bigint", "double")
    ]
    map_entries_sql = ", ".join(f"'{name}', double({name})" for name in metric_cols)
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.concat_ws("/", *keys).alias("subject"),
        F.expr(f"map({map_entries_sql})").alias("figures"),
    )


def diff_metric_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a row per ``changed`` metric and per metric of an ``added`` or ``removed`` subject.

    Both inputs come from ``to_metric_snapshot``. Metrics are exploded after the join, so only one
    row per subject is shuffled. Values are compared with null-safe equality.
    """
    joined = old.withColumnRenamed("figures", "old").join(
        new.withColumnRenamed("figures", "new"), ["dataset", "subject"], "full"
    )
    change_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    metrics = joined.withColumn(
        "figure", F.expr("explode(map_keys(coalesce(old, new)))")
    ).selectExpr(
        "dataset",
        "subject",
        "figure",
        f"{change_sql} AS change",
        "old[figure] AS old_value",
        "new[figure] AS new_value",
    )
    return metrics.filter("change != 'changed' OR NOT old_value <=> new_value")
