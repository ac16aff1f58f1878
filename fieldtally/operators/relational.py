"""Generic DataFrame operations with no business logic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when required input columns are missing or have the wrong type."""


def get_original_headers(df: DataFrame) -> list[str]:
    """Return each column's source header from its metadata, falling back to the column name."""
    return [field.metadata.get("header", field.name) for field in df.schema]


def require_columns(
    df: DataFrame, required_cols: Sequence[str], input_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast if any required column is missing."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks {missing}; its columns are {get_original_headers(df)}"
        )
    return df


def union_tables(*tables: DataFrame) -> DataFrame:
    """All rows of the tables, matched by column name, with null where a table lacks a column."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def merge_metrics(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Merge tables that each have one row per key and non-overlapping numeric columns.

    This is a full outer join of any number of tables, in a single aggregation.
    """
    unioned = union_tables(*tables)
    metric_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).max(*metric_cols).toDF(*keys, *metric_cols)


def keep_latest_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by``. Null is a valid key.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("kept")
    )
    return latest.selectExpr(
        *(name if name in keys else f"kept.{name}" for name in df.columns)
    )


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot the columns that ``metrics`` maps to labels into (label, value) rows, keeping nulls."""
    if not metrics:
        return (
            df.select(*id_cols).withColumns({name: F.lit(""), value: F.lit(0)}).limit(0)
        )
    value_cols = [F.col(column).alias(label) for column, label in metrics.items()]
    return df.unpivot(list(id_cols), value_cols, name, value)


def distinct_months(df: DataFrame, month: Column) -> Column:
    """Return the sorted array of distinct months in ``df`` as a scalar subquery.

    The array size is bounded by the date range, regardless of the row count.
    """
    months = df.select(month.alias("month")).distinct()
    return months.agg(F.sort_array(F.collect_list("month"))).scalar()


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order, for manual inspection."""
    return df.orderBy(*order_by).limit(num_rows)
