"""Embed small Python values in the query plan, so that reading them needs no Python worker."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: Any, spark_type: str) -> Column:
    """Return a list or mapping as a single literal. ``F.lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    rows_literal = literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
