"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator, for use in ``withColumn``.

    The optimizer inlines a regular column's expression into every filter that references it, so a
    parsed column would be parsed repeatedly. Expressions inside a generator are not inlined.
    """
    return F.explode(F.array(expr))
