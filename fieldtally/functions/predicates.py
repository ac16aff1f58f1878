"""Filter predicates with explicit null handling. Both are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def null_safe_not_in(name: str, values: Sequence[str]) -> Column:
    """Return true where the column is not in ``values``. Unlike ``NOT IN``, null yields true."""
    column = F.col(name)
    return column.isNull() | ~column.isin(*values)
