"""Dynamic pivot columns, such as one per activity or leave type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.predicates import all_not_null


@dataclass(frozen=True)
class PivotColumns:
    """One output column for each of a small set of pivot values.

    The values are free text that may contain dots or differ only in case, so the columns are
    numbered and only labelled on write.
    """

    prefix: str
    values: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> PivotColumns:
        """Create pivot columns from the sorted, distinct non-null values of ``column``.

        Like ``pivot``, raises an error if there are more than ``spark.sql.pivotMaxValues`` values.
        """
        limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        rows = df.filter(all_not_null(column)).select(column).distinct().take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"{column} has over {limit} values, too many to give each a column"
            )
        return cls(column, tuple(sorted(value for (value,) in rows)))

    @property
    def labels(self) -> dict[str, str]:
        """The mapping from column name to pivot value."""
        return {
            f"{self.prefix}_{index}": value
            for index, value in enumerate(self.values, 1)
        }

    def number_of(self, column: str) -> Column:
        """Return the 1-based index of the ``column`` value in ``values``, or 0 if not found."""
        return F.array_position(
            F.lit(list(self.values)).cast("array<string>"), F.col(column)
        )

    def columns(self, template: str) -> list[Column]:
        """Build one column per value from a SQL template, replacing ``{n}`` with its index."""
        return [
            F.expr(f"{template.format(n=n)} AS {name}")
            for n, name in enumerate(self.labels, 1)
        ]
