"""Published datasets: folders of part files, written in parallel and overwritten in full."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldtally.paths import escape_glob, find_paths
from fieldtally.settings import Period
from fieldtally.sinks.overwrite import create_overwrite_writer

logger = logging.getLogger(__name__)

# Spreadsheet-compatible CSV: files stay within spreadsheet row limits and values are not trimmed.
CSV_DIALECT = {
    "header": True,
    "maxRecordsPerFile": 1_000_000,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a null sentinel that never occurs in the data, so quoted empty strings are not read as null.
_CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\0"}


@dataclass(frozen=True)
class CsvDataset:
    """A written CSV dataset and the metadata needed to read it back with its original schema.

    Attributes:
        pattern: A glob that matches the dataset's folders.
        schema: The schema before header labels were applied.
        headers: The header label of each column.
    """

    spark: SparkSession
    pattern: str
    schema: StructType
    headers: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, labels: Mapping[str, str] | None, pattern: str
    ) -> CsvDataset:
        """Create a handle to the dataset at ``pattern``, written from ``rows`` with ``labels``."""
        schema = (
            StructType([rows.schema[name] for name in labels])
            if labels
            else rows.schema
        )
        headers = tuple(labels.values() if labels else rows.columns)
        return cls(rows.sparkSession, pattern, schema, headers)

    def read(self) -> DataFrame:
        """Read the dataset with its original column names and types."""
        has_unique_headers = len({header.lower() for header in self.headers}) == len(
            self.headers
        )
        names = self.headers if has_unique_headers else self.schema.names
        schema = StructType(
            [StructField(n, f.dataType) for n, f in zip(names, self.schema.fields)]
        )
        reader = self.spark.read.schema(schema).options(**_CSV_READ_OPTIONS)
        return self._load(reader).toDF(*self.schema.names)

    def written_headers(self) -> DataFrame:
        """Read the header row and return the ``position`` and ``label`` of each column."""
        cells = self._as_text(header=False).limit(1).select(F.posexplode(F.array("*")))
        return cells.selectExpr("pos + 1 AS position", "col AS label")

    def column_profile(self) -> DataFrame:
        """Return ``written_headers`` with each column's non-empty value count as ``filled``."""
        count_exprs = ", ".join(f"count_if({name} != '')" for name in self.schema.names)
        counts = self._as_text(header=True).selectExpr(f"array({count_exprs})").scalar()
        return self.written_headers().withColumn(
            "filled", F.element_at(counts, F.col("position"))
        )

    def _as_text(self, header: bool) -> DataFrame:
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.schema.names]
        )
        reader = self.spark.read.schema(string_schema).options(**_CSV_READ_OPTIONS)
        return self._load(reader.option("header", header))

    def _load(self, reader: DataFrameReader) -> DataFrame:
        folders = [escape_glob(path) for path in find_paths(self.spark, self.pattern)]
        return reader.csv(folders, multiLine=True, recursiveFileLookup=True)


def apply_report_layout(
    rows: DataFrame, labels: Mapping[str, str], *partition_cols: str
) -> DataFrame:
    """Select and rename the columns in ``labels`` for output, followed by the partition columns."""
    return rows.selectExpr(*labels, *partition_cols).toDF(
        *map(_quote_header, labels.values()), *partition_cols
    )


def preserve_headers(rows: DataFrame) -> DataFrame:
    """Quote column names where needed so the CSV writer outputs them unchanged."""
    return rows.toDF(*map(_quote_header, rows.columns))


def period_path(root: str, name: str, period: Period) -> str:
    """Return a period-specific dataset path, so a rerun does not affect other periods."""
    return f"{root}/{name} - {period.label}"


def write_csv(
    rows: DataFrame, path: str, labels: Mapping[str, str] | None = None
) -> CsvDataset:
    """Overwrite ``path`` with CSV and a header row, using the ``labels`` layout if given."""
    output_df = apply_report_layout(rows, labels) if labels else rows
    # With one column a null would be an empty line, which readers skip; quoting keeps the row.
    create_overwrite_writer(output_df, path).options(**CSV_DIALECT).csv(
        path, quoteAll=len(output_df.columns) == 1
    )
    return CsvDataset.of(rows, labels, escape_glob(path))


def write_period_csv(
    rows: DataFrame,
    root: str,
    name: str,
    period: Period,
    labels: Mapping[str, str] | None = None,
) -> CsvDataset:
    """Write a CSV dataset to ``<root>/<name> - Mon YYYY``."""
    return write_csv(rows, period_path(root, name, period), labels)


def quarantine_records(invalid_df: DataFrame, path: str, description: str) -> int:
    """Write invalid records to Parquet, log a warning if there are any, and return the count."""
    observation = Observation()
    create_overwrite_writer(
        invalid_df.observe(observation, F.count("*").alias("rows")), path
    ).parquet(path)
    if count := observation.get["rows"]:
        logger.warning("%s: %d, listed in %s", description, count, path)
    return count


def _quote_header(header: str) -> str:
    """Return a column name that the CSV writer outputs as ``header``.

    Spark's CSV writer treats a single-quoted name as a literal. Quoting protects headers that it
    would otherwise alter or that would collide with a partition column.
    """
    return f"'{header}'" if re.fullmatch(r"(?si)\s+|'.+'|for_.*", header) else header
