"""Read input tables from ``<data_dir>/<name>.parquet``, either a Parquet file or a directory."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.operators.relational import require_columns
from fieldtally.paths import is_folder
from fieldtally.sources.footers import (
    validate_stream_file_schemas,
    validate_file_schemas,
)
from fieldtally.sources.schemas import MANUAL_TABLES, TABLE_SCHEMAS


@cache
def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def require_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise if it is missing a column of the table's declared schema."""
    return require_columns(df, declared_schema(name).names, f"Table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or an inferred one if it is manually maintained.

    Raises if any file is missing a column, since the scan would silently fill it with nulls.
    """
    path = f"{data_dir}/{name}.parquet"
    reader = (
        spark.read if name in MANUAL_TABLES else spark.read.schema(TABLE_SCHEMAS[name])
    )
    return validate_file_schemas(reader.parquet(path), path, f"Table {name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, so a failure only requires
    reprocessing one batch. A file with a missing column fails the stream, even after startup.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    if not is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return validate_stream_file_schemas(reader.parquet(path), path, f"Table {name}")


class Tables(dict[str, DataFrame]):
    """Mapping of table names to DataFrames, loaded lazily from a data directory.

    Jobs accept any mapping, so their inputs can also come from a catalog.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._data_dir, name)
        return self[name]
