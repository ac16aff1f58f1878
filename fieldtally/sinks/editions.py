"""Versioned table snapshots, retained so that published versions can be compared."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtally.paths import escape_glob, find_paths, is_file
from fieldtally.sinks.overwrite import create_overwrite_writer


def list_committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the versions whose subfolders have a ``_SUCCESS`` marker, in ascending order."""
    markers = find_paths(spark, f"{escape_glob(folder)}/*/_SUCCESS")
    return sorted(int(marker.split("/")[-2]) for marker in markers)


def iter_committed_versions_desc(
    spark: SparkSession, folder: str, before: int | None = None
) -> Iterator[int]:
    """Yield committed versions in descending order, checking ``_SUCCESS`` markers lazily."""
    names = (
        path.rpartition("/")[2]
        for path in find_paths(spark, f"{escape_glob(folder)}/*")
    )
    for version in sorted(
        (int(name) for name in names if name.isdecimal()), reverse=True
    ):
        if (before is None or version < before) and is_file(
            spark, f"{folder}/{version}/_SUCCESS"
        ):
            yield version


def write_part(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet with a ``_SUCCESS`` marker, overwriting any output of an interrupted write."""
    commit_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
    create_overwrite_writer(rows, path).options(**commit_options).parquet(
        path, partitionBy=partition_by
    )


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table with versions stored in ``<folder>/1``, ``<folder>/2`` and so on."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        return list_committed_versions(self.spark, self.folder)

    def add(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version."""
        write_part(rows, f"{self.folder}/{max(self.numbers(), default=0) + 1}")

    def read(self, version: int) -> DataFrame:
        if version not in (versions := self.numbers()):
            raise FileNotFoundError(
                f"{self.folder} has no edition {version}, only {versions}"
            )
        return self.spark.read.parquet(escape_glob(f"{self.folder}/{version}"))
