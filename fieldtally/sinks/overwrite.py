"""Overwrite safeguards that prevent deleting job inputs or unrelated files."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter

from fieldtally.paths import (
    count_paths,
    escape_glob,
    is_file,
    is_folder,
    resolve_hadoop_path,
)

# Entries Spark creates in a dataset folder: part files, markers, staging and partition folders.
_DATASET_ENTRY_GLOB = "{part-*,_*,.spark-staging-*,*=*}"


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a static overwrite writer, or raise if ``path`` holds anything but a dataset.

    Spark's overwrite mode empties its target, so a mistyped path could delete unrelated files.
    """
    spark, folder = df.sparkSession, escape_glob(path)
    unexpected_count = count_paths(spark, f"{folder}/*") - count_paths(
        spark, f"{folder}/{_DATASET_ENTRY_GLOB}"
    )
    if unexpected_count > 0 or is_file(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a dataset, and is left as it is"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def check_not_overwriting_input(df: DataFrame, folder: str) -> None:
    """Raise if any input file of ``df`` is inside the folder about to be overwritten."""
    if not is_folder(df.sparkSession, folder):
        return
    file_system, path = resolve_hadoop_path(df.sparkSession, folder)
    target_uri = _normalize_uri(file_system.makeQualified(path).toUri().toString())
    if any(
        _normalize_uri(file).startswith(f"{target_uri}/") for file in df.inputFiles()
    ):
        raise FileExistsError(
            f"{folder} holds the input of this job; name another output folder"
        )


def _normalize_uri(uri: str) -> str:
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}://{authority}{unquote(path)}"
