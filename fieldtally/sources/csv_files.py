"""Read CSV exports from a file system as string columns named by their headers.

Spark's reader applies one encoding and one header to all its files, so a first pass over the lines
groups compatible files. Each group is read separately: with Spark's CSV reader if every line is a
well-formed record, and otherwise with the ``csv_records`` module. Both split files across tasks.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.payloads import LATIN1, UTF8
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import (
    MissingColumnsError,
    require_columns,
    union_tables,
)
from fieldtally.paths import escape_glob
from fieldtally.sources.csv_records import WELL_FORMED_LINE, read_records
from fieldtally.workspace import materialize

# Spark's default for the CSV reader's maxColumns option.
_DEFAULT_MAX_COLUMNS = 20_480

_BOM = "\N{BYTE ORDER MARK}"


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row from a file, folder or glob into one DataFrame.

    Encoding and column order may differ between files. Duplicate, empty and multiline headers are
    preserved. A record ends at CRLF, LF or CR outside quotes.
    """
    return _union_by_header(_read_file_groups(spark, path).values())


def scan_csv_strict(
    spark: SparkSession, path: str, needed: Collection[str] | None = None
) -> DataFrame:
    """Read like ``scan_csv``, but raise if a file lacks a named column that another file has.

    The missing column would otherwise be silently filled with nulls. If ``needed`` is given, only
    those columns are checked.
    """
    tables = _read_file_groups(spark, path)
    combined = _union_by_header(tables.values())
    required_cols = [
        name
        for name in dict.fromkeys(combined.columns)
        if needed is None or name in needed
    ]
    for file, table in tables.items():
        require_columns(table, list(filter(None, required_cols)), file)
    return combined


def scan_first_column(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the first column of every file as ``name``, regardless of its header."""
    tables = _read_file_groups(spark, path).values()
    renamed = (
        table.toDF(name, *[f"not_{name}"] * (len(table.columns) - 1))
        for table in tables
    )
    return union_tables(*(table.select(name) for table in renamed))


def read_csv_with_header(
    spark: SparkSession, paths: Sequence[str], **options: Any
) -> DataFrame:
    """Read files that share a header, preserving duplicate column names that Spark would rename."""
    header = _read_header(
        spark, paths[0], options.get("encoding", UTF8), options.get("lineSep")
    )
    if not header:
        raise MissingColumnsError(f"{paths[0]} does not hold CSV with a header line")
    schema = ", ".join(f"field{index} string" for index in range(len(header)))
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(list(paths), header=True)
        .toDF(*header)
    )


def _union_by_header(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, matching duplicate names in order of occurrence."""
    column_indexes: dict[tuple[str, int], int] = {}
    aligned = []
    for table in tables:
        occurrences: Counter[str] = Counter()
        names = []
        for header in table.columns:
            occurrences[header] += 1
            names.append(
                f"column{column_indexes.setdefault((header, occurrences[header]), len(column_indexes))}"
            )
        aligned.append(table.toDF(*names))
    return union_tables(*aligned).toDF(*(header for header, _ in column_indexes))


def _read_header(
    spark: SparkSession, path: str, encoding: str, line_separator: str | None
) -> list[str]:
    """Return the fields of the first record, sampling more lines until it is complete."""
    lines = spark.read.text(path, lineSep=line_separator).filter(
        "_metadata.file_block_start = 0"
    )
    sample_size = 2
    while True:
        sample = lines.selectExpr("binary(value)").take(sample_size)
        reader = csv.reader(
            row[0].decode(encoding).removeprefix(_BOM) + "\n" for row in sample
        )
        header = next(filter(None, reader), [])
        if reader.line_num < sample_size:
            return header
        sample_size *= 16


def _read_file_groups(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read one DataFrame per group of compatible files, keyed and ordered by its first file."""
    tables = {}
    for group in sorted(
        _probe(spark, path).collect(), key=lambda group: group["files"]
    ):
        files = list(map(unquote, group["files"]))
        encoding = UTF8 if group["is_utf8"] else LATIN1
        if group["is_tidy"]:
            options = {
                "encoding": encoding,
                "maxColumns": _DEFAULT_MAX_COLUMNS + group["commas"],
            }
            escaped_paths = list(map(escape_glob, files))
            tables[files[0]] = read_csv_with_header(
                spark, escaped_paths, escape='"', **options
            )
        else:
            tables.update(_group_by_header(read_records(spark, files, encoding)))
    if not tables:
        raise MissingColumnsError(f"{path} does not hold CSV with a header line")
    return tables


def _group_by_header(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Group files by header, yielding each group's first file path and its data rows in order."""
    header_aggs = F.min("place").alias("first"), F.min_by("fields", "place").alias(
        "header"
    )
    file_headers = materialize(records.groupBy("file").agg(*header_aggs))
    for header, file in (
        file_headers.groupBy("header")
        .agg(F.min("file").alias("at"))
        .sort("at")
        .collect()
    ):
        matching_files = file_headers.filter(F.col("header") == F.lit(header)).drop(
            "header"
        )
        data_rows = lookup_join(records, matching_files, ["file"], "inner").filter(
            "place != first"
        )
        field_exprs = (f"get(fields, {index})" for index in range(len(header)))
        table = data_rows.sort("file", "place").selectExpr(*field_exprs)
        yield unquote(file), table.toDF(*(name or "" for name in header))


def _probe(spark: SparkSession, path: str) -> DataFrame:
    """Group files by the reader settings they need. The result is no larger than the file listing."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
        "octet_length(value) - octet_length(replace(value, ',')) AS commas",
    )
    line = F.col("value")
    # Spark's CSV reader would skip whitespace-only records and stop at a NUL byte.
    is_text = line.rlike(r"[^\x00-\x20]") & ~line.contains("\0")
    is_well_formed = is_text & (~line.contains('"') | line.rlike(WELL_FORMED_LINE))
    by_block = lines.filter(~line.isin("", _BOM)).groupBy("file", "block")
    by_file = by_block.agg(
        F.bool_and(F.is_valid_utf8("value")).alias("is_utf8"),
        F.bool_and(is_well_formed).alias("is_tidy"),
        F.min_by(F.xxhash64(line.cast("binary")), "line").alias("header"),
        F.max("commas").alias("commas"),
    ).groupBy("file")
    by_format = by_file.agg(
        F.bool_and("is_utf8").alias("is_utf8"),
        F.bool_and("is_tidy").alias("is_tidy"),
        F.when(F.bool_and("is_tidy"), F.min_by("header", "block")).alias("header"),
        F.max("commas").alias("commas"),
    ).groupBy("is_utf8", "is_tidy", "header")
    paths = F.sort_array(F.collect_list("file"))
    return by_format.agg(paths.alias("files"), F.max("commas").alias("commas"))
