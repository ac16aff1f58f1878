"""Outputs partitioned by division, manager or workbook, without a Spark job per partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.paths import escape_glob, is_folder
from fieldtally.sinks.datasets import CSV_DIALECT, CsvDataset, apply_report_layout
from fieldtally.sinks.overwrite import create_overwrite_writer
from fieldtally.sinks.small_files import read_small_tables, write_small_tables
from fieldtally.workspace import shuffle_partitions


def safe_folder_name(value: Column) -> Column:
    """Encode a value as a short, unique folder name that is valid on any file system.

    Simple uppercase codes are unchanged. Other values are sanitised and suffixed with a hash.
    """
    sanitized = F.regexp_replace(value.substr(1, 48), r"[^A-Za-z0-9]", "_")
    encoded = F.concat(sanitized, F.lit("~"), F.md5(value).substr(1, 16))
    name = F.when(value.rlike(r"\A[A-Z0-9][A-Z0-9-]{0,47}\z"), value).otherwise(encoded)
    return F.coalesce(name, F.lit("~none"))


def get_partition_path(
    spark: SparkSession, path: str, key: str, value: str | None
) -> str:
    """Return the partition path under ``path`` for the given key value."""
    (name,) = (
        spark.range(1).select(safe_folder_name(F.lit(value).cast("string"))).first()
    )
    return f"{path}/for_{key}={name}"


def write_partitioned(
    df: DataFrame,
    path: str,
    key: str,
    labels: Mapping[str, str],
    order: Sequence[Column | str],
) -> CsvDataset:
    """Write CSV partitioned by ``key``, including nulls, overwriting all existing partitions.

    Rows are range-partitioned on the key *and* the sort columns, so a large output partition is
    written by many tasks and is sorted when read in part-file order.
    """
    partition_col = f"for_{key}"
    sorted_df = df.withColumn(partition_col, safe_folder_name(F.col(key))).orderBy(
        partition_col, *order
    )
    writer = create_overwrite_writer(
        apply_report_layout(sorted_df, labels, partition_col), path
    )
    writer.partitionBy(partition_col).options(**CSV_DIALECT).csv(path)
    return CsvDataset.of(df, labels, escape_glob(path))


def write_partitioned_reports(
    sheets: Mapping[str, tuple[DataFrame, Mapping[str, str]]],
    keys_df: DataFrame,
    path: str,
    order: Sequence[Column | str],
) -> dict[str, CsvDataset]:
    """Overwrite ``path`` with ``for_<key>=<value>/for_sheet=<name>`` for each row of ``keys_df``.

    ``keys_df`` has the partition key as its only column. ``sheets`` maps each sheet name to its
    DataFrame and labels; a sheet with no rows for a key is written as a header-only file. Returns
    one dataset per sheet, covering all keys.

    As in ``write_partitioned``, each sheet produces about one file per key plus one per task.
    """
    (key,) = keys_df.columns
    partition_cols = [f"for_{key}", "for_sheet"]
    partition_value = safe_folder_name(F.col(key))

    def add_partition_cols(df: DataFrame, sheet: str) -> DataFrame:
        return df.withColumns(
            dict(zip(partition_cols, [partition_value, F.lit(sheet)]))
        )

    headers = []
    for sheet, (df, labels) in sheets.items():
        header_line = F.to_csv(F.struct(*map(F.lit, labels.values())), CSV_DIALECT)
        missing_keys = keys_df.join(df.select(key).distinct(), key, "left_anti")
        headers.append(
            add_partition_cols(missing_keys, sheet).select(
                *partition_cols, header_line.alias("line")
            )
        )
    create_overwrite_writer(union_tables(*headers), path).partitionBy(
        *partition_cols
    ).text(path)

    datasets = {}
    for sheet, (df, labels) in sheets.items():
        matched_df = add_partition_cols(
            lookup_join(df, keys_df, [key], "left_semi"), sheet
        )
        output_df = apply_report_layout(
            matched_df.orderBy(*partition_cols, *order), labels, *partition_cols
        )
        output_df.write.partitionBy(*partition_cols).options(**CSV_DIALECT).csv(
            path, "append"
        )
        datasets[sheet] = CsvDataset.of(
            df, labels, f"{escape_glob(path)}/*/for_sheet={sheet}"
        )
    return datasets


def write_parquet_by_key(
    df: DataFrame, path: str, key: str, order: Sequence[str]
) -> None:
    """Write Parquet partitioned by ``key``, overwriting all existing partitions.

    File-open overhead dominates when writing many small partitions, so they are distributed across
    all tasks regardless of size. A large partition is still written by several tasks.
    """
    partition_col = f"for_{key}"
    keyed_df = df.withColumn(partition_col, safe_folder_name(F.col(key)))
    repartitioned_df = keyed_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), partition_col, *order
    )
    write_small_tables(
        repartitioned_df.sortWithinPartitions(partition_col, *order),
        path,
        partition_col,
    )


def read_parquet_by_key(
    spark: SparkSession, path: str, key: str, value: str
) -> DataFrame:
    """Read only the partition that ``write_parquet_by_key`` wrote for the given key value."""
    partition_path = get_partition_path(spark, path, key, value)
    if not is_folder(spark, partition_path):
        raise FileNotFoundError(f"{path} holds nothing for {key} {value!r}")
    return spark.read.parquet(escape_glob(partition_path))


def read_all_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all partitions written by ``write_parquet_by_key``."""
    return read_small_tables(spark, path, schema)
