"""Write and read small files across many partition folders, in a single Spark job each.

On a mounted file system, Spark's per-file overhead far exceeds the I/O cost of a small file.
Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum.
The driver also commits each file, and collects every file's status before a scan. To avoid this,
tasks access mounted files directly. Other storage uses Spark's own I/O with the same layout.

Task closures do not reference this library, so it does not need to be installed on the executors.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.paths import escape_glob, get_local_path
from fieldtally.sinks.editions import write_part
from fieldtally.sinks.overwrite import create_overwrite_writer
from fieldtally.workspace import shuffle_partitions

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_CHUNKS_PER_BATCH = 100

# Parquet footer key that Spark uses to restore exact data types and column metadata.
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def write_small_files(
    lines: DataFrame, path: str, partition_cols: Sequence[str], order_col: str
) -> None:
    """Overwrite ``path`` with one file of ``text`` lines per partition, sorted by ``order_col``.

    Partition values must come from ``safe_folder_name``. Each file is committed atomically, and
    the ``_SUCCESS`` marker is written only after all files are complete.
    """
    spark = lines.sparkSession
    partitioned = lines.repartition(shuffle_partitions(spark), *partition_cols)
    df = partitioned.sortWithinPartitions(*partition_cols, order_col).select(
        *partition_cols, "text"
    )
    if root := get_local_path(spark, path):
        # Spark's writer receives no rows, but still clears the folder first and writes _SUCCESS last.
        encoded = df.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
        df = encoded.mapInArrow(_make_file_writer(root, partition_cols), df.schema)
    create_overwrite_writer(df, path).option("maxRecordsPerFile", 0).partitionBy(
        *partition_cols
    ).text(path)


def read_small_files(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read each file written by ``write_small_files`` as a ``payload`` with its partition columns."""
    if not (root := get_local_path(spark, path)):
        files = spark.read.format("binaryFile").load(
            escape_glob(path), recursiveFileLookup=True
        )
        return files.select(
            *(
                F.regexp_extract("path", f".*/{name}=([^/]*)/", 1).alias(name)
                for name in partition_cols
            ),
            F.col("content").alias("payload"),
        )
    schema = ", ".join(
        [*(f"{name} string" for name in partition_cols), "payload binary"]
    )
    return _list_top_level_folders(spark, root, f"{partition_cols[0]}=").mapInArrow(
        _make_file_reader(root, partition_cols), schema
    )


def write_small_tables(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite ``path`` with one Parquet file per task and ``partition_col`` value.

    Each input partition must be sorted by ``partition_col``, whose values must come from
    ``safe_folder_name``. As in ``write_small_files``, files are committed atomically and the
    ``_SUCCESS`` marker is written last.
    """
    if root := get_local_path(df.sparkSession, path):
        df = df.mapInArrow(
            _make_table_writer(root, partition_col, df.drop(partition_col).schema),
            df.schema,
        )
    write_part(df, path, partition_col)


def read_small_tables(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows written by ``write_small_tables``, without the partition column."""
    if not (root := get_local_path(spark, path)):
        return spark.read.schema(schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )
    nullable_schema = schema.toNullable()
    return _list_top_level_folders(spark, root, "for_").mapInArrow(
        _make_table_reader(root, nullable_schema), nullable_schema
    )


def _list_top_level_folders(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """List each folder ``name`` in ``root`` that starts with ``prefix``, distributed across tasks."""

    def list_folders(_: Iterable) -> Iterator:
        with os.scandir(root) as entries:
            names = (entry.name for entry in entries if entry.name.startswith(prefix))
            for name_batch in batched(names, _ROWS_PER_BATCH):
                yield pa.record_batch({"name": name_batch})

    folders = spark.range(1, numPartitions=1).mapInArrow(list_folders, "name string")
    return folders.repartition(shuffle_partitions(spark), "name")


def _make_file_writer(
    root: str, partition_cols: Sequence[str]
) -> Callable[[Iterable], Iterator]:
    """Build a ``mapInArrow`` function that writes lines to text files and yields no rows.

    The input must be sorted by ``partition_cols``.
    """

    def write_files(batches: Iterable) -> Iterator:
        # Renaming a hidden temp file to a fixed name makes task retries idempotent.
        temp_name = f".draft-{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for values, lines in groupby(rows, lambda row: row[:-1]):
            folder = Path(
                root,
                *(f"{name}={value}" for name, value in zip(partition_cols, values)),
            )
            folder.mkdir(parents=True, exist_ok=True)
            with open(folder / temp_name, "wb") as file:
                file.writelines(line[-1] + b"\n" for line in lines)
            os.replace(folder / temp_name, folder / "part-00000.txt")
        yield from ()

    return write_files


def _make_file_reader(
    root: str, partition_cols: Sequence[str]
) -> Callable[[Iterable], Iterator]:
    """Build a ``mapInArrow`` function that reads the files under each top-level folder ``name``."""
    prefixes = [*(f"{name}=" for name in partition_cols[1:]), "part-"]

    def list_files(name: str) -> list[Path]:
        # A glob would silently skip folders that are missing or unreadable on this executor.
        paths = [Path(root, name)]
        for prefix in prefixes:
            paths = [
                p
                for folder in paths
                for p in folder.iterdir()
                if p.name.startswith(prefix)
            ]
        return paths

    def read_files(batches: Iterable) -> Iterator:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(map(list_files, names)):
            values = dict(
                part.split("=", 1) for part in file.parts[-1 - len(partition_cols) : -1]
            )
            rows.append(values | {"payload": file.read_bytes()})
            buffered_bytes += len(rows[-1]["payload"])
            if buffered_bytes >= _BYTES_PER_BATCH or len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return read_files


def _make_table_writer(
    root: str, partition_col: str, schema: StructType
) -> Callable[[Iterable], Iterator]:
    """Build a ``mapInArrow`` function that writes Parquet files and yields no rows.

    The input must be sorted by ``partition_col``.
    """
    arrow_schema = to_arrow_schema(schema.toNullable()).with_metadata(
        {_SPARK_SCHEMA_METADATA_KEY: schema.json()}
    )

    def split_by_partition(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        rows = batch.drop_columns(partition_col).cast(arrow_schema)
        start = 0
        for value, group in groupby(batch[partition_col].to_pylist()):
            length = len(list(group))
            yield value, rows.slice(start, length)
            start += length

    def write_tables(batches: Iterable) -> Iterator:
        # Naming files by partition id lets tasks share a folder and makes retries idempotent.
        temp_name = f".draft-{uuid.uuid4().hex}"
        file_stem = f"part-{TaskContext.get().partitionId():05}"
        chunks = chain.from_iterable(map(split_by_partition, batches))
        for value, partition_chunks in groupby(chunks, lambda chunk: chunk[0]):
            folder = Path(root, f"{partition_col}={value}")
            folder.mkdir(parents=True, exist_ok=True)
            with open(folder / temp_name, "wb") as file, pq.ParquetWriter(
                file, arrow_schema
            ) as writer:
                for _, rows in partition_chunks:
                    writer.write_batch(rows)
            os.replace(folder / temp_name, folder / f"{file_stem}.parquet")
        yield from ()

    return write_tables


def _make_table_reader(root: str, schema: StructType) -> Callable[[Iterable], Iterator]:
    """Build a ``mapInArrow`` function that reads the Parquet files in each folder ``name``."""
    arrow_schema = to_arrow_schema(schema)
    rows_per_chunk = _ROWS_PER_BATCH // _CHUNKS_PER_BATCH

    def read_chunks(name: str) -> Iterator[pa.RecordBatch]:
        for path in Path(root, name).iterdir():
            if path.name.startswith("part-"):
                with pa.OSFile(str(path)) as file:
                    yield from pq.ParquetFile(file).iter_batches(
                        rows_per_chunk, use_threads=False
                    )

    def read_tables(batches: Iterable) -> Iterator:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        for chunks in batched(
            chain.from_iterable(map(read_chunks, names)), _CHUNKS_PER_BATCH
        ):
            table = (
                pa.Table.from_batches(chunks)
                .select(arrow_schema.names)
                .combine_chunks()
            )
            yield from table.cast(arrow_schema).to_batches()

    return read_tables
