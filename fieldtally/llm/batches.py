"""Run Python functions over Arrow batches on the executors, with bounded text size per batch."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.llm.arrays import flatten_binary_array
from fieldtally.paths import resolve_hadoop_path
from fieldtally.workspace import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

SLICE_BYTES = 5 << 20
SLICE_ROWS = 8192

# Each batch has two copies off-heap in the JVM and two in Python, and the default size is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_SOURCE_ARCHIVE_NAME = "fieldtally-source.zip"
_archive_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function yielding columns as arrays or lists, in schema order."""
    prepare_executors(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            # Workers are reused and would otherwise stay at their peak memory usage.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], Columns], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from it, one row per input row."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield *batch.drop_columns("text").columns, *func(batch["text"])

    return map_batches(df, process_partition, replace_text_field(df, columns_ddl))


def replace_text_field(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` without ``text``, followed by the fields in ``columns_ddl``."""
    return StructType([*df.drop("text").schema, *StructType.fromDDL(columns_ddl)])


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``SLICE_BYTES`` of text each. A longer text gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
            rows_within_limit = (
                int(np.searchsorted(end_offsets, limit, "right")) - start
            )
            length = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, length)
            start += length


def rebatch_by_group(
    batches: Batches, key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows grouped by ``key`` to about ``target_bytes`` of text, keeping groups intact."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        _, offsets = flatten_binary_array(combined["text"])
        splits = np.flatnonzero(pc.not_equal(combined[key][1:], combined[key][:-1])) + 1
        start = 0
        while (
            index := offsets[splits].searchsorted(offsets[start] + target_bytes)
        ) < len(splits):
            yield combined[start : splits[index]]
            start = splits[index]
        pending = [combined[start:]]
    yield from pending


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _archive_lock:
        if not any(
            file.endswith(_SOURCE_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_source_archive(spark))


def _write_source_archive(spark: SparkSession) -> str:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file_system, path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'library')}/{_SOURCE_ARCHIVE_NAME}"
    )
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path.getParent())
    return file_system.makeQualified(path).toUri().toString()
