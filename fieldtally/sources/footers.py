"""Validate that every file of a Parquet table matches the table's read schema.

A scan fills a column missing from a file with nulls, which would silently understate metrics. Spark
infers the schema from one file or merges the schemas of all files, and neither detects this. It
also interprets stored values as the declared type: 12.00 calls stored as a decimal are read as
1,200, and a spreadsheet serial date is read as a date seventy years later.

Code that runs in tasks does not reference this library, so executors do not need it installed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fieldtally.operators.relational import MissingColumnsError
from fieldtally.paths import resolve_hadoop_path

# The path, physical type and logical type of each column in a file.
Layout = Sequence[Sequence[str]]

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
FEW_FILES = 64
_MAX_CONCURRENT_READS = 16

# Stored types that can be read safely as each declared type. Unlisted declared types are left
# for the scan to handle.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "int": {"int32"},
    "bigint": {"int32", "int64"},
    "float": {"float"},
    "double": {"int32", "float", "double"},
    "string": {"binary"},
    "date": {"date"},
    "timestamp": {"timestamp", "int96"},
    "timestamp_ntz": {"timestamp", "int96", "date"},
}

# Patterns that map PyArrow and JVM type names to the names used above. The first match wins.
_TYPE_NAMES = {
    "null|unknown": "null",
    "nano": "nanoseconds",
    "timestamp": "timestamp",
    "time": "time",
    "date": "date",
    "decimal": "decimal",
    "^byte_array": "binary",
}


def validate_file_schemas(table: DataFrame, path: str, label: str) -> DataFrame:
    """Return ``table``, a scan of ``path``, or fail if a file lacks a column or a nested field.

    A column of a type that the scan would misread, or stop at, is refused too; narrower numbers
    will do. Only footers are read. A column may also come from a partition folder beneath ``path``.
    """
    spark = table.sparkSession
    find_error = _make_schema_validator(table, path, label)
    if len(table._jdf.inputFiles()) <= FEW_FILES:
        layouts = [(file, None) for file in sorted(table.inputFiles())]
    else:
        layouts = read_file_layouts(spark, path).toLocalIterator()

    def validate_file(file: str, layout: Layout | None) -> str | None:
        return find_error(file, layout or _footer_columns(spark, file))

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for chunk in batched(layouts, 4 * _MAX_CONCURRENT_READS):
            if error := next(filter(None, pool.map(validate_file, *zip(*chunk))), None):
                raise MissingColumnsError(error)
    return table


def validate_stream_file_schemas(stream: DataFrame, path: str, label: str) -> DataFrame:
    """Add a check to a stream of ``path`` that fails any micro-batch with an invalid file schema.

    The failed batch is never committed, so a restart processes it once the file has been replaced
    under the same name. Files that PyArrow cannot open are only validated at the next startup.
    """
    read_layouts = _make_layout_reader()
    find_error = _make_schema_validator(stream, path, label)

    def validate_files(batches: Iterable) -> Iterator:
        for batch in read_layouts(batches):
            for file, layout in zip(*batch.to_pydict().values()):
                if layout and (error := find_error(file, layout)):
                    raise ValueError(error)
        yield from ()

    # Selecting the same columns makes both branches share one source and see the same files.
    rows = stream.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    files = rows.filter("_row = 0").selectExpr("_file AS file")
    return rows.drop("_file", "_row").union(
        files.mapInArrow(validate_files, stream.schema)
    )


def read_file_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Read footers on the executors and return one ``file`` per distinct list of ``columns``.

    Files that PyArrow cannot open, such as those in storage only Hadoop can access, are all
    returned with null ``columns``.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )
    footers = files.mapInArrow(
        _make_layout_reader(), "file string, columns array<array<string>>"
    )
    by_layout = footers.groupBy("columns", F.when(F.isnull("columns"), F.col("file")))
    return by_layout.agg(F.min("file").alias("file")).select("file", "columns")


def _make_layout_reader() -> Callable[[Iterable], Iterator]:
    """Build a function that appends the ``columns`` of each ``file`` to Arrow batches."""

    def read_layouts(batches: Iterable) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        reachable = True
        for batch in batches:
            layouts = [None] * len(batch)
            for i, file in enumerate(batch["file"].to_pylist() if reachable else ()):
                try:
                    columns = pq.read_metadata(file).schema
                except (OSError, pa.ArrowException):
                    reachable = False
                    break
                layouts[i] = [
                    [c.path, c.physical_type, str(c.logical_type)] for c in columns
                ]
            yield batch.append_column(
                "columns", pa.array(layouts, pa.list_(pa.list_(pa.string())))
            )

    return read_layouts


def _make_schema_validator(
    table: DataFrame, path: str, label: str
) -> Callable[[str, Layout], str | None]:
    """Build a function that validates a file's layout and returns an error message or None.

    Matching is case-insensitive, as in a scan. Stored column paths may have extra levels for lists.
    """
    expected_fields = [
        (
            ".".join(leaf),
            r"\.".join(re.escape(name) + r"(\..*)?" for name in leaf),
            dtype,
        )
        for leaf, dtype in _iter_leaf_fields(table.schema)
    ]
    file_system, root = resolve_hadoop_path(table.sparkSession, path)
    partition_regex = re.compile("/([^/=]+)=[^/]*(?=/)")
    # Partition discovery ignores directories above the table, even if they are named key=value.
    root_partitions = len(
        partition_regex.findall(f"{file_system.makeQualified(root)}/")
    )

    def normalize_type(physical: str, logical: str) -> str:
        type_text = f"{physical} {logical}".lower()
        names = (
            name
            for pattern, name in _TYPE_NAMES.items()
            if re.search(pattern, type_text)
        )
        return next(names, physical.lower())

    def find_error(file: str, layout: Layout) -> str | None:
        types = {
            column: normalize_type(*parquet_types) for column, *parquet_types in layout
        }
        # Partition values are untyped, so treat them like all-null columns.
        types |= dict.fromkeys(
            partition_regex.findall(unquote(file))[root_partitions:], "null"
        )
        missing, mistyped = [], []
        for name, pattern, dtype in expected_fields:
            actual = {
                types[column] for column in types if re.fullmatch(pattern, column, re.I)
            }
            if not actual:
                missing.append(name)
            elif "null" not in actual and actual.isdisjoint(
                _COMPATIBLE_TYPES.get(dtype, actual)
            ):
                mistyped.append(f"{name} as {min(actual)}, not {dtype},")
        if missing:
            return f"{label} lacks {missing} in {unquote(file)}; its columns are {list(types)}"
        return (
            f"{label} holds {' and '.join(mistyped)} in {unquote(file)}"
            if mistyped
            else None
        )

    return find_error


def _footer_columns(spark: SparkSession, file: str) -> Layout:
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(file))
    converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(),
        path,
        converter.SKIP_ROW_GROUPS,
    )
    columns = footer.getFileMetaData().getSchema().getColumns()
    layout = []
    for column in map(columns.get, range(columns.size())):
        dtype = column.getPrimitiveType()
        physical = dtype.getPrimitiveTypeName()
        logical = dtype.getLogicalTypeAnnotation()
        layout.append([".".join(column.getPath()), str(physical), str(logical)])
    return layout


def _iter_leaf_fields(
    kind: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(kind, ArrayType):
        yield from _iter_leaf_fields(kind.elementType, path)
    else:
        yield path, kind.simpleString()
