"""Distributed parser for CSV files with multiline records.

A record ends at any mix of CRLF, LF or CR outside quotes. The quote state at the end of a line
depends on its starting state, and therefore on all preceding lines. Each line is evaluated for both
starting states. One window pass combines the lines within each file block, and a second pass over
the blocks resolves each block's starting state. No task holds more than one block plus one record.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.paths import escape_glob, resolve_hadoop_path
from fieldtally.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# An opening quote is only recognized at the start of a field. Text after the closing quote belongs
# to the field, and an unclosed quote runs to the end. Possessive quantifiers keep matching linear.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"({_QUOTED})(?:"|\z))?+([^,\r\n]*+)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD}[,\r\n])*+"{_QUOTED}\z'

_WELL_FORMED_FIELD = rf'(?:"{_QUOTED}"|[^,"]*+)'
WELL_FORMED_LINE = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"

_SAMPLE_BYTES = 1 << 16
_MAX_CONCURRENT_SAMPLES = 16
_BOM_BYTES = len("\N{BYTE ORDER MARK}".encode())


def read_records(spark: SparkSession, files: Sequence[str], encoding: str) -> DataFrame:
    """Read every record, including headers, with its ``file``, position (``place``) and ``fields``.

    Empty lines are skipped and empty fields become null. Quoted line breaks are preserved.
    """
    files_by_separator = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_SAMPLES) as pool:
        for file, separator in zip(
            files, pool.map(partial(_detect_line_separator, spark), files)
        ):
            files_by_separator[separator].append(file)
    chunks = union_tables(
        *(
            _split_into_chunks(spark, files_by_separator[sep], encoding, sep)
            for sep in files_by_separator
        )
    )

    exploded_records = F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD), 0))
    records, metrics = materialize_with_metrics(
        chunks.select("file", "stretch", exploded_records.alias("index", "record")),
        cut_off=F.min(F.when(_ends_in_quotes(F.col("record")), F.col("file"))),
    )
    if metrics["cut_off"]:
        logger.warning(
            "%s ends inside quotes, and may have been cut off", metrics["cut_off"]
        )
    position = F.struct("stretch", "index").alias("place")
    return records.select(
        "file", position, _parse_fields(F.col("record")).alias("fields")
    )


def _split_into_chunks(
    spark: SparkSession, files: Sequence[str], encoding: str, separator: str
) -> DataFrame:
    """Split each ``file`` at unquoted line separators into ``text`` chunks numbered by ``stretch``."""
    lines = spark.read.text(list(map(escape_glob, files)), lineSep=separator).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))[
        "text"
    ]
    terminator = F.when(F.bool_or("terminated"), separator).otherwise("")
    by_chunk = _number_stretches(lines).groupBy("file", "stretch")
    return by_chunk.agg(
        F.concat(F.array_join(sorted_lines, separator), terminator).alias("text")
    )


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    """Choose CR or LF from a sample to keep lines short. Either choice yields the same records."""
    file_system, path = resolve_hadoop_path(spark, file)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    with ExitStack() as stack:
        stream = stack.enter_context(closing(file_system.open(path)))
        if codec := codec_factory(file_system.getConf()).getCodec(path):
            stream = stack.enter_context(closing(codec.createInputStream(stream)))
        sample = stream.readNBytes(_SAMPLE_BYTES)
    return "\r" if sample.count(b"\r") > sample.count(b"\n") else "\n"


def _number_stretches(lines: DataFrame) -> DataFrame:
    """Add the chunk index ``stretch``: the count of a file's earlier lines ending outside quotes."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    end_states = {
        "from_outside": _ends_in_quotes(F.col("text")),
        "from_inside": _ends_in_quotes(F.concat(F.lit('"'), "text")),
    }
    boundaries_by_state = {
        f"closed_{name}": F.count_if(~F.col(name)).over(preceding_window)
        for name in end_states
    }
    lines = materialize(
        _accumulate_quote_state(
            lines.withColumns(end_states), block_window
        ).withColumns(boundaries_by_state)
    )

    blocks = lines.groupBy("file", "size", "block").agg(
        F.sum("bytes").alias("bytes"),
        *(F.max_by(name, "line").alias(name) for name in end_states),
        *(F.count_if(~F.col(name)).alias(f"closed_{name}") for name in end_states),
    )
    file_window = Window.partitionBy("file")
    ordered_file_window = file_window.orderBy("block")
    boundary_count = F.expr("if(began_inside, closed_from_inside, closed_from_outside)")
    # Byte counts assume a terminator on every line, which the last may lack, and exclude any BOM.
    is_terminated = (F.col("size") - F.sum("bytes").over(file_window)).isin(
        0, _BOM_BYTES
    )
    block_start_states = (
        _accumulate_quote_state(blocks, ordered_file_window)
        .withColumn(
            "began_inside", F.lag("from_outside", 1, False).over(ordered_file_window)
        )
        .withColumns(
            {
                "before": F.sum(boundary_count).over(ordered_file_window)
                - boundary_count,
                "terminated": is_terminated,
            }
        )
        .select("file", "block", "began_inside", "before", "terminated")
    )
    lines_with_state = lookup_join(
        lines, materialize(block_start_states), ["file", "block"]
    )
    return lines_with_state.withColumn("stretch", F.col("before") + boundary_count)


def _accumulate_quote_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative ones, for both starting states.

    Each row resets the state to a fixed value, preserves it or flips it. The cumulative state is
    determined by the last reset and the number of flips since then.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(running_window) % 2
        == 1
    )
    reset_state = F.expr(
        "if(from_outside = from_inside, from_outside != flipped, NULL)"
    )
    rows = rows.withColumn("flipped", is_flipped)
    rows = rows.withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(running_window)
    )
    end_states = {
        "from_outside": F.expr("coalesce(settled, false) != flipped"),
        "from_inside": F.expr("coalesce(settled, true) != flipped"),
    }
    return rows.withColumns(end_states).drop("flipped", "settled")


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def _parse_fields(record: Column) -> Column:
    def unescape_field(quoted: Column, unquoted: Column) -> Column:
        return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)

    prefixed_record = F.concat(F.lit(","), record)
    quoted, unquoted = (
        F.regexp_extract_all(prefixed_record, F.lit(f",{_FIELD}"), group)
        for group in (1, 2)
    )
    return F.transform(
        F.zip_with(quoted, unquoted, unescape_field),
        lambda field: F.when(field != "", field),
    )
