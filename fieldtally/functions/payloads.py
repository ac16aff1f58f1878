"""Expressions for decoding files read as raw bytes, one file per row.

Spark's CSV reader applies one encoding and one header to all the files it reads, but both vary
across landed files. These expressions let each task decode the files it scans independently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

# A CSV field may start with a quoted section, in which quotes are escaped by doubling. Possessive
# quantifiers keep matching linear in time and avoid stack growth.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "timeZone": "UTC",
}


def detect_encoding(payload: Column) -> Column:
    """Return UTF-8 if the entire payload is valid UTF-8, otherwise ISO-8859-1."""
    return F.when(F.is_valid_utf8(payload.cast("string")), UTF8).otherwise(LATIN1)


def decode_text(payload: Column) -> Column:
    """Decode a file using its detected encoding, stripping any UTF-8 byte-order mark."""
    as_utf8 = F.regexp_replace(
        F.try_validate_utf8(payload.cast("string")), r"\A\x{FEFF}", ""
    )
    return F.coalesce(as_utf8, F.decode(payload, LATIN1))


def split_csv_records(payload: Column) -> Column:
    """Split a CSV file into raw records, including the header and skipping empty lines."""
    return F.regexp_extract_all(decode_text(payload), F.lit(_CSV_RECORD_PATTERN), 0)


def split_csv_data_records(payload: Column) -> Column:
    """Return the records from ``split_csv_records`` without the header."""
    return F.filter(split_csv_records(payload), lambda _, index: index > 0)


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field; return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse_csv_record(record: Column, width: Column) -> Column:
    """Parse a record's first ``width`` fields, using null for empty or missing fields."""
    padded = F.concat(
        F.transform(split_csv_fields(record), unquote),
        F.array_repeat(F.lit(None), width),
    )
    return F.slice(padded, 1, width)


def parse_csv_header(payload: Column) -> Column:
    """Parse the column names of a CSV file, using null for empty names."""
    return F.transform(
        split_csv_fields(
            F.regexp_extract(decode_text(payload), _CSV_RECORD_PATTERN, 0)
        ),
        unquote,
    )


def parse_json_document(payload: Column, fields: str) -> Column:
    """Parse a file as one complete UTF-8 JSON object with the given fields; return null if invalid.

    ``from_json`` ignores trailing content after a value. To detect it, the file is parsed as the
    first element of a two-element array, and is valid only if the second is the random sentinel
    appended here.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    text = F.try_validate_utf8(payload.cast("string"))
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), text, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    schema = f"{sentinel} array<struct<{fields}, {sentinel}: boolean>>, fault string"

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed[sentinel]
        is_valid = parsed["fault"].isNull() & F.get(elements, 1)[sentinel]
        return F.when(is_valid, F.get(elements, 0).dropFields(sentinel))

    # Bind the result to a lambda argument so that the JSON is parsed only once.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
        ),
        0,
    )
